"""Database-style constraint checks for the stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from starmart.model import DIMENSIONS, STAR_TABLES, Table
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.validation import within_bounds
from starmart.star import Star


def foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact and orphaned foreign key; empty if referential integrity holds."""
    dimensions = {dimension.key: star.read(dimension) for dimension in DIMENSIONS}
    return find_orphan_keys(star.facts, dimensions)


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys missing from the given dimensions, in a single scan of the facts."""
    lookups = {
        key: dimension_df.select(key, lit(True).alias(f"has_{key}"))
        for key, dimension_df in dimensions.items()
    }
    orphan_keys = (
        when(isnull(f"has_{key}"), col(key)).alias(key) for key in dimensions
    )
    return (
        join_lookup_tables(facts, lookups, row_id=["sale_key"])
        .select("sale_key", "total_amount", *orphan_keys)
        .dropna("all", subset=list(dimensions))
        .unpivot(
            ["sale_key", "total_amount"], list(dimensions), "key_column", "key_value"
        )
        .dropna(subset=["key_value"])
        .select("sale_key", "key_column", "key_value", "total_amount")
    )


def key_uniqueness(star: Star) -> DataFrame:
    """Run :func:`profile_key_uniqueness` on every surrogate and natural key in the star schema."""
    keys = [(table, table.key) for table in STAR_TABLES]
    keys += [
        (dimension, name) for dimension in DIMENSIONS for name in dimension.natural_key
    ]
    return union_all(
        profile_key_uniqueness(star.read(table), table.name, key) for table, key in keys
    )


def profile_key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return a one-row summary of the null, distinct and duplicate values in a key column."""
    occurrences = when(isnotnull(key), col("count"))
    return (
        df.groupBy(key)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(key).alias("key_column"),
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnull(key), col("count")))).alias("null_keys"),
            count(key).alias("distinct_keys"),
            count_if(occurrences > 1).alias("repeated_keys"),
            zeroifnull(F.max(occurrences)).alias("max_copies"),
        )
    )


def rule_violations(star: Star) -> DataFrame:
    """Count the stored rows that violate each not-null, length and range rule in the model.

    Loads already enforce these rules; this check is for imported rows, which bypass validation.
    """
    return union_all(
        _count_rule_violations(table, star.read(table)) for table in STAR_TABLES
    )


def get_violated_rules(table: Table) -> Column:
    """The rules that a row breaks, such as ``quantity:range,discount:not_null``; null if none."""
    labels = (
        when(is_violated, f"{column}:{rule}")
        for column, rule, is_violated in _iter_rules(table)
    )
    return nullif(concat_ws(",", *labels), lit(""))


def _iter_rules(table: Table) -> Iterator[tuple[str, str, Column]]:
    for field in table.fields:
        value = col(field.name)
        if field.required:
            yield field.name, "not_null", value.isNull()
        if field.max_length is not None:
            yield field.name, "length", length(value) > field.max_length
        if field.low is not None or field.high is not None:
            yield field.name, "range", ~within_bounds(field, value)


def _count_rule_violations(table: Table, df: DataFrame) -> DataFrame:
    def summarize_rule(column: str, rule: str, is_violated: Column) -> Column:
        labels = (lit(column).alias("column_name"), lit(rule).alias("rule"))
        return struct(*labels, count_if(is_violated).alias("violations"))

    rule_summaries = array(*starmap(summarize_rule, _iter_rules(table)))
    counts = df.agg(count("*").alias("row_count"), rule_summaries.alias("rules"))
    return counts.select(
        lit(table.name).alias("table_name"), inline("rules"), "row_count"
    )
