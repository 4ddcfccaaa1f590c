"""Merge another shop's unvalidated star schema into the warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    to_json,
    when,
)

from starmart.model import (
    ARCHIVED_FACTS,
    BIGINT,
    CREATED_AT,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT_SALES,
    Dimension,
    Field,
    Table,
    text_fields,
)
from starmart.operators.columns import union_all
from starmart.operators.dedup import keep_first, filter_new_rows
from starmart.operators.lookup import join_lookup_tables
from starmart.plans.dimensions import insert_members
from starmart.plans.extend import check_added_keys, with_added_keys
from starmart.plans.monthly import update_monthly_sales
from starmart.quality.integrity import get_violated_rules
from starmart.session import run_in_parallel
from starmart.star import Star
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Snapshot, Warehouse

REFUSED_IMPORTS = Table(
    name="refused_imports",
    comment="Members and facts of merged stars that were not taken in, as JSON, with the reasons",
    fields=(
        *text_fields("shop", "table_name"),
        Field("import_key", BIGINT),
        *text_fields("outcome", "reasons", "raw"),
        CREATED_AT,
    ),
)


def merge_star(
    warehouse: Warehouse, source: Star, shop: str, load_time: datetime
) -> DataFrame:
    """Import the valid members and facts of another star schema, remapping its surrogate keys.

    Members are matched by natural key. For a new member, the valid row with the lowest key is
    inserted. A fact is loaded if it and its four source members are valid. It stores ``shop`` in
    ``file_name`` and its source key in ``line_no``, which makes the merge idempotent.

    Returns the result of :func:`get_merge_outcomes`.
    """
    with warehouse.change() as draft:
        tasks = (
            partial(_merge_members, draft, d, source.read(d), load_time)
            for d in DIMENSIONS
        )
        key_maps = dict(zip(DIMENSION_KEYS, run_in_parallel(warehouse.spark, *tasks)))
        merged_keys = _read_merged_facts(draft, shop).select(
            col("line_no").alias("sale_key")
        )
        facts = source.facts.join(merged_keys, "sale_key", "left_anti")
        facts = materialize(
            join_lookup_tables(facts, key_maps, row_id=["sale_key"]), "imported_facts"
        )

        violations = get_violated_rules(FACT_SALES)
        unmatched_keys = (when(isnull(f"own_{key}"), key) for key in DIMENSION_KEYS)
        reasons = coalesce(violations, nullif(concat_ws(",", *unmatched_keys), lit("")))
        rejected_dfs = [_build_rejected_rows(FACT_SALES, facts, reasons)]
        rejected_dfs += [
            _build_rejected_rows(d, source.read(d), get_violated_rules(d))
            for d in DIMENSIONS
        ]
        rejected = union_all(rejected_dfs).withColumn("shop", lit(shop))
        rejected = filter_new_rows(
            rejected, draft.read(REFUSED_IMPORTS), rejected.columns
        )
        draft.append(REFUSED_IMPORTS, rejected.withColumn("created_at", lit(load_time)))

        valid_facts = facts.filter(reasons.isNull()).withColumns(
            {
                **{key: col(f"own_{key}") for key in DIMENSION_KEYS},
                **dict.fromkeys(["batch_id", "file_id"], lit(None)),
                "file_name": lit(shop),
                "line_no": col("sale_key"),
                "created_at": lit(load_time),
            }
        )
        valid_facts = with_added_keys(draft, valid_facts, ["line_no"], load_time)
        sale_key = monotonically_increasing_id() + (draft.highest_key(FACT_SALES) + 1)
        draft.append(FACT_SALES, valid_facts.withColumn("sale_key", sale_key))
        check_added_keys(draft)
        update_monthly_sales(draft)
    return get_merge_outcomes(draft, shop)


def get_merge_outcomes(snapshot: Snapshot, shop: str) -> DataFrame:
    """Return each source fact's outcome: loaded (with keys and amount), broken_rule or no_member."""
    loaded = _read_merged_facts(snapshot, shop).select(
        col("line_no").alias("import_key"),
        lit("loaded").alias("outcome"),
        *DIMENSION_KEYS,
        "total_amount",
    )
    is_shop_fact = (col("shop") == shop) & (col("table_name") == FACT_SALES.name)
    rejects_by_key = (
        snapshot.read(REFUSED_IMPORTS).filter(is_shop_fact).groupBy("import_key")
    )
    rejected = rejects_by_key.agg(max_by("outcome", "created_at").alias("outcome"))
    outcomes = union_all([loaded, rejected.join(loaded, "import_key", "left_anti")])
    return outcomes.withColumnRenamed("import_key", "import_sale_key")


def _read_merged_facts(snapshot: Snapshot, shop: str) -> DataFrame:
    history = union_all(
        snapshot.read(table, [None]) for table in (FACT_SALES, ARCHIVED_FACTS)
    )
    return history.filter(col("file_name") == shop)


def _merge_members(
    draft: Transaction, dimension: Dimension, rows: DataFrame, load_time: datetime
) -> DataFrame:
    """Insert new members and return a mapping from valid source keys to warehouse keys."""
    key = dimension.key
    natural_key = dimension.natural_key
    valid = rows.filter(get_violated_rules(dimension).isNull())
    insert_members(
        draft, dimension, keep_first(valid, natural_key, [key]).drop(key), load_time
    )
    target_keys = draft.read(dimension).select(
        *natural_key, col(key).alias(f"own_{key}")
    )
    matched = join_lookup_tables(
        valid, {natural_key: target_keys}, row_id=[key], how="inner"
    )
    return materialize(matched.select(key, f"own_{key}"), "keys")


def _build_rejected_rows(table: Table, rows: DataFrame, reasons: Column) -> DataFrame:
    outcome = when(get_violated_rules(table).isNull(), "no_member").otherwise(
        "broken_rule"
    )
    return rows.filter(reasons.isNotNull()).select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("import_key"),
        outcome.alias("outcome"),
        reasons.alias("reasons"),
        to_json(struct(*table.columns), {"timeZone": "UTC"}).alias("raw"),
    )
