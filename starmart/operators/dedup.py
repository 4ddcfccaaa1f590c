"""Deduplication by key and against existing rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, unlike ``dropDuplicates``, which keeps an arbitrary one.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before
    the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def filter_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``existing``, using a null-safe anti join on ``keys``."""
    existing_keys = existing.select([col(name).alias(f"_seen_{name}") for name in keys])
    join_conditions = [col(name).eqNullSafe(col(f"_seen_{name}")) for name in keys]
    return df.join(existing_keys, join_conditions, "left_anti")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")
