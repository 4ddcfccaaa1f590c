"""Exact co-occurrence counts for frequent item pairs, without fully self-joining huge baskets.

Pair generation is quadratic in basket size, so one wholesale order could dominate the cost. Prefix
filtering avoids this. With baskets ordered by size, if a pair shares ``n`` baskets, the smallest
of them is not among the ``n - 1`` largest baskets of either item. Each item can therefore defer
those baskets and the pair still becomes a candidate. A few lookups then determine whether the pair
also occurs in the deferred baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.operators.lookup import join_lookup_tables
from starmart.storage.scratch import materialize

# Baskets up to this size yield few pairs per line, so they are not worth deferring.
MAX_SMALL_BASKET_SIZE = 32
# A large basket that still needs a self-join is split into blocks of about this many items.
BLOCK_SIZE = 256


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, *, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Find ``item`` pairs that co-occur in at least ``min_baskets`` distinct ``basket`` values.

    Returns item_a and item_b in sort order, shared, baskets_a, baskets_b and lift. An item counts
    once per basket.
    """
    entries = materialize(df.select("basket", "item").distinct(), "entries")
    num_baskets, large_baskets = _count_baskets(entries, small_basket)
    # Small baskets have a null size, so they sort before all large ones.
    with_sizes = join_lookup_tables(entries, {"basket": large_baskets}, row_id=["item"])
    with_sizes = with_sizes.withColumn("place", struct("size", "basket"))
    large_entries = with_sizes.filter(isnotnull("size"))

    items = materialize(
        _find_frequent_items(entries, large_entries, min_baskets), "items"
    )
    prefixes = join_lookup_tables(
        with_sizes, {"item": items}, row_id=["basket"], how="inner"
    )
    prefixes = prefixes.filter(
        isnull("aside_from") | (col("place") < col("aside_from"))
    )
    candidates = materialize(_find_candidate_pairs(prefixes, min_baskets), "candidates")

    pair_counts = _add_deferred_counts(candidates, items, large_entries)
    lift = (
        col("shared").cast("double") * num_baskets / col("baskets_a") / col("baskets_b")
    )
    return pair_counts.filter(col("shared") >= min_baskets).select(
        "item_a", "item_b", "shared", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_baskets(entries: DataFrame, small_basket: int) -> tuple[int, DataFrame]:
    """Return the total basket count and the size of each large basket."""
    large_basket = when(col("count") > small_basket, col("basket")).alias("basket")
    sizes = entries.groupBy("basket").count().groupBy(large_basket)
    sizes = materialize(
        sizes.agg(F.max("count").alias("size"), count("*").alias("n")), "sizes"
    )
    return sizes.agg(F.sum("n")).first()[0] or 0, sizes.dropna().drop("n")


def _find_frequent_items(
    entries: DataFrame, large_entries: DataFrame, min_baskets: int
) -> DataFrame:
    """Return each frequent item's basket count, deferred baskets and their minimum sort key."""
    largest_first = Window.partitionBy("item").orderBy(desc("place"))
    deferred = (
        large_entries.withColumn("rank", row_number().over(largest_first))
        .filter(col("rank") < min_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("aside"), F.min("place").alias("aside_from"))
    )
    counts = entries.groupBy("item").agg(count("*").alias("baskets"))
    return counts.filter(col("baskets") >= min_baskets).join(deferred, "item", "left")


def _find_candidate_pairs(prefixes: DataFrame, min_baskets: int) -> DataFrame:
    """Count pairs in the non-deferred entries, pruning those that cannot reach ``min_baskets``."""
    num_blocks = coalesce(ceil(col("size") / BLOCK_SIZE), lit(1))
    prefixes = prefixes.withColumn("unchecked", zeroifnull(array_size("aside")))
    item_block = pmod(xxhash64("item"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    left = prefixes.select("basket", item_block, "item", "unchecked")
    right = prefixes.select("basket", all_blocks, "item", "unchecked")
    max_deferred = F.max(greatest("unchecked_a", "unchecked_b"))
    return (
        left.toDF("basket", "block", "item_a", "unchecked_a")
        .join(
            right.toDF("basket", "block", "item_b", "unchecked_b"), ["basket", "block"]
        )
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("counted"), max_deferred.alias("unchecked"))
        .filter(col("counted") + col("unchecked") >= min_baskets)
    )


def _add_deferred_counts(
    candidates: DataFrame, items: DataFrame, large_entries: DataFrame
) -> DataFrame:
    """Add co-occurrences in deferred baskets to each candidate pair's count.

    Every uncounted basket was deferred by the item with the earlier cutoff (``aside_from``). It
    counts towards the pair if it also contains the other item.
    """
    lookups = {
        f"item_{s}": items.toDF(*(f"{name}_{s}" for name in items.columns))
        for s in "ab"
    }
    pairs = join_lookup_tables(candidates, lookups, row_id=["item_a", "item_b"])
    a_is_earlier = isnull("aside_from_b") | (col("aside_from_a") <= col("aside_from_b"))
    deferred = when(a_is_earlier, col("aside_a")).otherwise(col("aside_b"))
    other_item = when(a_is_earlier, col("item_b")).otherwise(col("item_a"))
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes = pairs.select(
        *pair_cols, explode(deferred).alias("basket"), other_item.alias("item")
    )
    matches = probes.join(large_entries, ["basket", "item"], "left_semi").select(
        *pair_cols, lit(1)
    )
    partial_counts = pairs.select(*pair_cols, "counted").union(matches)
    return partial_counts.groupBy(*pair_cols).agg(F.sum("counted").alias("shared"))
