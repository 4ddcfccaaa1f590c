from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id
from pyspark.sql.types import StructType

from starmart.operators import columns, dedup, sampling
from starmart.operators.components import connected_components
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.numbering import add_row_numbers, rank_descending
from starmart.operators.pairs import find_frequent_pairs
from starmart.operators.sizing import fits_broadcast, repartition_if_small
from starmart.session import create_local_dataframe
from tests.builders import collect_sorted_rows


def table(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    return create_local_dataframe(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rename_if_absent_does_not_shadow_existing_column(spark):
    renames = {"sale_id": "order_id"}
    both_columns_df = table(spark, "sale_id int, order_id int", [])
    source_only_df = table(spark, "sale_id int", [])
    assert columns.rename_if_absent(both_columns_df, renames).columns == [
        "sale_id",
        "order_id",
    ]
    assert columns.rename_if_absent(source_only_df, renames).columns == ["order_id"]


def test_require_columns_reports_all_missing_columns(spark):
    df = table(spark, "a int, B int", [])
    with pytest.raises(columns.MissingColumnsError, match="x lacks b, c; z lacks d"):
        columns.require_columns({"x": (df, "abc"), "y": (df, "a"), "z": (df, "d")})


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    ddl = "id int, a struct<`b.c`: struct<d: struct<e: int>>, list: array<int>>"
    nested_df = table(
        spark, ddl, [(1, {"b.c": {"d": {"e": 5}}, "list": [2, 2]}), (2, None)]
    )
    flat_df = columns.flatten(nested_df)
    assert flat_df.columns == ["id", "a.b.c.d.e", "a.list"]
    assert collect_sorted_rows(flat_df) == [(1, 5, [2, 2]), (2, None, None)]


def test_deduplication_keeps_entire_first_or_last_row(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 3, "y")]
    df = table(spark, "k string, n int, v string", rows)
    assert collect_sorted_rows(dedup.keep_first(df, ["k"], ["n"])) == [
        ("a", 1, None),
        (None, 3, "y"),
    ]
    assert collect_sorted_rows(dedup.keep_last(df, ["k"], ["n"])) == [
        ("a", 2, "x"),
        (None, 3, "y"),
    ]


def test_filter_new_rows_uses_null_safe_equality(spark):
    incoming_df = table(spark, "a int, b int", [(1, None), (2, None), (1, 1)])
    existing_df = table(spark, "a int, b int", [(1, None)])
    assert collect_sorted_rows(
        dedup.filter_new_rows(incoming_df, existing_df, ["a", "b"])
    ) == [(1, 1), (2, None)]


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**10))


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    for df in (spark.range(10), spark.range(10**12)):
        assert repartition_if_small(df, ["id"]) is df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_join(spark, like_a_cluster, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(6_000).selectExpr("id", key_expr)
    lookup_df = spark.range(3_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup_tables(df, {"key": lookup_df}, row_id=["id"], how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_skewed_key_across_partitions(spark, like_a_cluster):
    df = spark.range(80_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    lookup_df = spark.range(80_000).selectExpr("id AS key", "id AS value")
    assert get_max_partition_size(df.join(lookup_df, "key")) > 40_000
    assert (
        get_max_partition_size(
            join_lookup_tables(df, {"key": lookup_df}, row_id=["id"], how="inner")
        )
        < 20_000
    )


def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, like_a_cluster
):
    amounts = [Decimal(n * 37 % 1_001) / 100 for n in range(1_000)]
    df = table(spark, "amount decimal(22,2)", [(amount,) for amount in amounts])
    order_by = [desc("amount")]
    numbered_df = add_row_numbers(
        df, order_by, "n", after=-5, running_totals={"sum": "amount"}
    )
    sorted_amounts = sorted(amounts, reverse=True)
    expected = list(zip(range(-4, 996), sorted_amounts, accumulate(sorted_amounts)))
    assert collect_sorted_rows(numbered_df, "n", "amount", "sum") == expected
    assert len(numbered_df.inputFiles()) == 8


def test_ties_share_a_rank_across_partitions(spark, like_a_cluster):
    values = [0] * 300 + [n % 40 for n in range(200)]
    df = table(spark, "id int, value int", enumerate(values))
    expected = [
        (n, 1 + sum(other > value for other in values))
        for n, value in enumerate(values)
    ]
    assert (
        collect_sorted_rows(
            rank_descending(df, "value", "rank", row_id="id"), "id", "rank"
        )
        == expected
    )


def test_sample_join_is_uniform_and_deterministic(spark):
    df = spark.range(20_000)
    pool_df = spark.range(50).selectExpr("id * id AS pick")

    def collect_samples(source_df, seed):
        return collect_sorted_rows(
            sampling.sample_join(
                source_df, pool_df, row_id="id", pool_id="pick", seed=seed
            )
        )

    samples = collect_samples(df, 42)
    counts = Counter(pick for _, pick in samples)
    chi_square = sum((count - 400) ** 2 / 400 for count in counts.values())
    assert len(samples) == 20_000 and len(counts) == 50
    assert abs(chi_square - 49) <= 4 * math.sqrt(100)
    assert collect_samples(df.repartition(5), 42) == samples != collect_samples(df, 43)


def test_sample_join_returns_nulls_for_empty_pool(spark):
    pool_df = spark.range(0).toDF("pick")
    sampled_df = sampling.sample_join(
        spark.range(2), pool_df, row_id="id", pool_id="pick", seed=1
    )
    assert collect_sorted_rows(sampled_df) == [(0, None), (1, None)]


@pytest.mark.parametrize(
    ("size", "fraction", "expected"),
    [(49, 0.02, 0), (100, 0.29, 29), (30_049, 0.02, 600), (7, 1, 7)],
)
def test_mask_fraction_masks_exact_row_count(spark, size, fraction, expected):
    df = spark.range(size).withColumn("value", lit("x"))
    masked_df = sampling.mask_fraction(df, "value", fraction, row_id="id", seed=42)
    counts = Counter(collect_sorted_rows(masked_df, "value", "masked"))
    assert counts == Counter({(None, True): expected, ("x", False): size - expected})


def test_mask_fraction_depends_on_seed_not_partitioning(spark):
    df = spark.range(1_000).withColumn("value", lit("x"))

    def mask_and_collect(source_df, seed):
        return collect_sorted_rows(
            sampling.mask_fraction(source_df, "value", 0.1, row_id="id", seed=seed)
        )

    assert (
        mask_and_collect(df.repartition(3), 1)
        == mask_and_collect(df, 1)
        != mask_and_collect(df, 2)
    )


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(3, 2), (3, 32), (2, 5), (1, 2)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, small_basket):
    rng = random.Random(min_baskets + small_basket)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 6, 6, 35])) for _ in range(25)
    ]
    baskets += [rng.sample(range(700), 300) for _ in range(3)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )

    with_duplicates_df = table(spark, "basket int, item int", rows + rows[:50])
    actual = collect_sorted_rows(
        find_frequent_pairs(with_duplicates_df, min_baskets, small_basket=small_basket)
    )
    assert [row[:5] for row in actual] == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )
    assert all(
        math.isclose(lift, n * len(baskets) / a / b) for *_, n, a, b, lift in actual
    )


def test_frequent_pairs_avoid_row_explosion_on_large_baskets(spark):
    # Expanding both large baskets gives ten billion pairs. All items are frequent, so none are pruned.
    items_df = spark.range(100_000).toDF("item")
    basket_exprs = ["-1", "-2", "if(item < 4, item DIV 2, item)"]
    baskets_df = columns.union_all(
        items_df.withColumn("basket", F.expr(expr)) for expr in basket_exprs
    )
    assert collect_sorted_rows(
        find_frequent_pairs(baskets_df, 3), "item_a", "item_b", "shared"
    ) == [(0, 1, 3), (2, 3, 3)]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 1_500)
    chain = nodes[:500]
    hub = nodes[500:1_495]
    cycle = nodes[1_495:]
    edges = [
        *pairwise(chain),
        *((hub[0], spoke) for spoke in hub),
        *pairwise(cycle + cycle),
    ]
    components_df = connected_components(
        table(spark, "a int, b int", [*edges, (-1, -1)]), "a", "b"
    )
    expected = [
        (n, min(component))
        for component in (chain, hub, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(components_df, "node", "root") == sorted(expected)
