from __future__ import annotations

import random
from collections import defaultdict

from starmart.llm.sharding import HASH_BITS, assign_shards, write_shards
from tests.llm.corpora import to_multiset, make_documents_df, generate_text


def compute_expected_bucket_depths(rows, max_bytes, depth=0):
    """Map each hash to its bucket depth by recursively splitting oversized buckets."""
    if (
        sum(row["n_bytes"] for row in rows) <= max_bytes
        or len({row["hash"] for row in rows}) == 1
    ):
        return {row["hash"]: depth for row in rows}
    child_buckets = (
        [r for r in rows if r["hash"] >> HASH_BITS - depth - 1 & 1 == bit]
        for bit in (0, 1)
    )
    left_depths, right_depths = (
        compute_expected_bucket_depths(bucket, max_bytes, depth + 1)
        for bucket in child_buckets
    )
    return left_depths | right_depths


def test_only_oversized_buckets_split_and_shards_respect_size_limit(
    spark, corpus, like_a_cluster
):
    rows = (
        corpus
        + [(7, "repeated row " * 9)] * 300
        + [(i, "") for i in range(1000, 31_000)]
    )
    sharded_rows = assign_shards(make_documents_df(spark, rows), 20_000).collect()
    max_bytes = 20_000
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(rows)
    expected_depths = compute_expected_bucket_depths(sharded_rows, max_bytes)
    sizes_by_shard = defaultdict(list)
    for row in sharded_rows:
        assert row["n_bytes"] == len((row["text"] or "").encode())
        assert row["depth"] == expected_depths[row["hash"]]
        assert row["shard"].split("-")[0] == f"h{row['hash']:062b}"[: row["depth"] + 1]
        sizes_by_shard[row["shard"]].append(row["n_bytes"])
    assert all(
        sum(sizes) <= max_bytes or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert sum("-" in name for name in sizes_by_shard) == 2


def test_adding_rows_splits_only_affected_shards(spark, tmp_path):
    rng = random.Random(9)
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in range(420)]
    before_df, after_df = (
        assign_shards(make_documents_df(spark, subset), 4000)
        for subset in (rows[:400], rows)
    )
    shards_before, shards_after = (
        dict(df.select("doc_id", "shard").collect()) for df in (before_df, after_df)
    )
    for doc_id, shard in shards_before.items():
        has_new_rows = any(
            shards_after[new_id].startswith(shard) for new_id in range(400, 420)
        )
        assert (
            shards_after[doc_id].startswith(shard)
            if has_new_rows
            else shards_after[doc_id] == shard
        )

    write_shards(after_df, str(tmp_path / "shards"))
    partition_dirs = [file.parent.name for file in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        {f"shard={shard}" for shard in shards_after.values()}
    )


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    assert to_multiset(
        assign_shards(make_documents_df(spark, [(1, "é"), (2, "abc")]), 5), "shard"
    ) == {("h",): 2}
