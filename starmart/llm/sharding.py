"""Shards of bounded size by extendible hashing. Only built-in functions are used.

A bucket holds the rows whose hashes start with its prefix. One that is over the byte limit splits
on the next bit, and no other does. So the shards depend on the rows alone, and adding rows changes
only the shards that receive them (Fagin and others, "Extendible hashing", 1979).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starmart.llm.tasks import checkpoint, text_or_empty, unnest_columns, nest_columns
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.numbering import add_row_numbers

HASH_BITS = 62
# The directory has this many more bits than evenly filled buckets would need.
SPARE_BITS = 2
# Each further pass over the oversized buckets decides on this many bits.
BITS_PER_PASS = 12


def assign_shards(documents: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Give every row a ``shard`` whose texts have at most ``max_bytes`` of UTF-8 in all.

    A shard is named ``h`` and the bits of its prefix. Repeats of one id and text, which no bit can
    part, fill overflow pages named ``h0110-0``, ``h0110-1`` and so on. A text that is over the
    limit on its own gets a shard to itself; only such shards exceed it.

    The result also adds ``n_bytes`` (0 for a null text), the row's ``hash``, and its bucket's
    ``depth``, ``prefix`` and ``bucket_bytes``. Null ids are hashed like any other, other columns
    are passed on unless they have one of these names, and no rows give no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    rows = nest_columns(
        documents,
        shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 64 - HASH_BITS).alias(
            "hash"
        ),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    sizes = checkpoint(rows.select("hash", "n_bytes"), "row_sizes")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    global_depth = min((total // max_bytes).bit_length() + SPARE_BITS, HASH_BITS)
    buckets = split_buckets(sizes, max_bytes, global_depth)

    directory = checkpoint(_build_directory(buckets, global_depth), "directory")
    slotted = rows.withColumn("slot", _hash_prefix("hash", lit(global_depth)))
    own = F.filter(
        "buckets",
        lambda bucket: _hash_prefix("hash", bucket["depth"]) == bucket["prefix"],
    )
    placed = join_lookup_tables(slotted, {"slot": directory}, row_id=["hash"])
    placed = placed.select("row", "hash", "n_bytes", inline(own))
    name = concat(lit("h"), lpad(F.bin("prefix"), col("depth"), "0"))
    named = placed.withColumn("shard", name)

    overflows = (col("bucket_bytes") > max_bytes) & (col("n_rows") > 1)
    if not buckets.filter(overflows).isEmpty():
        named = named.filter(~overflows).unionByName(
            _assign_overflow_pages(named.filter(overflows), max_bytes)
        )
    return unnest_columns(
        named, "shard", "n_bytes", "hash", "depth", "prefix", "bucket_bytes"
    )


def write_shards(assigned: DataFrame, location: str) -> None:
    """Store the result of ``assign_shards`` in a new folder, with one Parquet file per shard."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(location)


def split_buckets(sizes: DataFrame, max_bytes: int, first_depth: int) -> DataFrame:
    """The non-empty final buckets of rows with a ``hash`` and ``n_bytes``.

    A pass totals the rows at one depth and adds these totals up for the depths above, which decides
    many splits at once. Only the rows of buckets that are still too large enter the next pass.
    """

    def splits(size: Column, lowest: Column, highest: Column) -> Column:
        return (size > max_bytes) & (lowest != highest)

    totals = [
        F.sum("bucket_bytes").alias("bucket_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.sum("n_rows").alias("n_rows"),
    ]
    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    joint = F.sum("bucket_bytes"), F.min("lowest"), F.max("highest")
    parent = (total.over(siblings) for total in joint)
    decisions = {
        "exists": (col("depth") == 0) | splits(*parent),
        "splits": splits(col("bucket_bytes"), col("lowest"), col("highest")),
    }
    pending = sizes.select(
        col("n_bytes").alias("bucket_bytes"),
        col("hash").alias("lowest"),
        col("hash").alias("highest"),
        lit(1).alias("n_rows"),
    )
    final, top, bottom = [], 0, first_depth
    while True:
        pending = pending.withColumn("prefix", _hash_prefix("lowest", lit(bottom)))
        depths = explode(sequence(lit(top), lit(bottom)))
        cells = pending.groupBy("prefix").agg(*totals).withColumn("depth", depths)
        ancestors = cells.withColumn("prefix", _hash_prefix("lowest", col("depth")))
        tree = ancestors.groupBy("depth", "prefix").agg(*totals)
        buckets = checkpoint(tree.withColumns(decisions).filter("`exists`"), "buckets")
        settled = buckets.filter(~col("splits"))
        final.append(settled.select("depth", "prefix", "bucket_bytes", "n_rows"))
        oversized = buckets.filter(col("splits") & (col("depth") == bottom))
        if oversized.isEmpty():
            return reduce(DataFrame.union, final)
        pending = pending.join(oversized.select("prefix"), "prefix", "semi")
        top = bottom + 1
        bottom = min(bottom + BITS_PER_PASS, HASH_BITS)


def _build_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """The ``buckets`` of each ``slot``, a prefix of ``global_depth`` bits.

    A shallow bucket fills several slots. The few deeper ones share theirs, so that one long text
    cannot make the whole directory double again and again.
    """
    free_bits = HASH_BITS - col("depth")
    first = call_function("shiftleft", col("prefix"), free_bits)
    last = call_function("shiftleft", col("prefix") + 1, free_bits) - 1
    slots = sequence(*(_hash_prefix(end, lit(global_depth)) for end in (first, last)))
    entries = buckets.select(explode(slots).alias("slot"), struct("*").alias("bucket"))
    return entries.groupBy("slot").agg(collect_list("bucket").alias("buckets"))


def _assign_overflow_pages(repeats: DataFrame, max_bytes: int) -> DataFrame:
    """Deal the equal rows of each bucket in turn to as many pages as they need."""
    copies = checkpoint(
        repeats.withColumn("copy", monotonically_increasing_id()), "repeats"
    )
    per_page = greatest(floor(max_bytes / col("n_bytes")), lit(1))
    page = col("number") % ceil(col("n_rows") / per_page)
    numbered = add_row_numbers(copies, ["hash", "copy"], "number")
    return numbered.withColumn("shard", concat_ws("-", "shard", page)).drop(
        "copy", "number"
    )


def _hash_prefix(hashes: Column | str, depth: Column) -> Column:
    return call_function("shiftright", hashes, HASH_BITS - depth)
