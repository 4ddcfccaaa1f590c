"""Many-to-one joins that handle key skew.

A guest account, a best seller or a null key may account for a third of all rows. Small lookup
tables are broadcast to avoid a shuffle. For larger ones, hot keys are salted across all shuffle
partitions, and only the lookup rows for those keys are replicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from starmart.operators.sizing import fits_broadcast

# Any key outside the top 200 has under 0.5% of the rows. Adaptive query execution handles the
# remaining skew.
MAX_SALTED_KEYS = 200
# Sampling only affects how rows are partitioned. Every row is still joined.
KEY_SAMPLE_FRACTION = 0.01


def join_lookup_tables(
    df: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame],
    *,
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each lookup table in ``tables``, a mapping from join key column(s) to table.

    Join keys must be unique in their lookup table. ``row_id`` names columns that distinguish rows
    with the same key. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    lookups = {
        (key,) if isinstance(key, str) else key: table for key, table in tables.items()
    }
    shuffle_keys = [
        keys for keys, table in lookups.items() if not fits_broadcast(table)
    ]
    for keys, hot_key_hashes in zip(
        shuffle_keys, _find_hot_key_hashes(df, shuffle_keys)
    ):
        df = _salted_join(
            df, lookups.pop(keys), list(keys), hot_key_hashes, row_id, how
        )
    # Run broadcast joins last so their columns are not carried through the shuffles.
    for keys, table in lookups.items():
        df = df.join(broadcast(table), list(keys), how)
    return df


def _find_hot_key_hashes(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Return the hashes of each join's most frequent keys, estimated from one shared sample."""
    if not join_keys:
        return []
    hashes = df.select(array(*(xxhash64(*keys) for keys in join_keys)).alias("hashes"))
    sample = hashes.sample(KEY_SAMPLE_FRACTION, seed=0).select(posexplode("hashes"))
    repeated = sample.groupBy("pos", "col").count().filter(col("count") > 1)
    hot_keys = repeated.orderBy(desc("count")).take(MAX_SALTED_KEYS * len(join_keys))
    return [
        [row["col"] for row in hot_keys if row["pos"] == i]
        for i in range(len(join_keys))
    ]


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    hot_key_hashes: Sequence[int],
    row_id: Sequence[str],
    how: str,
) -> DataFrame:
    if not hot_key_hashes:
        return df.join(lookup, keys, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(xxhash64(*keys).isin(hot_key_hashes), num_partitions).otherwise(1)
    # Use a hash of the row ID rather than a random number so salts are stable across task retries.
    salted = df.withColumn("_salt", pmod(xxhash64(*row_id), num_salts).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
