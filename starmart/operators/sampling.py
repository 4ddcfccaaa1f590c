"""Deterministic random sampling.

Each random value is a hash of the seed and the row ID. Unlike ``rand`` and ``sample``, it is
independent of row order and partitioning, and is stable across task retries.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, when, xxhash64

from starmart.operators.lookup import join_lookup_tables
from starmart.operators.numbering import add_row_numbers

# Hashes are counted in 4,096 equal-width buckets to find the cutoff for an exact fraction of rows.
_RANGE_BITS = 12


def sample_rows(df: DataFrame, fraction: float, *, row_id: str, seed: int) -> DataFrame:
    """Keep each row independently with the given probability."""
    modulus = 1 << 53
    return df.filter(
        pmod(_seeded_hash(row_id, seed), lit(modulus))
        < int(_to_exact_fraction(fraction) * modulus)
    )


def sample_join(
    df: DataFrame, pool: DataFrame, *, row_id: str, pool_id: str, seed: int
) -> DataFrame:
    """Join each row to one uniformly sampled pool row. An empty pool yields null columns."""
    indexed = add_row_numbers(pool, [pool_id], "_slot", after=-1)
    assigned = df.withColumn(
        "_slot", pmod(_seeded_hash(row_id, seed), lit(max(indexed.count(), 1)))
    )
    return join_lookup_tables(assigned, {"_slot": indexed}, row_id=[row_id]).drop(
        "_slot"
    )


def mask_fraction(
    df: DataFrame, column: str, fraction: float, *, row_id: str, seed: int
) -> DataFrame:
    """Null out a column in exactly ``floor(row_count * fraction)`` rows, flagged as ``masked``.

    The rows with the lowest hashes are selected. Only the bucket containing the cutoff is sorted.
    """
    row_hash = _seeded_hash(row_id, seed)
    hashes = df.select(row_hash.alias("_draw"), row_id)
    bucket = shiftright("_draw", 64 - _RANGE_BITS)
    bucket_sizes = dict(hashes.groupBy(bucket).count().collect())
    remaining = math.floor(sum(bucket_sizes.values()) * _to_exact_fraction(fraction))

    is_masked = lit(False)
    for bucket_id, size in sorted(bucket_sizes.items()):
        if 0 < remaining <= size:
            ranked = add_row_numbers(
                hashes.filter(bucket == bucket_id), ["_draw", row_id], "_rank"
            )
            cutoff = ranked.filter(col("_rank") == remaining).first()
            at_cutoff = (row_hash == cutoff["_draw"]) & (col(row_id) <= cutoff[row_id])
            is_masked = (row_hash < cutoff["_draw"]) | at_cutoff
        remaining -= size
    return df.withColumns({"masked": is_masked, column: when(~is_masked, col(column))})


def _seeded_hash(row_id: str, seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), row_id)


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert to a ``Fraction`` without floating-point error, so 29% of 100 rows is 29, not 28."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies from 0 to 1, but got {fraction}")
    return Fraction(str(fraction))
