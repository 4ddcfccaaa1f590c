"""Join and partitioning decisions based on Spark's size estimates. Nothing here triggers a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions import ColumnOrName

# Minimum input size that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 512 * 1024
# A hash table cannot spill, and uses about ten times the size of its rows in Parquet.
MAX_HASHED_BYTES_PER_TASK = 8 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that is too large to broadcast.

    This avoids sorting the other side. If a partition might not fit in memory, the join strategy
    is left to Spark.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = (
        estimate_size_bytes(df) <= num_partitions * MAX_HASHED_BYTES_PER_TASK
    )
    return df.hint("shuffle_hash") if fits_in_memory and not fits_broadcast(df) else df


def repartition_if_small(df: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A large input already has enough splits and is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    num_splits = size_bytes // spark._jconf.filesMaxPartitionBytes() + 1
    return df.repartition(num_tasks, *by) if num_tasks >= 4 * num_splits else df
