"""Spark session creation and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default Spark configuration, which callers can override. These settings do not affect results.
DEFAULT_SETTINGS = {
    # A load exceeds the default 100-entry codegen cache, and the next batch reuses the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Facts are partitioned by month; listing a few hundred directories is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This logger prints a harmless stack trace whenever a glob is read.
_GLOB_WARNINGS = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the caller or ``spark-submit``."""
    builder = SparkSession.builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    spark = (
        (builder.master(master) if master else builder)
        .appName("starmart")
        .getOrCreate()
    )
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        _GLOB_WARNINGS, "ERROR"
    )
    return spark


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short ones don't leave the cluster idle.

    Returns results in input order. Exceptions are raised only after all steps have finished.
    """
    # Each step needs its own copy of the caller's local properties, which track the running query.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. audit counts) with size statistics for the optimizer."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
