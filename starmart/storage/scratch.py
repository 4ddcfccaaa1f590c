"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.folders import hadoop_path, make_folder, unique_name

_APPLICATION_FOLDER = f"starmart_{unique_name()}"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that all executors can access until the application exits."""
    return (
        f"{_scope.get() or _create_application_folder(spark)}/{purpose}_{unique_name()}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope a new scratch folder to the block and delete it on exit, for long-running jobs."""
    folder = scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    The result survives executor loss, has no lineage, and has accurate size statistics.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, purpose))


def iterate_until(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` returns True, keeping only the latest scratch table."""
    spark = initial_df.sparkSession
    folder = scratch_folder(spark, "step")
    df = _write_and_read_back(initial_df, folder)
    while not is_done(df):
        (file_system, previous), folder = hadoop_path(spark, folder), scratch_folder(
            spark, "step"
        )
        with short_lived_scratch(spark):
            df = _write_and_read_back(step(df), folder)
        file_system.delete(previous, True)
    return df


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def _create_application_folder(spark: SparkSession) -> str:
    """Create a per-application scratch folder. Only this subfolder is deleted on exit."""
    folder = make_folder(spark, f"{_get_shared_folder(spark)}/{_APPLICATION_FOLDER}")
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder
