"""Exports and report datasets that are fully replaced on each write.

Readers always find the output in ``<location>/current``. New output is staged in a hidden folder
and then renamed into place, so the previous output stays readable while the job runs or if it fails.
Nothing is deleted: previous outputs are archived in ``<location>/_earlier``, which readers of the
location skip, and nothing else in the location is modified.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.folders import (
    exists,
    hadoop_path,
    make_folder,
    move_path,
    unique_name,
)

# Distinguishes outputs written by this module from unrelated folders with the same name.
_MARKER_FILE = "_STARMART_OUTPUT"


@contextmanager
def new_output(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging folder that becomes the current output if the block succeeds."""
    name = unique_name()
    current_path = f"{location}/current"
    staging_path = f"{location}/_pending/{name}"
    archive_path = f"{location}/_earlier/{name}"
    if exists(spark, current_path) and not exists(
        spark, f"{current_path}/{_MARKER_FILE}"
    ):
        raise FileExistsError(
            f"{current_path} is not an earlier output, so it is not replaced"
        )
    yield staging_path
    file_system, marker_path = hadoop_path(spark, f"{staging_path}/{_MARKER_FILE}")
    file_system.createNewFile(marker_path)
    if exists(spark, f"{current_path}/{_MARKER_FILE}"):
        make_folder(spark, f"{location}/_earlier")
        move_path(spark, current_path, archive_path)
    try:
        move_path(spark, staging_path, current_path)
    except Exception:
        if exists(spark, archive_path):
            move_path(spark, archive_path, current_path)
        raise


def replace_output(df: DataFrame, location: str, file_format: str, **options) -> str:
    """Write the DataFrame as the location's current output and return the output folder."""
    with new_output(df.sparkSession, location) as folder:
        df.write.save(folder, format=file_format, **options)
    return f"{location}/current"


def resolve_output_path(spark: SparkSession, location: str) -> str:
    """Return the current output folder, or ``location`` itself for a plain file or folder."""
    return (
        f"{location}/current"
        if exists(spark, f"{location}/current/{_MARKER_FILE}")
        else location
    )


def store_table(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Replace a Parquet output and read it back as a DataFrame."""
    folder = replace_output(df, location, "parquet", partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return stored_df.select(df.columns) if partition_by else stored_df
