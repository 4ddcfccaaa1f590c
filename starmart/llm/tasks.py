"""Shared Spark utilities for the operators: document keys, size-bounded blocks and checkpoints."""

from __future__ import annotations

import ctypes
import gc
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import Context
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

import starmart
from starmart.llm.arrays import run_start_mask, sizes_to_offsets
from starmart.storage.folders import hadoop_path
from starmart.storage.scratch import scratch_folder, short_lived_scratch

# Bytes of text a task processes at a time. A single longer text is never split.
BLOCK_BYTES = 8 << 20
# Per-word arrays are many times larger than their text, so they are built from smaller chunks.
PART_BYTES = 1 << 20
# Composite join key that identifies a row's id and text, even with null or duplicate ids.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key long, text_key long"

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def key_columns(
    id_column: str = "doc_id", content: Column | None = None
) -> list[Column]:
    """Return the expressions for ``KEY_COLUMNS``. ``doc_key`` sorts like the id, nulls last."""
    return [
        coalesce(col(id_column).cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc_key"),
        xxhash64(text_or_empty() if content is None else content).alias("text_key"),
    ]


def doc_key_to_id(doc_key: Column) -> Column:
    """Convert a ``doc_key`` back to its id, mapping the sentinel to null."""
    return when(doc_key != _NULL_ID_SENTINEL, doc_key)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*key_columns(), text_or_empty().alias("text"))


def count_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def nest_columns(rows: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(struct("*").alias("row"), *working_columns)


def unnest_columns(nested_df: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_columns``, replacing any of the same name."""
    names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in names), *added_columns
    )


def join_results(
    rows: DataFrame, results: DataFrame, join_keys: list[Column] | None = None
) -> DataFrame:
    """Left join ``results``, which is unique on ``KEY_COLUMNS``, replacing same-named columns."""
    added_columns = [name for name in results.columns if name not in KEY_COLUMNS]
    return unnest_columns(
        nest_columns(rows, *(join_keys or key_columns())).join(
            results, KEY_COLUMNS, "left"
        ),
        *added_columns,
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split a column into row slices of similar byte size, each up to about ``block_bytes``."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    n_blocks = offsets[-1] // block_bytes + 1
    block_starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * n_blocks // (offsets[-1] + 1))
    )
    return [
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    ]


def release_freed_memory() -> None:
    """Return freed memory that the Arrow and NumPy allocators still hold to the OS.

    Spark keeps idle Python workers for later tasks. Without this, each would stay at its peak
    memory usage, in addition to the workers that run the next step.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@lru_cache(maxsize=1)
def freeze_imports() -> None:
    """Exclude the objects loaded so far from garbage collection, once per Python worker.

    Spark runs a full collection after every task. Traversing the pandas, Arrow and PySpark objects
    takes as long as a short task itself.
    """
    gc.collect()
    gc.freeze()


def map_blocks(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting batches into blocks by ``text`` size."""
    ship_package(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[block]
            for batch in batches
            for block in block_slices(batch["text"], block_bytes)
        )
        release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def store(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write the rows to Parquet and read them back, freeing upstream shuffle files immediately."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # By default Parquet buffers 100 rows before checking page size, and packed rows are large.
        rows.write.option("parquet.page.size.row.check.min", 1).options(
            **options
        ).parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the rows in the shared scratch folder so that they survive executor loss."""
    return store(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def passing_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint of the rows in a new folder, and delete it on exit."""
    folder = scratch_folder(rows.sparkSession, purpose)
    try:
        yield store(rows, folder)
    finally:
        file_system, path = hadoop_path(rows.sparkSession, folder)
        file_system.delete(path, True)


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this context's checkpoints on exit. Yield a function to store one result to keep."""
    folder = scratch_folder(spark, purpose)
    with short_lived_scratch(spark):
        yield partial(store, folder=folder)


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    root = Path(starmart.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in root.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    # An empty context bypasses the short-lived scratch folder: executors added later need the zip.
    location = Context().run(scratch_folder, spark, "package") + ".zip"
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(location)
