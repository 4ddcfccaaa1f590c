"""Write streams to the warehouse with exactly-once semantics for each micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from starmart.model import Table
from starmart.storage.folders import ConcurrentWriteError
from starmart.storage.scratch import short_lived_scratch
from starmart.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Maximum attempts per micro-batch when its commit conflicts with concurrent writers.
MAX_PUBLISH_ATTEMPTS = 20
_NUM_SALT_BUCKETS = 256

# Use RocksDB to keep unbounded state on executor disks instead of the JVM heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, however far apart duplicates arrive.

    A salted first pass spreads hot keys across tasks, which limits skew in the final pass.
    """
    salted_df = stream_df.select(
        *columns, (spark_partition_id() % _NUM_SALT_BUCKETS).alias("_lane")
    )
    return salted_df.dropDuplicates().drop("_lane").dropDuplicates()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch in a warehouse transaction.

    The batch ID is committed together with the batch's changes, so an already applied batch is
    skipped if Spark replays it after a crash. ``name`` identifies the job across restarts, and
    its checkpoint is stored inside the warehouse.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"
    large_state: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._deliver
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.checkpoint_folder(self.name)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _temporary_conf_defaults(
            self.rows.sparkSession, _LARGE_STATE_SETTINGS if self.large_state else {}
        ):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_PUBLISH_ATTEMPTS - 1):
            try:
                return self._apply_once(batch_df, batch_id)
            except ConcurrentWriteError:
                log.info(
                    "%s: another job published first; redoing batch %d",
                    self.name,
                    batch_id,
                )
        return self._apply_once(batch_df, batch_id)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream_{self.name}"
        with short_lived_scratch(self.warehouse.spark), self.warehouse.change() as txn:
            last_batch_id = txn.notes.get(progress_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {self.name} is behind the warehouse"
                )
            if batch_id == last_batch_id:
                # Stateful operators only save their state if their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            self.apply(txn, batch_df)
            txn.notes[progress_key] = batch_id


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs. A stream keeps those it started with."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
