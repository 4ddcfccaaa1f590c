"""Warehouse storage with atomic commits and snapshot isolation.

Jobs only ever write new Parquet folders. Once all are written, the job commits a small manifest
listing the folders that make up each table. Readers start from the latest manifest, so they see all
of a job's changes or none, and never read files left behind by a failed job.

    with warehouse.change() as txn:
        txn.append(DIM_REGION, new_regions)
        txn.replace(MONTHLY_SALES, totals)
"""

from __future__ import annotations

import dataclasses
import re
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from starmart.functions.dates import month_label
from starmart.model import DIM_DATE, Field, Table
from starmart.operators.columns import align_to_schema
from starmart.operators.lookup import join_lookup_tables
from starmart.session import create_local_dataframe
from starmart.star import Star
from starmart.storage import catalog
from starmart.storage.folders import (
    glob_paths,
    qualify_path,
    read_latest_manifest,
    unique_name,
    write_manifest,
)

_CATALOG_UPDATE_LOCK = threading.Lock()


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A table's metadata in a snapshot, including any columns added since it was declared.

    ``highest_key`` is None if the maximum surrogate key is not yet known.
    """

    table: Table
    folders: tuple[str, ...] = ()
    highest_key: int | None = None


class Snapshot:
    """A point-in-time view of the warehouse, unaffected by later commits.

    ``notes`` holds progress markers that must be committed atomically with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        tables: dict[str, StoredTable],
        notes: dict,
    ):
        self.spark = spark
        self.number = number
        self.tables = tables
        self.notes = notes

    @property
    def database(self) -> str | None:
        """The name under which the warehouse is registered in the catalog, if any."""
        return self.notes.get("database")

    def stored(self, table: Table) -> StoredTable:
        return self.tables.get(table.name) or StoredTable(table)

    def read(
        self, table: Table, batch_ids: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``batch_ids``. An unwritten table is empty."""
        folders = self.stored(table).folders
        if batch_ids is not None:
            folders = [
                folder for folder in folders if _parse_batch_id(folder) in batch_ids
            ]
        return self.read_folders(table, folders)

    def folders_with(
        self, table: Table, partition_col: str, values: Collection[str]
    ) -> list[str]:
        """Return folders matching the partition values, plus any not partitioned by that column."""
        folders = self.stored(table).folders
        return [
            folder
            for folder in folders
            if get_partition_value(folder, partition_col) in {*values, None}
        ]

    def folders_after(self, table: Table, version: int) -> list[str]:
        """Return the folders written after ``version``. Attached folders count as version 1."""
        return [
            folder
            for folder in self.stored(table).folders
            if _parse_release_number(folder) > version
        ]

    def all_tables(self) -> list[Table]:
        """Return all stored tables, including the quarantine and audit tables."""
        return [stored.table for stored in self.tables.values()]

    def star(self) -> Star:
        return Star(self.read)

    def batches(self, table: Table) -> set[int]:
        """Return the IDs of the batches that have rows in a batch-partitioned table."""
        return {_parse_batch_id(folder) for folder in self.stored(table).folders} - {
            None
        }

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = self.stored(table).table.schema
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*sorted(folders))


class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which other readers cannot see yet."""

    def __init__(self, base: Snapshot, location: str):
        super().__init__(
            base.spark, base.number + 1, dict(base.tables), dict(base.notes)
        )
        self.base = base
        self._location = location
        self._lock = threading.RLock()

    def highest_key(self, table: Table) -> int:
        """Return the highest surrogate key assigned, or 0. Attached files are scanned once."""
        stored = self.stored(table)
        if stored.highest_key is None and stored.folders:
            self._update(
                table, highest_key=self.read(table).agg(F.max(table.key)).first()[0]
            )
        return self.stored(table).highest_key or 0

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._update(table)

    def attach(self, table: Table, folder: str) -> None:
        """Point the table at existing Parquet files without copying or modifying them."""
        self._update(
            table, folders=(qualify_path(self.spark, folder),), highest_key=None
        )

    def add_columns(self, table: Table, *fields: Field) -> None:
        """Add any missing fields as nullable columns, which read as null for existing rows."""
        current = self.stored(table).table
        merged_fields = (
            *current.fields,
            *(f for f in fields if f.name not in current.columns),
        )
        self._update(table, table=dataclasses.replace(current, fields=merged_fields))

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows and return their count. Columns match by name; missing ones are null."""
        folders, metrics = self._write(table, df)
        self._add_folders(table, folders, metrics.get("highest_key"))
        return metrics["rows"]

    def replace(self, table: Table, df: DataFrame, order: Sequence[str] = ()) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        If ``order`` is given, the rows in each folder are sorted by those columns.
        """
        folders, metrics = self._write(table, df, order=order)
        self._update(
            table, folders=tuple(folders), highest_key=metrics.get("highest_key")
        )
        return metrics["rows"]

    def replace_folders(
        self,
        table: Table,
        folders: Collection[str],
        df: DataFrame,
        **partition_cols: Column,
    ) -> None:
        """Replace only the given folders with ``df``, partitioned by ``partition_cols``."""
        new_folders, metrics = self._write(table, df, partition_cols)
        self._add_folders(table, new_folders, metrics.get("highest_key"))
        self._update(
            table, folders=tuple(sorted(set(self.stored(table).folders) - set(folders)))
        )

    def append_split(
        self,
        table: Table,
        other_table: Table,
        df: DataFrame,
        route_to_other: Column,
        *metric_exprs: Column,
    ) -> dict:
        """Append each row to one of two batch-partitioned tables in a single pass.

        Returns the ``rows`` count and the given metrics, as observed during the write.
        """
        target_name = when(route_to_other, other_table.name).otherwise(table.name)
        folders, metrics = self._save(table, df, {"table": target_name}, metric_exprs)
        for target, highest_key in (
            (table, metrics.get("highest_key")),
            (other_table, None),
        ):
            target_folders = [
                folder
                for folder in folders
                if get_partition_value(folder, "table") == target.name
            ]
            self._add_folders(target, target_folders, highest_key)
        return metrics

    def drop_batch(self, table: Table, batch_id: int) -> None:
        folders = self.stored(table).folders
        self._update(
            table, folders=tuple(f for f in folders if _parse_batch_id(f) != batch_id)
        )

    def truncate(self, table: Table) -> None:
        self._update(table, folders=())

    def clear(self) -> None:
        """Remove all tables from the snapshot and reset all progress, including that of streams."""
        self.tables, self.notes = {}, {"cleared_in": self.number}

    def changed_rows(self, table: Table) -> DataFrame:
        """Return the rows that this transaction added to or removed from the table."""
        changed_folders = set(self.stored(table).folders) ^ set(
            self.base.stored(table).folders
        )
        return self.read_folders(table, changed_folders)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partition_cols: Mapping[str, Column] | None = None,
        order: Sequence[str] = (),
    ) -> tuple[list[str], dict]:
        aligned_df = align_to_schema(df, self.stored(table).table.schema)
        return self._save(table, aligned_df, partition_cols or {}, order=order)

    def _save(
        self,
        table: Table,
        df: DataFrame,
        partition_cols: Mapping[str, Column],
        metric_exprs: Sequence[Column] = (),
        order: Sequence[str] = (),
    ) -> tuple[list[str], dict]:
        if table.key:
            metric_exprs = [*metric_exprs, F.max(table.key).alias("highest_key")]
        if table.by_batch:
            partition_cols = {**partition_cols, "batch": col("batch_id")}
        if table.by_month:
            months_df = self.read(DIM_DATE).select(
                "date_key", month_label().alias("month")
            )
            df = join_lookup_tables(df, {"date_key": months_df}, row_id=[table.key])
            partition_cols = {**partition_cols, "month": col("month")}
        df = df.withColumns(dict(partition_cols))
        if order:
            df = df.repartitionByRange(*partition_cols, *order)
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"), *metric_exprs)
        if order:
            df = df.sortWithinPartitions(*partition_cols, *order)
        folder = f"{self._location}/{table.name}/{unique_name()}_r{self.number}"
        df.write.partitionBy(*partition_cols).parquet(folder)
        new_folders = glob_paths(
            self.spark, "/".join([folder, *(f"{name}=*" for name in partition_cols)])
        )
        return (new_folders if observation.get["rows"] else []), observation.get

    def _add_folders(
        self, table: Table, folders: Sequence[str], max_new_key: int | None
    ) -> None:
        with self._lock:
            stored = self.stored(table)
            max_key_unknown = stored.highest_key is None and stored.folders
            keys = (
                []
                if max_key_unknown
                else [k for k in (stored.highest_key, max_new_key) if k is not None]
            )
            self._update(
                table,
                folders=(*stored.folders, *folders),
                highest_key=max(keys, default=None),
            )

    def _update(self, table: Table, /, **changes) -> None:
        with self._lock:
            self.tables[table.name] = dataclasses.replace(self.stored(table), **changes)


class Warehouse:
    """A warehouse on shared storage that supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_path(spark, location)

    def open(self) -> Snapshot:
        """Return the latest snapshot."""
        version, manifest = read_latest_manifest(self.spark, self.location)
        entries = manifest.get("tables", {})
        tables = {name: self._decode(name, entry) for name, entry in entries.items()}
        return Snapshot(self.spark, version, tables, manifest.get("notes", {}))

    def read(self, table: Table) -> DataFrame:
        return self.open().read(table)

    def star(self) -> Star:
        return self.open().star()

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, which changes after a warehouse reset."""
        return f"{self.location}/_streams/{self.open().notes.get('cleared_in', 0)}/{stream_name}"

    def begin(self) -> Transaction:
        return Transaction(self.open(), self.location)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block succeeds."""
        txn = self.begin()
        yield txn
        self.publish(txn)

    def publish(self, txn: Transaction) -> None:
        """Commit the transaction atomically, making its changes visible to new readers."""
        if txn.database:
            catalog.ensure_database(self.spark, txn.database, self.location)
        if (txn.tables, txn.notes) != (txn.base.tables, txn.base.notes):
            tables = {name: self._encode(stored) for name, stored in txn.tables.items()}
            manifest = {"tables": tables, "notes": txn.notes}
            write_manifest(self.spark, self.location, txn.number, manifest)
        if txn.database:
            self._update_catalog(txn.database)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and failed jobs, for a retention policy to expire.

        The list also includes the uncommitted folders of any job that is still running.
        """
        all_folders = glob_paths(self.spark, f"{self.location}/[a-z]*/[0-9]*")
        folders = (
            folder
            for stored in self.open().tables.values()
            for folder in stored.folders
        )
        referenced_folders = {
            re.sub(r"(/\w+=[^/]+)+$", "", folder) for folder in folders
        }
        return sorted(set(all_folders) - referenced_folders)

    def _update_catalog(self, database: str) -> None:
        with _CATALOG_UPDATE_LOCK:
            snapshot = self.open()
            folders = {
                stored.table: stored.folders for stored in snapshot.tables.values()
            }
            catalog.publish_snapshot_to_catalog(
                self.spark, database, self.location, snapshot.number, folders
            )

    def _encode(self, stored: StoredTable) -> dict:
        """Build a manifest entry. Managed folder paths are relative so the warehouse can be moved."""
        return {
            "comment": stored.table.comment,
            "key": stored.table.key,
            "by_batch": stored.table.by_batch,
            "by_month": stored.table.by_month,
            "schema": stored.table.schema.jsonValue(),
            "folders": [
                folder.removeprefix(f"{self.location}/") for folder in stored.folders
            ],
            "highest_key": stored.highest_key,
        }

    def _decode(self, name: str, entry: dict) -> StoredTable:
        table = Table(
            name=name,
            comment=entry["comment"],
            key=entry["key"],
            by_batch=entry["by_batch"],
            by_month=entry.get("by_month", False),
            fields=tuple(
                Field(f.name, f.dataType) for f in StructType.fromJson(entry["schema"])
            ),
        )
        folders = tuple(
            f if ":/" in f else f"{self.location}/{f}" for f in entry["folders"]
        )
        return StoredTable(table, folders, entry["highest_key"])


def get_partition_value(folder: str, partition_col: str) -> str | None:
    """Parse a partition value from a folder path. Return None if it is missing or null."""
    match = re.search(
        rf"/\d{{8}}T\w+(?:/\w+=[^/]+)*/{partition_col}=(?!__HIVE_DEFAULT)([^/]+)",
        folder,
    )
    return match and match[1]


def _parse_batch_id(folder: str) -> int | None:
    batch = get_partition_value(folder, "batch")
    return batch and int(batch)


def _parse_release_number(folder: str) -> int:
    match = re.search(r"_r(\d+)(/\w+=[^/]+)*$", folder)
    return int(match[1]) if match else 1
