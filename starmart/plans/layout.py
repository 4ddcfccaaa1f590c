"""Cluster tables for data skipping and refresh their statistics.

Parquet has no indexes, so selective reads rely on sort order: when each file covers a narrow range
of a column, readers can skip files using min/max statistics. The rewrite also compacts the many
small folders created by frequent loads.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, count, map_entries, xxhash64

from starmart.model import (
    BIGINT,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    DIMENSION_KEYS,
    FACT_SALES,
    TEXT,
    Field,
    Table,
)
from starmart.session import run_in_parallel, create_local_dataframe
from starmart.storage.catalog import get_storage_table_name
from starmart.storage.warehouse import Transaction, Warehouse

SORT_COLUMNS = {
    FACT_SALES: ("date_key", "product_key"),
    DIM_PRODUCT: ("category",),
    DIM_CUSTOMER: ("segment",),
    DIM_REGION: ("country",),
}
# The columns that reports join and filter on.
ANALYZED_COLUMNS = {**SORT_COLUMNS, FACT_SALES: DIMENSION_KEYS}

COLUMN_STATISTICS = Table(
    name="column_statistics",
    comment="The statistics last gathered on the columns that reports join and filter on",
    fields=(
        Field("table_name"),
        Field("column_name"),
        Field("row_count", BIGINT),
        Field("null_count", BIGINT),
        Field("min_key", BIGINT),
        Field("max_key", BIGINT),
        Field("distinct_estimate", BIGINT),
    ),
)


def cluster_tables(warehouse: Warehouse, max_folders: int = 32) -> None:
    """Sort the star schema tables and compact others with more than ``max_folders`` extra folders.

    Nothing is committed if the rewrite loses or changes a row.
    """
    with warehouse.change() as draft:
        # Sort by the unique key last so that the rows of a skewed value can span several files.
        sort_keys = {
            table.name: [*columns, table.key] for table, columns in SORT_COLUMNS.items()
        }
        tasks = []
        for table in draft.all_tables():
            extra_folders = len(draft.stored(table).folders) - len(draft.batches(table))
            if table.name in sort_keys or extra_folders > max_folders:
                tasks.append(
                    partial(_rewrite_table, draft, table, sort_keys.get(table.name, []))
                )
        run_in_parallel(warehouse.spark, *tasks)


def cluster_and_analyze(warehouse: Warehouse) -> DataFrame:
    """Cluster the tables, then refresh the catalog statistics and save a copy to a table."""
    spark = warehouse.spark
    database = warehouse.open().database
    if database is None:
        raise ValueError(
            "Statistics live in the catalog, so the warehouse needs a name"
        )
    cluster_tables(warehouse)
    with warehouse.change() as draft:
        tasks = (
            partial(_analyze_table, spark, database, table)
            for table in ANALYZED_COLUMNS
        )
        rows = [
            row for table_rows in run_in_parallel(spark, *tasks) for row in table_rows
        ]
        statistics = create_local_dataframe(spark, rows, COLUMN_STATISTICS.schema)
        draft.replace(COLUMN_STATISTICS, statistics.coalesce(1))
    return draft.read(COLUMN_STATISTICS)


def _rewrite_table(draft: Transaction, table: Table, order: list[str]) -> None:
    rows = draft.read(table)
    original_fingerprint, _ = run_in_parallel(
        draft.spark,
        partial(_compute_fingerprint, rows),
        partial(draft.replace, table, rows if order else rows.hint("rebalance"), order),
    )
    if _compute_fingerprint(draft.read(table)) != original_fingerprint:
        raise RuntimeError(f"Rewriting {table.name} changed its rows")


def _compute_fingerprint(rows: DataFrame) -> Row:
    """Return the row count and a checksum of all values that is independent of row order."""
    hashable = (
        map_entries(c) if dtype.startswith("map") else c for c, dtype in rows.dtypes
    )
    return rows.agg(count("*"), bit_xor(xxhash64(*hashable))).first()


def _analyze_table(spark: SparkSession, database: str, table: Table) -> list[dict]:
    name = get_storage_table_name(database, table)
    columns = ANALYZED_COLUMNS[table]
    spark.sql(
        f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(columns)}"
    )
    row_count = spark.table(name).count()

    def get_column_statistics(column: str) -> dict:
        stats = dict(spark.sql(f"DESCRIBE EXTENDED {name} {column}").collect())
        has_min_max = row_count and table.field(column).type != TEXT
        return {
            "table_name": table.name,
            "column_name": column,
            "row_count": row_count,
            "null_count": int(stats["num_nulls"]),
            "min_key": int(stats["min"]) if has_min_max else None,
            "max_key": int(stats["max"]) if has_min_max else None,
            "distinct_estimate": int(stats["distinct_count"]),
        }

    return [get_column_statistics(column) for column in columns]
