"""Create a warehouse and populate it from an existing star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.model import DIMENSIONS, FACT_SALES, MONTHLY_SALES, STAR_TABLES, Table
from starmart.operators.columns import union_all
from starmart.plans.monthly import rebuild_monthly_sales
from starmart.session import run_in_parallel
from starmart.star import Star
from starmart.storage import catalog
from starmart.storage.warehouse import Warehouse

CORE_TABLES = (*STAR_TABLES, MONTHLY_SALES)


def create_warehouse(
    spark: SparkSession, name: str | None, location: str, *, reset: bool = False
) -> Warehouse:
    """Create the five star schema tables, the monthly totals and the summary view if missing.

    ``name`` is the catalog database to register them in; None skips catalog registration.
    Existing tables are dropped and recreated empty only if ``reset`` is true.
    """
    warehouse = Warehouse(spark, location)
    with warehouse.change() as draft:
        name = name or draft.database
        if reset:
            if name:
                catalog.ensure_database(spark, name, warehouse.location)
                catalog.drop_objects(spark, name, draft.all_tables())
            draft.clear()
        if name:
            draft.notes["database"] = name
        for table in CORE_TABLES:
            draft.create(table)
    return warehouse


def import_star(warehouse: Warehouse, source: Star) -> None:
    """Copy all rows of another star schema into an empty warehouse and build the monthly totals."""
    with warehouse.change() as draft:
        if non_empty := [
            table.name for table in STAR_TABLES if draft.stored(table).folders
        ]:
            raise ValueError(
                f"An import needs empty tables, but there are rows in {non_empty}"
            )
        copy_tasks = (
            partial(draft.replace, table, source.read(table)) for table in DIMENSIONS
        )
        run_in_parallel(warehouse.spark, *copy_tasks)
        draft.replace(FACT_SALES, source.facts, order=["date_key", "sale_key"])
        rebuild_monthly_sales(draft)


def clone_star(
    spark: SparkSession,
    paths: Mapping[Table, str],
    location: str,
    name: str | None = None,
) -> Warehouse:
    """Create a warehouse as a shallow clone of exported Parquet tables.

    Data files are immutable, so the clone is independent even though no data is copied. The
    exported facts are treated as history and belong to no batch. They are not partitioned by month
    until the tables are clustered, so cluster them before running regular loads into the clone.
    """
    warehouse = Warehouse(spark, location)
    with warehouse.change() as draft:
        if draft.tables:
            raise ValueError(f"There is a warehouse at {location} already")
        if name:
            draft.notes["database"] = name
        for table in CORE_TABLES:
            draft.create(table)
        for table, path in paths.items():
            draft.attach(table, path)
    return warehouse


def count_objects(spark: SparkSession, name: str) -> DataFrame:
    """Return the row count of each core table and the summary view, queried through the catalog."""
    object_types = {table.name: "table" for table in CORE_TABLES} | {
        catalog.SUMMARY_VIEW: "view"
    }
    return union_all(
        spark.table(catalog.quote_qualified_name(name, object_name)).agg(
            lit(object_name).alias("object_name"),
            lit(object_type).alias("kind"),
            count("*").alias("row_count"),
        )
        for object_name, object_type in object_types.items()
    )
