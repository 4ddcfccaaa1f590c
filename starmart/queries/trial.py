"""Sandbox warehouses for running jobs without modifying the production warehouse."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starmart.model import STAR_TABLES
from starmart.plans.schema import clone_star
from starmart.sources.tables import table_path
from starmart.storage.folders import unique_name
from starmart.storage.scratch import scratch_folder
from starmart.storage.warehouse import Warehouse

SEED = 42


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> Warehouse:
    """Clone the star schema in ``data_dir``, registering it in the catalog if ``name`` is given."""
    paths = {table: table_path(data_dir, table) for table in STAR_TABLES}
    return clone_star(spark, paths, scratch_folder(spark, "warehouse"), name)


def generate_sandbox_name() -> str:
    """Generate a unique database name."""
    return f"trial_{unique_name().lower()}"


def now() -> datetime:
    return datetime.now(UTC)
