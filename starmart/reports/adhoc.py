"""Ad hoc SQL queries over the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from starmart.storage.catalog import SUMMARY_VIEW, SUMMARY_VIEW_QUERY
from starmart.storage.warehouse import Snapshot


def run_sql(
    snapshot: Snapshot, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL that references the warehouse tables and summary view by name.

    Each is registered as a session-scoped temporary view over the same snapshot, so concurrent
    loads cannot affect the result. ``parameters`` supplies values for named markers such as
    ``:region``. Spark binds them as literals, which prevents SQL injection.
    """
    for table in snapshot.all_tables():
        snapshot.read(table).createOrReplaceTempView(table.name)
    snapshot.spark.sql(SUMMARY_VIEW_QUERY.format(tables="")).createOrReplaceTempView(
        SUMMARY_VIEW
    )
    return snapshot.spark.sql(statement, dict(parameters or {}))
