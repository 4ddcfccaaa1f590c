"""Audit metrics for each load, stored alongside the warehouse data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions.money import total
from starmart.model import (
    BATCH_ID,
    BIGINT,
    CREATED_AT,
    DIMENSIONS,
    FACT_SALES,
    REVENUE,
    Field,
    Table,
)
from starmart.operators.columns import union_all
from starmart.session import create_local_dataframe
from starmart.storage.warehouse import Transaction, Snapshot

log = logging.getLogger(__name__)

LOAD_AUDIT = Table(
    name="load_audit",
    comment="One row per load and table; batch_id is set where the load took one named delivery",
    fields=(
        Field("load_no", BIGINT),
        BATCH_ID,
        Field("table_name"),
        Field("processed", BIGINT),
        Field("rejected", BIGINT),
        Field("inserted", BIGINT),
        Field("ignored", BIGINT),
        Field("revenue_loaded", REVENUE),
        Field("rows_after", BIGINT),
        Field("revenue_after", REVENUE),
        CREATED_AT,
    ),
)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts and loaded revenue for one table in a single load."""

    table_name: str
    processed: int
    rejected: int
    inserted: int
    revenue_loaded: Decimal | None = None

    @property
    def ignored(self) -> int:
        """Number of duplicate or existing dimension rows, or previously loaded sales."""
        return self.processed - self.rejected - self.inserted


def record_load(
    draft: Transaction,
    counts: Sequence[LoadCounts],
    load_time: datetime,
    *,
    batch_id: int | None = None,
    recount: bool = False,
) -> None:
    """Log and store a load's counts. ``recount`` rereads each table to add its post-load totals."""
    for count in counts:
        log.info(
            "%s: %d processed, %d inserted, %d rejected, %d ignored",
            *(
                count.table_name,
                count.processed,
                count.inserted,
                count.rejected,
                count.ignored,
            ),
        )
    load_ids = {"load_no": draft.number, "batch_id": batch_id}
    rows = {
        c.table_name: {**asdict(c), "ignored": c.ignored, **load_ids} for c in counts
    }
    if recount:
        for totals in _compute_table_totals(draft).collect():
            rows[totals["table_name"]].update(totals.asDict())
    audit = create_local_dataframe(
        draft.spark, rows.values(), LOAD_AUDIT.schema
    ).coalesce(1)
    draft.append(LOAD_AUDIT, audit.withColumn("created_at", lit(load_time)))
    draft.notes["last_load_no"] = draft.number


def get_latest_audit(snapshot: Snapshot) -> DataFrame:
    """Return the audit rows for the most recent load."""
    return snapshot.read(LOAD_AUDIT).filter(
        col("load_no") == snapshot.notes.get("last_load_no")
    )


def get_batch_audit(snapshot: Snapshot) -> DataFrame:
    """Return dimension inserts, loaded and skipped facts, and revenue per completed batch.

    Counts are recorded at load time and are unaffected by later corrections and retries.
    """

    def get_metric(table: Table, metric: str):
        return when(col("table_name") == table.name, col(metric))

    dimension_inserts = (
        F.sum(get_metric(dim, "inserted")).alias(
            f"{dim.name.removeprefix('dim_')}s_inserted"
        )
        for dim in DIMENSIONS
    )
    return (
        snapshot.read(LOAD_AUDIT)
        .dropna(subset=["batch_id"])
        .groupBy("batch_id")
        .agg(
            *dimension_inserts,
            F.sum(get_metric(FACT_SALES, "inserted")).alias("facts_loaded"),
            F.sum(get_metric(FACT_SALES, "rejected")).alias("facts_skipped"),
            total(get_metric(FACT_SALES, "revenue_loaded")).alias("revenue_loaded"),
        )
    )


def _compute_table_totals(snapshot: Snapshot) -> DataFrame:
    def aggregate_table(table: Table, *extra_aggs):
        name = lit(table.name).alias("table_name")
        return snapshot.read(table).agg(
            name, F.count("*").alias("rows_after"), *extra_aggs
        )

    fact_totals = aggregate_table(
        FACT_SALES, total("total_amount").alias("revenue_after")
    )
    return union_all([fact_totals, *map(aggregate_table, DIMENSIONS)])
