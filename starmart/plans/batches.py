"""Batch operations: load batches in order, replace a batch, and retry quarantined sales."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from starmart.functions.money import total
from starmart.model import FACT_SALES, ORIGIN_COLUMNS
from starmart.operators.columns import union_all
from starmart.plans.audit import get_batch_audit, get_latest_audit, record_load
from starmart.plans.dimensions import load_dates
from starmart.plans.etl import load_feeds
from starmart.plans.facts import REJECTED_SALES, append_sales
from starmart.plans.monthly import update_monthly_sales
from starmart.quality.sales import PreparedSales, SaleRules
from starmart.session import run_in_parallel
from starmart.sources.feeds import Feeds
from starmart.star import fact_aggregates
from starmart.storage.warehouse import Transaction, Snapshot, Warehouse


def load_batch(
    warehouse: Warehouse, feeds: Feeds, batch_id: int, load_time: datetime
) -> DataFrame:
    """Load one batch. The cost scales with the batch size and the months it affects."""
    return load_feeds(warehouse, feeds, load_time, batch_id=batch_id)


def load_pending_batches(
    warehouse: Warehouse, feeds: Feeds, load_time: datetime
) -> DataFrame:
    """Load pending batches, oldest first, and return the audit rows for all batches."""
    completed = get_batch_audit(warehouse.open()).select("batch_id").collect()
    for batch_id in sorted(
        set(feeds.batch_ids()) - {row["batch_id"] for row in completed}
    ):
        load_batch(warehouse, feeds, batch_id, load_time)
    return get_batch_audit(warehouse.open())


def replace_batch(
    warehouse: Warehouse, feeds: Feeds, batch_id: int, load_time: datetime
) -> DataFrame:
    """Replace a batch's stored facts and rejected rows by reloading its sales from the feeds.

    Sales are validated against the existing dimension members and the full product feed. The
    replacement is atomic, and no other batch is read or rewritten.
    """
    with warehouse.change() as draft:
        draft.drop_batch(FACT_SALES, batch_id)
        draft.drop_batch(REJECTED_SALES, batch_id)
        _load_sales(draft, feeds.batch(batch_id).sales, feeds, load_time)
    return get_latest_audit(draft)


def retry_rejected_sales(
    warehouse: Warehouse, feeds: Feeds, load_time: datetime
) -> DataFrame:
    """Revalidate quarantined sales against the current dimensions and the product and region feeds.

    Valid sales move from quarantine to the fact table under their original batch. Returns these
    facts, each with the ``raw`` values and ``first_reasons`` that it was quarantined with.
    """
    with warehouse.change() as draft:
        quarantined = draft.read(REJECTED_SALES)
        draft.truncate(REJECTED_SALES)
        _load_sales(
            draft, quarantined.select(*ORIGIN_COLUMNS, "raw.*"), feeds, load_time
        )

    origin = struct(*ORIGIN_COLUMNS).alias("_origin")
    previous_rejects = quarantined.select(
        origin, "raw", col("reasons").alias("first_reasons")
    )
    recovered = draft.changed_rows(FACT_SALES).select("*", origin)
    return recovered.join(previous_rejects, "_origin").drop("_origin")


def summarize_batches(snapshot: Snapshot) -> DataFrame:
    """Return fact and reject counts and revenue per batch. Imported history has a null batch_id."""
    facts = snapshot.read(FACT_SALES).select("batch_id", "sale_key", "total_amount")
    rejects = snapshot.read(REJECTED_SALES).select("batch_id", "reasons")
    history = snapshot.spark.range(1).select(lit(None).cast("bigint").alias("batch_id"))
    return (
        union_all([facts, rejects, history])
        .groupBy("batch_id")
        .agg(
            count("sale_key").alias("facts"),
            count("reasons").alias("rejects"),
            total("total_amount").alias("revenue"),
        )
    )


def summarize_batches_by_date(snapshot: Snapshot) -> DataFrame:
    """Aggregate facts by batch and order date to show late-arriving sales."""
    batch_star = snapshot.star().with_facts(
        snapshot.read(FACT_SALES, snapshot.batches(FACT_SALES))
    )
    return (
        batch_star.joined(date=["full_date"])
        .groupBy("batch_id", "full_date")
        .agg(*fact_aggregates(), total("net_amount").alias("net_revenue"))
        .withColumnRenamed("orders", "facts")
    )


def _load_sales(
    draft: Transaction, df: DataFrame, feeds: Feeds, load_time: datetime
) -> None:
    """Load sales against the existing dimension members, inserting only missing dates."""
    sales, rules = run_in_parallel(
        draft.spark,
        partial(PreparedSales.scan, df),
        partial(SaleRules, feeds.products, feeds.regions),
    )
    date_counts = load_dates(draft, sales.order_dates(), load_time)
    counts = [date_counts, append_sales(draft, sales, rules, load_time)]
    run_in_parallel(
        draft.spark,
        partial(update_monthly_sales, draft),
        partial(record_load, draft, counts, load_time),
    )
