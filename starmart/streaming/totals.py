"""Streaming aggregations over facts. Each table covers exactly the facts its stream processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, when
from pyspark.sql.types import DateType

from starmart.functions.dates import to_month_index, utc_midnight, from_month_index
from starmart.model import BIGINT, MONTHLY_SALES, REVENUE, Field, Table
from starmart.operators.columns import union_all
from starmart.plans.monthly import mark_monthly_sales_stale
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.streaming.job import StreamJob

# A fact is late if created more than this many days after the start of its order date (UTC).
ALLOWED_LATENESS_DAYS = 7

MONTHLY_BUYERS = Table(
    name="monthly_buyers",
    comment="The buyers that the streamed monthly totals have counted",
    fields=(Field("month_number", BIGINT), Field("customer_key", BIGINT)),
)

STREAMED_MONTHLY_SALES = replace(
    MONTHLY_SALES,
    name="streamed_monthly_sales",
    comment="The monthly totals of the streamed facts",
)

DAILY_REGION_REVENUE = Table(
    name="daily_region_revenue",
    comment="Order lines and revenue per day and region, with late facts apart",
    fields=(
        Field("full_date", DateType()),
        Field("region_name"),
        Field("orders", BIGINT),
        Field("revenue", REVENUE),
        Field("late_orders", BIGINT),
        Field("late_revenue", REVENUE),
    ),
)


def total_months(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Maintain the monthly totals from a stream of all facts, with exact distinct buyer counts.

    The stream aggregates into its own table and copies that to the monthly table, so a concurrent
    load or refresh that rebuilds the monthly table cannot cause double counting.
    """
    return StreamJob("total_months", warehouse, facts, _update_monthly_sales)


def total_region_days(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Maintain revenue per day and region. Late facts are reported separately, never dropped."""
    return StreamJob(
        "total_region_days", warehouse, facts, _update_daily_region_revenue
    )


def _update_monthly_sales(draft: Transaction, facts: DataFrame) -> None:
    buyers = draft.star().with_facts(facts).monthly_buyers()
    buyers = materialize(buyers.withColumn("month_number", to_month_index()), "buyers")

    # The month range filter is pushed down to the scan, which skips files outside the range.
    min_month, max_month = buyers.agg(
        F.min("month_number"), F.max("month_number")
    ).first()
    existing = draft.read(MONTHLY_BUYERS).filter(
        col("month_number").between(min_month, max_month)
    )
    draft.append(
        MONTHLY_BUYERS, buyers.join(existing, MONTHLY_BUYERS.columns, "left_anti")
    )

    new_buyers = draft.changed_rows(MONTHLY_BUYERS).withColumns(
        {**from_month_index("month_number"), "unique_customers": lit(1)}
    )
    new_sales = buyers.withColumnsRenamed(
        {"revenue": "monthly_revenue", "orders": "total_orders"}
    )
    _merge_totals(
        draft, STREAMED_MONTHLY_SALES, ["year", "month"], new_sales, new_buyers
    )
    draft.replace(MONTHLY_SALES, draft.read(STREAMED_MONTHLY_SALES))
    mark_monthly_sales_stale(draft)


def _update_daily_region_revenue(draft: Transaction, facts: DataFrame) -> None:
    late_cutoff = utc_midnight(date_add("full_date", ALLOWED_LATENESS_DAYS))
    is_late = coalesce(col("created_at") > late_cutoff, lit(False))

    def build_measures(prefix: str, condition: Column) -> dict[str, Column]:
        revenue = when(condition, col("total_amount")).otherwise(0)
        return {f"{prefix}orders": condition.cast(BIGINT), f"{prefix}revenue": revenue}

    joined_df = (
        draft.star()
        .with_facts(facts)
        .joined(date=["full_date"], region=["region_name"])
    )
    deltas = joined_df.withColumns(
        build_measures("", ~is_late) | build_measures("late_", is_late)
    )
    _merge_totals(draft, DAILY_REGION_REVENUE, ["full_date", "region_name"], deltas)


def _merge_totals(
    draft: Transaction, table: Table, keys: list[str], *deltas: DataFrame
) -> None:
    """Sum ``deltas`` by key into a small aggregate table, which serves as the stream's state."""
    sums = (F.sum(name).alias(name) for name in table.columns if name not in keys)
    draft.replace(
        table, union_all([draft.read(table), *deltas]).groupBy(*keys).agg(*sums)
    )
