"""Maintain the monthly sales aggregate table.

Distinct customer counts are not additive across loads, so a month is always recomputed from all
its facts. The previous totals stay readable until the new ones are committed.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from starmart.functions.dates import month_label
from starmart.model import DIM_DATE, FACT_SALES, MONTHLY_SALES
from starmart.reports.sales import monthly_sales
from starmart.session import create_local_dataframe
from starmart.star import Star
from starmart.storage.warehouse import Transaction, Snapshot, Warehouse

_MONTH_COLUMNS = ["year", "month"]
# Snapshot metadata keys: whether the totals cover every fact, the created_at watermark, and the
# last snapshot processed by a refresh.
_COMPLETE_KEY = "monthly_sales_complete"
_REFRESH_WATERMARK_KEY = "monthly_sales_refreshed_to"
_REFRESHED_SNAPSHOT_KEY = "monthly_sales_refreshed_release"


def refresh_monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Recompute every month and return the stored table."""
    with warehouse.change() as draft:
        rebuild_monthly_sales(draft)
    return warehouse.read(MONTHLY_SALES)


def refresh_changed_months(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Recompute only the months with a fact created at or after ``since``.

    By default this resumes from the last watermark, reading only newly stored facts and the months
    they affect. The first run, or a run with ``since``, scans ``created_at`` for all facts.
    Returns the stored table, with ``refreshed`` flagging the recomputed months.
    """
    with warehouse.change() as draft:
        last_snapshot = 0 if since else draft.notes.get(_REFRESHED_SNAPSHOT_KEY, 0)
        new_folders = draft.folders_after(FACT_SALES, last_snapshot)
        since, new_facts = since or get_refresh_watermark(draft), draft.read_folders(
            FACT_SALES, new_folders
        )
        if new_folders:
            draft.notes[_REFRESHED_SNAPSHOT_KEY] = draft.base.number
        if since is not None:
            new_facts = new_facts.filter(col("created_at") >= since)
        months = _replace_months(draft, new_facts)
        max_created_micros = new_facts.agg(unix_micros(F.max("created_at"))).first()[0]
        if max_created_micros is not None:
            since = datetime.fromtimestamp(0, UTC) + timedelta(
                microseconds=max_created_micros
            )
        if since is not None:
            draft.notes[_REFRESH_WATERMARK_KEY] = since.isoformat()
    flags = months.withColumn("refreshed", lit(True))
    return (
        warehouse.read(MONTHLY_SALES)
        .join(flags, _MONTH_COLUMNS, "left")
        .fillna({"refreshed": False})
    )


def get_refresh_watermark(snapshot: Snapshot) -> datetime | None:
    """Return the ``created_at`` watermark saved by :func:`refresh_changed_months`, if any."""
    watermark = snapshot.notes.get(_REFRESH_WATERMARK_KEY)
    return datetime.fromisoformat(watermark) if watermark else None


def rebuild_monthly_sales(draft: Transaction) -> None:
    draft.replace(MONTHLY_SALES, monthly_sales(draft.star()))
    draft.notes[_COMPLETE_KEY] = True


def update_monthly_sales(
    draft: Transaction, changed_facts: DataFrame | None = None
) -> None:
    """Recompute months where the transaction added or removed facts, reading only their folders."""
    if not draft.notes.get(_COMPLETE_KEY):
        rebuild_monthly_sales(draft)
    else:
        _replace_months(draft, changed_facts or draft.changed_rows(FACT_SALES))


def mark_monthly_sales_stale(draft: Transaction) -> None:
    """Record that facts were added without an update, so the next update rebuilds all months."""
    draft.notes[_COMPLETE_KEY] = False


def get_fact_months(snapshot: Snapshot, facts: DataFrame) -> dict[str, dict]:
    """Return the distinct year and month pairs of the facts' dates, keyed by month label."""
    dates = snapshot.read(DIM_DATE).join(
        facts.select("date_key").distinct(), "date_key", "left_semi"
    )
    months = dates.select(month_label().alias("label"), *_MONTH_COLUMNS).collect()
    return {month["label"]: month.asDict() for month in months}


def _replace_months(draft: Transaction, changed_facts: DataFrame) -> DataFrame:
    """Recompute the months affected by ``changed_facts`` and return those months."""
    affected = get_fact_months(draft, changed_facts)
    months = create_local_dataframe(
        draft.spark, affected.values(), MONTHLY_SALES.schema[:2]
    )
    if affected:
        # Also reads attached history and facts with unknown dates, as they have no month partition.
        facts = draft.read_folders(
            FACT_SALES, draft.folders_with(FACT_SALES, "month", affected)
        )
        dates = draft.read(DIM_DATE).filter(month_label().isin(*affected))
        recomputed = monthly_sales(Star({FACT_SALES: facts, DIM_DATE: dates}.get))
        unchanged = draft.read(MONTHLY_SALES).filter(~month_label().isin(*affected))
        draft.replace(MONTHLY_SALES, unchanged.unionByName(recomputed))
    return months
