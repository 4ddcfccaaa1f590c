"""End-to-end ETL from raw feeds to the star schema, with quarantine, monthly totals and audit."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.model import (
    BATCH_ID,
    CREATED_AT,
    FILE_ID,
    FILE_NAME,
    STAR_TABLES,
    Table,
    text_fields,
)
from starmart.operators.dedup import filter_new_rows
from starmart.plans.audit import LoadCounts, get_latest_audit, record_load
from starmart.plans.dimensions import load_dates, load_members
from starmart.plans.facts import load_sales
from starmart.plans.monthly import update_monthly_sales
from starmart.plans.schema import create_warehouse, import_star
from starmart.quality.sales import PreparedSales, SaleRules
from starmart.reports.dashboards import store_dashboard
from starmart.session import run_in_parallel
from starmart.sources.feeds import Feeds
from starmart.sources.files import FeedLocations, read_feed_files
from starmart.sources.uploads import Uploads
from starmart.star import Star
from starmart.storage.warehouse import Transaction, Warehouse

REFUSED_FILES = Table(
    name="refused_files",
    comment="Uploads that gave no records, with the cause",
    fields=(
        BATCH_ID,
        FILE_ID,
        FILE_NAME,
        *text_fields("feed", "status", "cause"),
        CREATED_AT,
    ),
)


def load_feeds(
    warehouse: Warehouse,
    feeds: Feeds,
    load_time: datetime,
    *,
    batch_id: int | None = None,
    atomic: bool = True,
    recount: bool = False,
    more_files: bool = False,
    partial_regions: bool = True,
) -> DataFrame:
    """Load new dimension members, then facts, then monthly totals, and return the audit rows.

    The load is idempotent: rerunning it after a success or a failure creates no duplicates.

    :param batch_id: load only this batch of the feeds, and mark it as completed.
    :param atomic: commit the load in a single transaction. If false, new members are committed
        before the facts are loaded, so that they and their keys survive a restart.
    :param recount: read every table back for the audit, which scans one column of all facts.
    :param more_files: accept sales from additional files for a batch that is already loaded.
    :param partial_regions: allow partial matches between a region and an alias.
    """
    spark = warehouse.spark
    if batch_id is not None:
        feeds = feeds.batch(batch_id)

    def scan_sales_and_load_dates(
        draft: Transaction,
    ) -> tuple[PreparedSales, LoadCounts]:
        sales = PreparedSales.scan(feeds.sales)
        return sales, load_dates(draft, sales.order_dates(), load_time)

    draft = warehouse.begin()
    (sales, dates), rules, *members = run_in_parallel(
        spark,
        partial(scan_sales_and_load_dates, draft),
        partial(
            SaleRules, feeds.products, feeds.regions, partial_regions=partial_regions
        ),
        *(
            partial(load_members, draft, *feed, load_time)
            for feed in feeds.by_dimension().items()
        ),
    )
    if not atomic:
        warehouse.publish(draft)
        draft = warehouse.begin()

    counts = [
        *members,
        dates,
        load_sales(draft, sales, rules, load_time, more_files=more_files),
    ]
    run_in_parallel(
        spark,
        partial(update_monthly_sales, draft),
        partial(
            record_load, draft, counts, load_time, batch_id=batch_id, recount=recount
        ),
    )
    warehouse.publish(draft)
    return get_latest_audit(draft)


def load_files(
    warehouse: Warehouse, locations: FeedLocations, load_time: datetime, **options
) -> DataFrame:
    """Load CSV, JSON and workbook files. ``options`` are passed to :func:`load_feeds`."""
    return load_feeds(
        warehouse, read_feed_files(warehouse.spark, locations), load_time, **options
    )


def load_uploads(
    warehouse: Warehouse,
    files: DataFrame,
    batch_id: int,
    load_time: datetime,
    **options,
) -> DataFrame:
    """Load uploaded files as one batch. Rejected files are recorded and don't fail the load."""
    uploads = Uploads.decode(files).staged()
    audit_columns = {"batch_id": lit(batch_id), "created_at": lit(load_time)}
    rejected = uploads.refused().withColumns(audit_columns).to(REFUSED_FILES.schema)
    with warehouse.change() as draft:
        dedup_key = ["batch_id", "file_id", "file_name"]
        draft.append(
            REFUSED_FILES,
            filter_new_rows(rejected, draft.read(REFUSED_FILES), dedup_key),
        )
    return load_feeds(
        warehouse, uploads.feeds(batch_id), load_time, batch_id=batch_id, **options
    )


def load_and_report(
    spark: SparkSession,
    name: str | None,
    location: str,
    feeds: Feeds,
    output: str,
    load_time: datetime,
    history: Star | None = None,
) -> DataFrame:
    """Create the warehouse, load the feeds and store the dashboard's datasets, in that order.

    ``history`` is imported if the warehouse is still empty. If a step fails, its exception
    propagates and the remaining steps are skipped.
    """
    warehouse = create_warehouse(spark, name, location)
    snapshot = warehouse.open()
    if history is not None and not any(
        snapshot.stored(table).folders for table in STAR_TABLES
    ):
        import_star(warehouse, history)
    load_feeds(warehouse, feeds, load_time)
    return store_dashboard(warehouse.star(), output)
