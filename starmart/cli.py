"""The command line: ``python -m starmart COMMAND WAREHOUSE [options]``.

Every command returns a DataFrame or nothing. A result is shown, or stored with ``--output``.
"""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart import model
from starmart.operators.columns import MissingColumnsError
from starmart.plans import (
    archive,
    batches,
    databases,
    dimensions,
    edits,
    etl,
    layout,
    mergers,
    monthly,
    schema,
)
from starmart.plans.facts import RedeliveryError
from starmart.quality import duplicates, integrity
from starmart.reports import (
    adhoc,
    customers,
    dashboards,
    hierarchies,
    products,
    sales,
    trends,
)
from starmart.session import build_session
from starmart.sources import exports
from starmart.sources.database import Database
from starmart.sources.files import FeedLocations, read_feed_files
from starmart.sources.passages import UnreadableFileError
from starmart.sources.tables import read_feeds, read_star, read_table
from starmart.star import Star
from starmart.storage.folders import ConcurrentWriteError
from starmart.storage.outputs import store_table
from starmart.storage.warehouse import Warehouse
from starmart.streaming import intake, loads, totals
from starmart.streaming.job import read_parquet_stream

REPORTS = {
    "revenue-by-category": sales.revenue_by_category,
    "monthly-trend": sales.monthly_sales_trend,
    "quarterly-performance": sales.quarterly_performance,
    "sales-by-region": sales.sales_by_region,
    "customer-segments": sales.customer_segments,
    "top-products": sales.top_products,
    "top-customers": sales.top_customers,
    "kpis": sales.revenue_kpis,
    "sales-detail": sales.sales_detail,
    "product-hierarchy": hierarchies.product_hierarchy,
    "geography": hierarchies.geography,
    "weekday-pattern": trends.weekday_pattern,
    "monthly-growth": trends.monthly_growth,
    "rolling-totals": trends.rolling_totals,
    "forecast": trends.forecast_revenue,
    "discount-impact": trends.discount_impact,
    "top-products-per-region": products.top_products_per_region,
    "abc-classes": products.abc_classes,
    "price-variance": products.price_variance,
    "lifetime-value": customers.lifetime_value,
    "cohort-retention": customers.cohort_retention,
    "foreign-key-violations": integrity.foreign_key_violations,
    "key-uniqueness": integrity.key_uniqueness,
    "rule-violations": integrity.rule_violations,
    "reloaded-facts": lambda star: duplicates.reloaded_facts(star.facts),
}

# Each stream with the table whose rows it expects in the watched folder.
STREAMS = {
    "load-sales": (loads.load_sales, model.SALES_FEED),
    "load-customers": (loads.load_customers, model.CUSTOMER_FEED),
    "apply-product-edits": (loads.apply_product_edits, model.DIMENSION_EDITS),
    "stage-uploads": (intake.stage_uploads, model.INBOX_FILES),
    "drop-resent-sales": (intake.drop_resent_sales, model.SALES_FEED),
    "feed-health": (intake.watch_feed_health, model.SALES_FEED),
    "monthly-totals": (totals.total_months, model.FACT_SALES),
    "region-days": (totals.total_region_days, model.FACT_SALES),
}

MAX_DISPLAY_ROWS = 50
CONNECTION_HELP = "a JSON file with the url and other JDBC options, such as user"
# Failures that a message explains better than a stack trace.
EXPECTED_ERRORS = (
    ConcurrentWriteError,
    FileExistsError,
    MissingColumnsError,
    RedeliveryError,
    UnreadableFileError,
)


def create(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables and the summary view, and optionally import a star."""
    schema.create_warehouse(
        warehouse.spark, args.name, warehouse.location, reset=args.reset
    )
    if args.data:
        schema.import_star(warehouse, read_star(warehouse.spark, args.data))
    elif args.database:
        schema.import_star(warehouse, _load_star(warehouse, args))


def load_files(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load a delivery of CSV, JSON and workbook files."""
    files = (args.sales, args.products, args.customers, args.regions)
    locations = FeedLocations(
        *files, args.batch_id, args.date_format, not args.ignore_line_no
    )
    if args.database and args.replace:
        raise SystemExit("--replace is for a warehouse, not for a SQL database")
    if args.database:
        database = _create_database(warehouse.spark, args)
        databases.load_into_database(
            database, locations, warehouse, args.load_time, more_files=args.more_files
        )
        return databases.database_contents(database, with_view=False)
    if not args.replace:
        options = {"atomic": not args.stepwise, "recount": args.recount}
        return etl.load_files(
            warehouse, locations, args.load_time, more_files=args.more_files, **options
        )
    if args.batch_id is None:
        raise SystemExit("--replace needs --batch-id")
    feeds = read_feed_files(warehouse.spark, locations)
    return batches.replace_batch(warehouse, feeds, args.batch_id, args.load_time)


def load_staged(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load one batch of the staged feeds, or every batch that is not finished yet."""
    feeds = read_feeds(warehouse.spark, args.data)
    if args.batch_id is None:
        return batches.load_pending_batches(warehouse, feeds, args.load_time)
    return batches.load_batch(warehouse, feeds, args.batch_id, args.load_time)


def load_uploads(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the uploaded files as one delivery."""
    files = read_table(warehouse.spark, args.data, model.INBOX_FILES)
    return etl.load_uploads(warehouse, files, args.batch_id, args.load_time)


def retry(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Judge the quarantined sales again, and load those that now pass."""
    feeds = read_feeds(warehouse.spark, args.data)
    return batches.retry_rejected_sales(warehouse, feeds, args.load_time)


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite stored products and customers with the staged feeds' latest values."""
    feeds = read_feeds(warehouse.spark, args.data)
    dimensions.merge_catalog(warehouse, feeds.products, args.load_time)
    dimensions.merge_customers(warehouse, feeds.customers, args.load_time)


def merge_star(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge another shop's star in, matching members by their ids."""
    imported = read_star(warehouse.spark, args.data, args.prefix)
    return mergers.merge_star(warehouse, imported, args.shop, args.load_time)


def remove_reloaded(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Move the facts that a repeated load stored again to the archive."""
    return archive.remove_reloaded_facts(warehouse).orderBy("year", "month")


def edit(warehouse: Warehouse, args: Namespace) -> None:
    """Apply the manual edits to products, customers and regions."""
    changes = read_table(warehouse.spark, args.data, model.DIMENSION_EDITS)
    for dimension in (model.DIM_PRODUCT, model.DIM_CUSTOMER, model.DIM_REGION):
        edits.apply_edits(warehouse, dimension, changes)


def refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Recompute the stored monthly totals."""
    job = (
        monthly.refresh_changed_months
        if args.changed
        else monthly.refresh_monthly_sales
    )
    return job(warehouse).orderBy("year", "month")


def optimize(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Sort and compact the tables, and refresh their statistics if they are in the catalog."""
    job = (
        layout.cluster_and_analyze
        if warehouse.open().database
        else layout.cluster_tables
    )
    return job(warehouse)


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that the current release does not read."""
    for folder in warehouse.unused_folders():
        print(folder)


def report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a report or an integrity check."""
    star = _load_star(warehouse, args)
    return REPORTS[args.name](star.after_discount() if args.net else star)


def dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store a dashboard's datasets, one folder per panel."""
    star = _load_star(warehouse, args)
    store = dashboards.store_kpi_dashboard if args.kpi else dashboards.store_dashboard
    return store(star.after_discount() if args.net else star, args.to).orderBy(
        "panel", "rank_no"
    )


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a SQL statement over the tables and the summary view."""
    parameters = dict(parameter.split("=", 1) for parameter in args.param)
    return adhoc.run_sql(warehouse.open(), args.statement, parameters)


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the stored sales as CSV, or the stored customers as JSON."""
    job = exports.export_sales if args.what == "sales" else exports.export_customers
    job(warehouse.star(), args.to)


def publish(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Bring the copy of the star schema in a SQL database up to date."""
    return databases.publish_star(
        warehouse.star(), _create_database(warehouse.spark, args)
    )


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the Parquet files that appear in a folder, resuming where the job last stopped."""
    build, table = STREAMS[args.name]
    inputs = [read_parquet_stream(warehouse.spark, args.folder, table, args.max_files)]
    if build is loads.load_sales:
        if args.data is None:
            raise SystemExit("load-sales needs --data for the product and region feeds")
        feeds = read_feeds(warehouse.spark, args.data)
        inputs += [feeds.products, feeds.regions]
    job = build(warehouse, *inputs)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="A sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable,
        *,
        data: bool = False,
        timed: bool = False,
        database: str | None = None,
    ) -> Callable:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, database=None)
        sub.add_argument("warehouse", help="the warehouse's location")
        sub.add_argument(
            "--output", help="store the result here as Parquet instead of showing it"
        )
        if data:
            sub.add_argument("data", help="the folder with the staged tables")
        if database:
            sub.add_argument("--database", help=f"{database}: {CONNECTION_HELP}")
        if database or run is publish:
            sub.add_argument(
                "--connections", type=int, default=8, help="how many to use at once"
            )
        if timed:
            now = datetime.now(UTC)
            sub.add_argument(
                "--load-time", type=_instant, default=now, help="ISO 8601, or now"
            )
        return sub.add_argument

    option = command(create, database="import from a SQL database")
    option("--name", help="register the tables in the catalog under this database name")
    option("--import", dest="data", help="a folder with the five tables to copy in")
    option("--reset", action="store_true", help="drop everything and start empty")

    option = command(
        load_files, timed=True, database="load a SQL database, keep rejects here"
    )
    for feed in ("sales", "products", "customers", "regions"):
        option(f"--{feed}", required=True, help="a file, folder or glob")
    option(
        "--batch-id", type=int, help="the delivery's number, unless the files carry it"
    )
    option("--date-format", help="a further format of order dates, such as dd/MM/yyyy")
    option(
        "--ignore-line-no",
        action="store_true",
        help="order rows by file, not by their line_no",
    )
    option(
        "--more-files", action="store_true", help="add further files to a stored batch"
    )
    option(
        "--recount", action="store_true", help="add every table's totals to the audit"
    )
    option(
        "--stepwise",
        action="store_true",
        help="publish new members before loading facts",
    )
    option(
        "--replace",
        action="store_true",
        help="replace the batch's stored facts and rejects",
    )

    command(load_staged, data=True, timed=True)(
        "--batch-id", type=int, help="only this delivery"
    )
    command(load_uploads, data=True, timed=True)("--batch-id", type=int, required=True)
    command(retry, data=True, timed=True)
    command(merge, data=True, timed=True)
    option = command(merge_star, data=True, timed=True)
    option("--shop", required=True, help="the name under which its facts can be traced")
    option("--prefix", default="", help="what the names of its five tables start with")
    command(remove_reloaded)
    command(edit, data=True)
    command(refresh)(
        "--changed", action="store_true", help="only the months with new facts"
    )
    command(optimize)
    command(unused)

    option = command(report, database="read a SQL database instead")
    option("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    option("--net", action="store_true", help="revenue after discount")

    option = command(dashboard, database="read a SQL database instead")
    option("to", help="the location of the datasets")
    option("--kpi", action="store_true", help="the small four-chart dashboard")
    option("--net", action="store_true", help="revenue after discount")

    option = command(sql)
    option("statement")
    option(
        "--param", action="append", default=[], metavar="NAME=VALUE", help="fills :NAME"
    )

    option = command(export)
    option("what", choices=["sales", "customers"])
    option("to", help="the location of the export")

    command(publish)("database", help=CONNECTION_HELP)

    option = command(stream)
    option("name", choices=STREAMS, metavar="name", help=", ".join(STREAMS))
    option("folder", help="the folder to watch")
    option(
        "--data",
        help="the folder with the staged product and region feeds, for load-sales",
    )
    option("--every", help="keep running at an interval such as '1 minute'")
    option("--max-files", type=int, help="the most files per micro-batch")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), args.warehouse)
    needs_warehouse = args.run is publish or not (args.run is create or args.database)
    if needs_warehouse and not warehouse.open().tables:
        raise SystemExit(
            f"There is no warehouse at {warehouse.location}; run create first"
        )
    try:
        result = args.run(warehouse, args)
    except EXPECTED_ERRORS as error:
        raise SystemExit(str(error)) from error
    if result is not None and args.output:
        store_table(result, args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _create_database(spark: SparkSession, args: Namespace) -> Database:
    options = json.loads(Path(args.database).read_text(encoding="utf-8"))
    return Database(spark, options.pop("url"), options, args.connections)


def _load_star(warehouse: Warehouse, args: Namespace) -> Star:
    if args.database:
        return databases.snapshot(_create_database(warehouse.spark, args))
    return warehouse.star()


def _instant(text: str) -> datetime:
    """A time without a zone is taken as UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
