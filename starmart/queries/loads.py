"""Load and maintenance jobs, each run on a sandbox copy of a data directory's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from starmart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    DIMENSION_EDITS,
    DIMENSION_KEYS,
    FACT_SALES,
    INBOX_FILES,
    MEASURES,
    Dimension,
)
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_lookup_tables
from starmart.plans import (
    archive,
    batches,
    dimensions,
    edits,
    etl,
    extend,
    facts,
    layout,
    mergers,
    monthly,
    schema,
)
from starmart.quality.members import MemberFeed
from starmart.quality.sales import dry_run
from starmart.queries.trial import now, generate_sandbox_name, create_sandbox_warehouse
from starmart.reports.trends import discount_impact
from starmart.sources.tables import read_feed, read_feeds, read_star, read_table
from starmart.storage.scratch import materialize, scratch_folder
from starmart.storage.warehouse import Warehouse

AUDIT_COLUMNS = (
    "table_name",
    "processed",
    "rejected",
    "inserted",
    "ignored",
    "rows_after",
    "revenue_after",
)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the star schema, and return row counts per table and view.

    Creation runs a second time after the import to demonstrate that it is idempotent.
    """
    name = generate_sandbox_name()
    location = scratch_folder(spark, "warehouse")
    schema.import_star(
        schema.create_warehouse(spark, name, location), read_star(spark, data_dir)
    )
    schema.create_warehouse(spark, name, location)
    return schema.count_objects(spark, name)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged feeds and return the load audit."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    return etl.load_feeds(warehouse, feeds, now(), recount=True).select(*AUDIT_COLUMNS)


def load_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded files as a single batch and return the load audit."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    files_df = read_table(spark, data_dir, INBOX_FILES)
    audit_df = etl.load_uploads(
        warehouse, files_df, batch_id=1, load_time=now(), recount=True
    )
    return audit_df.select(*AUDIT_COLUMNS)


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the star schema, load the feeds, and build the dashboard."""
    return etl.load_and_report(
        spark,
        name=generate_sandbox_name(),
        location=scratch_folder(spark, "warehouse"),
        feeds=read_feeds(spark, data_dir),
        output=scratch_folder(spark, "dashboard"),
        load_time=now(),
        history=read_star(spark, data_dir),
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from the catalog and return the product dimension."""
    return _load_dimension(spark, data_dir, DIM_PRODUCT, "products")


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new order dates from the sales feed and return the date dimension."""
    return _load_dimension(spark, data_dir, DIM_DATE, "sales")


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from the feed and return the customer dimension."""
    return _load_dimension(spark, data_dir, DIM_CUSTOMER, "customers")


def load_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new regions from the feed and return the region dimension."""
    return _load_dimension(spark, data_dir, DIM_REGION, "regions")


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged feeds and return the newly inserted fact rows."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    etl.load_feeds(warehouse, read_feeds(spark, data_dir), now())
    release = warehouse.open()
    new_facts_df = release.read(FACT_SALES, release.batches(FACT_SALES))
    lineage_columns = ["line_no", "batch_id", "sale_key", "order_id"]
    return new_facts_df.select(
        *lineage_columns, *DIMENSION_KEYS, *MEASURES, "net_amount"
    )


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales that a load would reject, without loading anything."""
    with create_sandbox_warehouse(spark, data_dir).change() as draft:
        facts.quarantine_sales(
            draft, dry_run(draft.star(), read_feeds(spark, data_dir)), now()
        )
    return draft.read(facts.REJECTED_SALES).select("line_no", "batch_id", "reasons")


def quarantine_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid product, customer and region rows and return their errors by column."""
    feeds = read_feeds(spark, data_dir).by_dimension()
    invalid_df = union_all(MemberFeed(*feed).invalid() for feed in feeds.items())
    with create_sandbox_warehouse(spark, data_dir).change() as draft:
        dimensions.quarantine_members(draft, invalid_df, now())
    validation_errors = explode("reasons").alias("column_name", "reason")
    return draft.read(dimensions.REJECTED_MEMBERS).select(
        "feed", "line_no", validation_errors
    )


def load_incremental_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending batches sequentially and return one audit row per batch."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return batches.load_pending_batches(warehouse, read_feeds(spark, data_dir), now())


def retry_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch, then recover rejected sales whose dimension rows came in another batch."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    batches.load_pending_batches(warehouse, feeds, now())
    return batches.retry_rejected_sales(warehouse, feeds, now()).select(
        "line_no",
        "batch_id",
        "raw.product_id",
        "raw.customer_id",
        "first_reasons",
        "total_amount",
    )


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the materialized monthly sales aggregate."""
    return monthly.refresh_monthly_sales(create_sandbox_warehouse(spark, data_dir))


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed and return the dimension with each row's merge action."""
    feed_df = read_feed(spark, data_dir, "customers")
    merged_df = dimensions.merge_customers(
        create_sandbox_warehouse(spark, data_dir), feed_df, now()
    )
    return merged_df.select(DIM_CUSTOMER.key, *DIM_CUSTOMER.member_columns, "action")


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest product catalog and return the dimension with each row's merge action."""
    feed_df = read_feed(spark, data_dir, "products")
    merged_df = dimensions.merge_catalog(
        create_sandbox_warehouse(spark, data_dir), feed_df, now()
    )
    return merged_df.select(DIM_PRODUCT.key, *DIM_PRODUCT.member_columns, "action")


def update_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual edits and return the updated product dimension."""
    return _edit_dimension(spark, data_dir, DIM_PRODUCT)


def update_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual edits and return the updated customer dimension."""
    return _edit_dimension(spark, data_dir, DIM_CUSTOMER)


def update_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual edits and return the updated region dimension."""
    return _edit_dimension(spark, data_dir, DIM_REGION)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's list price history as an SCD Type 2 table."""
    edits_df = read_table(spark, data_dir, DIMENSION_EDITS)
    return edits.store_price_history(
        create_sandbox_warehouse(spark, data_dir), edits_df
    )


def add_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city dimension and return every fact row with its city."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    extend.add_dimension(warehouse, extend.DIM_CITY, DIM_CUSTOMER, now())
    return _with_cities(
        warehouse, warehouse.read(FACT_SALES), "sale_key", "total_amount"
    )


def load_extended_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the city dimension, load the staged feeds, and return the new facts with their cities."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    extend.add_dimension(warehouse, extend.DIM_CITY, DIM_CUSTOMER, now())
    etl.load_feeds(warehouse, read_feeds(spark, data_dir), now())
    release = warehouse.open()
    new_facts_df = release.read(FACT_SALES, release.batches(FACT_SALES))
    return _with_cities(
        warehouse, new_facts_df, "line_no", "customer_key", "total_amount"
    )


def merge_imported_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sister shop's star schema and return the outcome of each imported fact row."""
    imported_star = read_star(spark, data_dir, prefix="import_")
    return mergers.merge_star(
        create_sandbox_warehouse(spark, data_dir), imported_star, "sister_shop", now()
    )


def remove_reloaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive fact rows duplicated by repeated loads and return monthly totals and removals."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    monthly.refresh_monthly_sales(warehouse)
    return archive.remove_reloaded_facts(warehouse)


def backfill_net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the net amount on all fact rows and return the discount impact report."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    extend.backfill_net_amount(warehouse)
    return discount_impact(warehouse.star())


def cluster_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tables for data skipping and return their refreshed statistics."""
    return layout.cluster_and_analyze(
        create_sandbox_warehouse(spark, data_dir, generate_sandbox_name())
    )


def _with_cities(warehouse: Warehouse, sales_df: DataFrame, *columns: str) -> DataFrame:
    cities_df = warehouse.read(extend.DIM_CITY).select("city_key", "country", "city")
    joined_df = join_lookup_tables(
        sales_df, {"city_key": cities_df}, row_id=["sale_key"]
    )
    return joined_df.select(*columns, *cities_df.columns)


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, feed_name: str
) -> DataFrame:
    feed_df = read_feed(spark, data_dir, feed_name)
    with create_sandbox_warehouse(spark, data_dir).change() as draft:
        if dimension is DIM_DATE:
            order_dates_df = materialize(
                feed_df.select("order_date").distinct(), "order_dates"
            )
            dimensions.load_dates(draft, order_dates_df, now())
        else:
            dimensions.load_members(draft, dimension, feed_df, now())
    members_by_is_new = {
        False: draft.base.read(dimension),
        True: draft.changed_rows(dimension),
    }
    return union_all(
        members_df.select(
            dimension.key, *dimension.member_columns, lit(is_new).alias("is_new")
        )
        for is_new, members_df in members_by_is_new.items()
    )


def _edit_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    edits_df = read_table(spark, data_dir, DIMENSION_EDITS)
    updated_df = edits.apply_edits(
        create_sandbox_warehouse(spark, data_dir), dimension, edits_df
    )
    return updated_df.select(dimension.columns)
