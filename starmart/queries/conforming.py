"""Standalone queries for each step that prepares a data directory's feeds for loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIMENSION_KEYS,
    FEED_ORDER,
    MEASURES,
    SALES_FEED,
)
from starmart.operators import regions, sampling
from starmart.operators.columns import union_all
from starmart.operators.dedup import keep_first
from starmart.plans.dimensions import find_new_members
from starmart.quality.members import MemberFeed, build_sales_calendar
from starmart.quality.sales import resolve_stored_keys
from starmart.queries.trial import SEED
from starmart.sources.files import write_csv
from starmart.sources.tables import read_feed, read_feeds, read_star, read_table
from starmart.storage.outputs import store_table
from starmart.storage.scratch import scratch_folder


def build_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region aliases and their match priorities."""
    return regions.alias_map(read_feed(spark, data_dir, "regions"))


def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each region spelling in the sales feed is normalized.

    The output is partitioned by match kind; ``match_kind=none`` lists spellings that need an alias.
    """
    sales = read_feed(spark, data_dir, "sales")
    region_feed = read_feed(spark, data_dir, "regions")
    spellings = regions.summarize_region_spellings(sales, region_feed)
    return store_table(
        spellings, scratch_folder(spark, "region_spellings"), "match_kind"
    )


def assign_customer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a region to each raw customer row based on its country."""
    customers = read_feed(spark, data_dir, "customers")
    enriched = regions.assign_region(customers, read_feed(spark, data_dir, "regions"))
    return enriched.select("line_no", "customer_id", "country", "region")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer feed by customer_id, keeping the first row even if it is invalid."""
    deduplicated = keep_first(
        read_feed(spark, data_dir, "customers"), ["customer_id"], FEED_ORDER
    )
    return deduplicated.select("line_no", "batch_id", *DIM_CUSTOMER.member_columns)


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date dimension rows for the order dates in the sales feed."""
    return build_sales_calendar(read_feed(spark, data_dir, "sales"))


def anti_join_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the members that a load would insert into each dimension."""
    star = read_star(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    incoming = {
        dim: MemberFeed(dim, feed).valid() for dim, feed in feeds.by_dimension().items()
    }
    incoming[DIM_DATE] = build_sales_calendar(feeds.sales)
    return union_all(
        find_new_members(
            dimension,
            df.select(*dimension.natural_key).distinct(),
            star.read(dimension),
        )
        .select(lit(dimension.name), col(*dimension.natural_key).cast("string"))
        .toDF("table_name", "member_id")
        for dimension, df in incoming.items()
    )


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's surrogate keys and measures (null if unresolved) and ``in_catalog``."""
    resolved = resolve_stored_keys(
        read_star(spark, data_dir), read_feeds(spark, data_dir)
    )
    return resolved.select("line_no", *DIMENSION_KEYS, *MEASURES, "in_catalog")


def sample_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random catalog product to each sale, as a baseline for actual purchases."""
    sales = read_table(spark, data_dir, SALES_FEED).select("line_no")
    list_price = col("unit_price").alias("list_price")
    products = read_star(spark, data_dir).products.select(
        "product_key", "product_id", list_price
    )
    return sampling.sample_join(
        sales, products, row_id="line_no", pool_id="product_key", seed=SEED
    )


def mask_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales feed as CSV with 2% of its discounts blanked, as test input for a load."""
    sales = read_table(spark, data_dir, SALES_FEED)
    masked = sampling.mask_fraction(
        sales, "discount", 0.02, row_id="line_no", seed=SEED
    )
    write_csv(masked.drop("masked"), scratch_folder(spark, "masked_sales"))
    return masked.select("line_no", "sale_id", "discount", "masked")
