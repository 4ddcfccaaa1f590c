"""Profiling and data quality checks for a data directory's feeds and star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMER_FEED, PRODUCT_FEED, REGION_FEED, SALES_FEED
from starmart.operators.columns import union_all
from starmart.quality import duplicates, integrity, profiles
from starmart.quality.sales import dry_run, reconcile
from starmart.sources.tables import read_feed, read_feeds, read_star, read_table
from starmart.storage.outputs import store_table
from starmart.storage.scratch import scratch_folder


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four feeds for review before loading."""
    return profiles.summarize_feeds(read_feeds(spark, data_dir))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed."""
    return profiles.count_feed_rows(read_feeds(spark, data_dir))


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the revenue and date range of the raw sales feed."""
    return profiles.profile_sales(read_feed(spark, data_dir, "sales"))


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw product catalog rows per category."""
    return profiles.count_products_per_category(read_feed(spark, data_dir, "products"))


def customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw customer rows per segment."""
    return profiles.count_customers_per_segment(read_feed(spark, data_dir, "customers"))


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw sales feed per batch."""
    return profiles.profile_columns(read_table(spark, data_dir, SALES_FEED))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customer and product IDs appear in at least 1% of sales feed rows."""
    sales_df = read_table(spark, data_dir, SALES_FEED)
    return profiles.find_frequent_ids(
        sales_df, ["customer_id", "product_id"], share=0.01
    )


def reconcile_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sales load and report row counts and amounts for loaded and rejected sales."""
    return reconcile(dry_run(read_star(spark, data_dir), read_feeds(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the fact foreign keys that have no matching dimension row."""
    violations_df = integrity.foreign_key_violations(read_star(spark, data_dir))
    return store_table(violations_df, scratch_folder(spark, "foreign_key_violations"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key uniqueness. Duplicates are expected in the feeds but not in the warehouse."""
    key_by_feed = {
        PRODUCT_FEED: "product_id",
        CUSTOMER_FEED: "customer_id",
        REGION_FEED: "region_name",
    }
    feed_profiles = (
        integrity.profile_key_uniqueness(
            read_table(spark, data_dir, feed), feed.name, key
        )
        for feed, key in key_by_feed.items()
    )
    return union_all(
        [integrity.key_uniqueness(read_star(spark, data_dir)), *feed_profiles]
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each null, length and range constraint."""
    return integrity.rule_violations(read_star(spark, data_dir))


def find_reloaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that were likely duplicated by a repeated load."""
    return duplicates.reloaded_facts(read_star(spark, data_dir).facts)


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer IDs that likely belong to the same person."""
    return duplicates.link_customers(read_table(spark, data_dir, CUSTOMER_FEED))
