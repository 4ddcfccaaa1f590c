"""Readers for a data directory containing one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMER_FEED, PRODUCT_FEED, REGION_FEED, SALES_FEED, Table
from starmart.sources.feeds import Feeds, conform_feed
from starmart.star import Star

STAGED_FEEDS = {
    "sales": SALES_FEED,
    "products": PRODUCT_FEED,
    "customers": CUSTOMER_FEED,
    "regions": REGION_FEED,
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_star(spark: SparkSession, data_dir: str, prefix: str = "") -> Star:
    """Read an exported star schema for reporting, with an optional file name prefix."""
    return Star(
        lambda table: read_table(
            spark, data_dir, replace(table, name=prefix + table.name)
        )
    )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and conform one staged feed: sales, products, customers or regions."""
    return conform_feed(feed, read_table(spark, data_dir, STAGED_FEEDS[feed]))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read and conform all four staged feeds for loading."""
    return Feeds(**{feed: read_feed(spark, data_dir, feed) for feed in STAGED_FEEDS})
