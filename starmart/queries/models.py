"""Machine learning models trained on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.models import categories, clusters, segments
from starmart.queries.trial import SEED
from starmart.sources.tables import read_feed, read_star
from starmart.storage.scratch import scratch_folder


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by purchasing behavior."""
    output_dir = scratch_folder(spark, "clusters")
    return clusters.cluster_customers(
        read_star(spark, data_dir), output_dir, clusters=5, seed=SEED
    )


def predict_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer segments from purchases and return them with the stored segments."""
    output_dir = scratch_folder(spark, "segment_model")
    return segments.predict_segments(read_star(spark, data_dir), output_dir)


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new product's category from its name and return it with the feed's category."""
    products_df = read_star(spark, data_dir).products
    catalog_df = read_feed(spark, data_dir, "products")
    return categories.suggest_categories(
        products_df, catalog_df, scratch_folder(spark, "category_model")
    )
