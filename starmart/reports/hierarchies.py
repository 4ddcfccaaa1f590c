"""Hierarchical rollups. ``level`` distinguishes subtotals from groups with a null label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping, when

from starmart.functions.money import safe_divide
from starmart.star import Star, fact_aggregates, rollup_aggregates


def product_hierarchy(star: Star) -> DataFrame:
    """Roll up yearly sales and exact distinct buyers by subcategory, category and overall."""
    hierarchy = ["year", "category", "subcategory"]
    # Pre-aggregate by customer so the three grouping sets expand totals rather than fact rows.
    customer_totals = (
        star.joined(product=["category", "subcategory"], date=["year"])
        .groupBy(*hierarchy, "customer_key")
        .agg(*fact_aggregates())
    )
    level = (
        when(grouping("category") == 1, "total")
        .when(grouping("subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    totals = customer_totals.groupingSets(
        [hierarchy[:1], hierarchy[:2], hierarchy], *hierarchy
    ).agg(
        level.alias("level"),
        *rollup_aggregates(),
        count_distinct("customer_key").alias("unique_customers"),
    )
    metric_columns = ["orders", "units", "revenue", "unique_customers"]
    return totals.select("year", "level", "category", "subcategory", *metric_columns)


def geography(star: Star) -> DataFrame:
    """Roll up sales by continent, region and customer country, with share of parent revenue."""
    hierarchy = ["continent", "region_name", "country"]
    level = (
        when(grouping("continent") == 1, "total")
        .when(grouping("region_name") == 1, "continent")
        .when(grouping("country") == 1, "region")
        .otherwise("country")
    )
    country_totals = star.totals(
        customer=["country"], region=["continent", "region_name"]
    )
    totals = country_totals.rollup(*hierarchy).agg(
        level.alias("level"), *rollup_aggregates()
    )

    level = col("level")
    sibling_window = Window.partitionBy(
        level,
        when(level != "continent", col("continent")),
        when(level == "country", col("region_name")),
    )
    share = when(
        level != "total", safe_divide("revenue", F.sum("revenue").over(sibling_window))
    )
    return totals.select(
        "level", *hierarchy, "orders", "revenue", share.alias("parent_share")
    )
