"""Product reports: regional rankings, ABC classes, price variance and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, row_number, when, zeroifnull

from starmart.functions.money import total
from starmart.functions.text import is_present
from starmart.model import REVENUE
from starmart.operators.numbering import add_row_numbers
from starmart.operators.pairs import find_frequent_pairs
from starmart.reports.ranking import best_first
from starmart.star import Star, fact_aggregates

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_per_region(star: Star, limit: int = 5) -> DataFrame:
    """Return the top product names by revenue for each region and quarter."""
    group_columns = ["region_name", "year", "quarter"]
    totals = star.totals(
        product=["product_name"], date=["year", "quarter"], region=["region_name"]
    )
    rank = row_number().over(
        Window.partitionBy(*group_columns).orderBy(
            *best_first("revenue", "product_name")
        )
    )
    # Spark applies the limit within each task before the window's shuffle.
    top_products = totals.withColumn("rank_no", rank).filter(col("rank_no") <= limit)
    return top_products.selectExpr(
        *group_columns, "rank_no", "product_name", "revenue", "units AS units_sold"
    )


def abc_classes(star: Star) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative share, or unsold."""
    product_totals = star.facts.groupBy("product_key").agg(*fact_aggregates())
    products = star.products.join(product_totals, "product_key", "left").select(
        "product_key", "product_id", "orders", zeroifnull("revenue").alias("revenue")
    )
    ranked = add_row_numbers(
        products,
        [desc("revenue"), "product_key"],
        "rank_no",
        running_totals={"cumulative_revenue": "revenue"},
    ).withColumn("cumulative_revenue", col("cumulative_revenue").cast(REVENUE))

    total_revenue = ranked.agg(total("revenue")).scalar()
    scaled_preceding_revenue = (col("cumulative_revenue") - col("revenue")) * 100
    abc_class = (
        when(isnull("orders"), "unsold")
        .when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class).drop("orders")


def price_variance(star: Star) -> DataFrame:
    """Compare sale prices to list price for each product sold. A negative gap means below list."""
    unit_price = col("unit_price")
    list_price = col("list_price")
    totals_by_price = star.facts.groupBy("product_key", "unit_price").agg(
        *fact_aggregates()
    )
    products = star.products.select(
        "product_key", "product_id", unit_price.alias("list_price")
    )
    return (
        totals_by_price.join(products, "product_key")
        .groupBy("product_key", "product_id", "list_price")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(when(unit_price != list_price, col("orders")).otherwise(0)).alias(
                "off_list_orders"
            ),
            F.min(unit_price).alias("min_price"),
            F.max(unit_price).alias("max_price"),
            total(col("units") * (unit_price - list_price)).alias("price_gap"),
        )
    )


def find_frequent_product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` raw orders, with their lift."""
    order_lines = sales.filter(is_present("order_id") & is_present("product_id"))
    pairs = find_frequent_pairs(
        order_lines.selectExpr("order_id AS basket", "product_id AS item"), min_orders
    )
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
