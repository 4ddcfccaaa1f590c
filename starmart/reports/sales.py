"""Standard sales reports used by the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.functions.dates import month_label, quarter_label
from starmart.functions.money import divide_half_up, format_currency, total
from starmart.model import MEASURES, REVENUE
from starmart.operators.sizing import repartition_if_small
from starmart.reports.ranking import ranked, with_share
from starmart.star import Star

SALES_DETAIL_COLUMNS = (
    "sale_key",
    *("full_date", "year", "month", "day_of_week"),
    *("product_id", "product_name", "category", "subcategory", "list_price"),
    *("customer_id", "customer_name", "segment", "customer_country", "city"),
    *("region_name", "region_country", "continent"),
    *MEASURES,
)


def revenue_by_category(star: Star) -> DataFrame:
    """Return revenue and order line count per product category, highest revenue first."""
    totals = star.totals(product=["category"])
    totals = totals.select("category", "revenue", col("orders").alias("order_count"))
    return ranked(totals, "revenue", "category")


def monthly_sales(star: Star) -> DataFrame:
    """Return revenue, exact distinct buyers and order line count for each month with sales."""
    return (
        star.monthly_buyers()
        .groupBy("year", "month")
        .agg(
            total("revenue").alias("monthly_revenue"),
            count("*").alias("unique_customers"),
            F.sum("orders").alias("total_orders"),
        )
    )


def monthly_sales_trend(star: Star) -> DataFrame:
    """Return monthly revenue and distinct buyers in chronological order, with chart labels."""
    revenue = col("monthly_revenue").alias("revenue")
    label = month_label().alias("year_month")
    monthly_totals = monthly_sales(star).select(
        "year", "month", revenue, "unique_customers", label
    )
    return monthly_totals.orderBy("year", "month")


def quarterly_performance(star: Star) -> DataFrame:
    """Return revenue per calendar quarter in chronological order, with chart labels."""
    quarterly_totals = star.totals(date=["year", "quarter"]).select(
        "year", "quarter", "revenue"
    )
    return quarterly_totals.withColumn("year_quarter", quarter_label()).orderBy(
        "year", "quarter"
    )


def sales_by_region(star: Star) -> DataFrame:
    """Return revenue, order line count and revenue share per region, highest revenue first."""
    totals = star.totals(region=["region_name"]).select(
        "region_name", "revenue", "orders"
    )
    return ranked(with_share(totals, "revenue"), "revenue", "region_name")


def customer_segments(star: Star) -> DataFrame:
    """Return buyer count, revenue and revenue share per segment, including the null segment."""
    totals = (
        star.customer_totals()
        .join(star.customers, "customer_key")
        .groupBy("segment")
        .agg(
            count("*").alias("customer_count"), total("revenue").alias("total_revenue")
        )
    )
    return ranked(with_share(totals, "total_revenue"), "total_revenue", "segment")


def top_products(star: Star, limit: int = 10) -> DataFrame:
    """Return the top products by revenue. Products with the same name are grouped together."""
    totals = star.totals(product=["product_name"])
    totals = totals.select("product_name", "revenue", col("units").alias("units_sold"))
    return ranked(totals, "revenue", "product_name", limit)


def top_customers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue. Customers with the same name are grouped together."""
    totals = star.totals(customer=["customer_name"])
    totals = totals.select("customer_name", col("revenue").alias("lifetime_value"))
    return ranked(totals, "lifetime_value", "customer_name", limit)


def revenue_kpis(star: Star) -> DataFrame:
    """Return one row with total and average monthly revenue and their formatted labels.

    The average only includes months with sales.
    """
    monthly_totals = star.totals(date=["year", "month"])
    avg_revenue = divide_half_up("total_revenue", "months", REVENUE)
    return (
        monthly_totals.agg(
            total("revenue").alias("total_revenue"), count("*").alias("months")
        )
        .withColumn("avg_monthly_revenue", avg_revenue)
        .withColumn("total_label", format_currency("total_revenue"))
        .withColumn("avg_label", format_currency("avg_monthly_revenue"))
    )


def sales_detail(star: Star) -> DataFrame:
    """Join fact rows to their dimension attributes, for tools that need a denormalized table."""
    list_price = col("unit_price").alias("list_price")
    country = col("country")
    customer_columns = ["customer_id", "customer_name", "segment"]
    star = star.with_facts(repartition_if_small(star.facts, ["sale_key"]))
    return star.joined(
        product=["product_id", "product_name", "category", "subcategory", list_price],
        customer=[*customer_columns, country.alias("customer_country"), "city"],
        date=["full_date", "year", "month", "day_of_week"],
        region=["region_name", country.alias("region_country"), "continent"],
    ).select(*SALES_DETAIL_COLUMNS)
