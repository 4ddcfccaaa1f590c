"""Customer lifetime value and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    months_between,
    trunc,
    zeroifnull,
)

from starmart.functions.money import safe_divide, total
from starmart.operators.numbering import rank_descending
from starmart.star import Star, fact_aggregates


def summarize_customer_purchases(star: Star) -> DataFrame:
    """Aggregate orders, units, revenue, purchase days and first/last purchase by customer_key."""
    return (
        star.joined(date=["full_date"])
        .groupBy("customer_key")
        .agg(
            *fact_aggregates(),
            count_distinct("full_date").alias("purchase_days"),
            F.min("full_date").alias("first_purchase"),
            F.max("full_date").alias("last_purchase"),
        )
    )


def lifetime_value(star: Star) -> DataFrame:
    """Return purchase activity, lifetime value and value rank for each customer.

    Customers with no purchases are included, and ties share a rank.
    """
    customers = star.customers.join(
        summarize_customer_purchases(star), "customer_key", "left"
    ).select(
        "customer_key",
        "customer_id",
        zeroifnull("orders").alias("orders"),
        zeroifnull("purchase_days").alias("purchase_days"),
        zeroifnull("revenue").alias("lifetime_value"),
        "first_purchase",
        "last_purchase",
    )
    ranked = rank_descending(
        customers, "lifetime_value", "value_rank", row_id="customer_key"
    )
    return ranked.select(*customers.columns, "value_rank")


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, omitting months with no purchases."""
    # Aggregating to one row per customer and month keeps the window partitions below small.
    customer_months = (
        star.joined(date=[trunc("full_date", "month").alias("month")])
        .groupBy("customer_key", "month")
        .agg(*fact_aggregates())
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    ).withColumn("retention", safe_divide("active_customers", "cohort_size"))
