"""Time series sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from starmart.functions.dates import to_month_index, from_month_index
from starmart.functions.money import safe_divide, total
from starmart.model import REVENUE
from starmart.star import Star, fact_aggregates, rollup_aggregates, with_net_amount


def weekday_pattern(star: Star) -> DataFrame:
    """Aggregate sales by region and day of week, averaging revenue over days with sales."""
    daily_totals = star.totals(
        date=["full_date", "day_of_week", "is_weekend"], region=["region_name"]
    )
    weekday_totals = daily_totals.groupBy(
        "region_name", "day_of_week", "is_weekend"
    ).agg(count("*").alias("selling_days"), *rollup_aggregates())
    return weekday_totals.drop("units").withColumn(
        "avg_daily_revenue", safe_divide("revenue", "selling_days")
    )


def monthly_growth(star: Star) -> DataFrame:
    """Compute YTD revenue and month-over-month and year-over-year growth per category.

    Growth is null if the base month has no revenue; there is no fallback to an earlier month.
    """
    category_window = Window.partitionBy("category").orderBy(to_month_index())
    ytd_window = Window.partitionBy("category", "year").orderBy("month")

    def growth_rate(lag_months: int) -> Column:
        base_revenue = F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(col("revenue") - base_revenue, base_revenue)

    monthly_totals = _monthly_category_totals(star).withColumns(
        {"mom_growth": growth_rate(1), "yoy_growth": growth_rate(12)}
    )
    ytd_revenue = F.sum("revenue").over(ytd_window).cast(REVENUE).alias("ytd_revenue")
    return monthly_totals.select(
        "category", "year", "month", "revenue", ytd_revenue, "mom_growth", "yoy_growth"
    )


def forecast_revenue(star: Star, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly revenue per category using least-squares linear regression.

    All categories are fitted over the same range, from the first to the last month with any sale.
    A category's missing months count as 0; they add nothing to the sums, so no gap filling is needed.
    """
    month_index = to_month_index()
    regression_stats = (
        _monthly_category_totals(star)
        .groupBy("category")
        .agg(
            total("revenue").alias("revenue"),
            F.sum(month_index.cast("int") * col("revenue")).alias("weighted"),
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
        )
    )
    global_window = Window.partitionBy()
    month_bounds = {
        "first": F.min("first").over(global_window),
        "last": F.max("last").over(global_window),
    }
    first = col("first")
    last = col("last")
    revenue = col("revenue")
    n_months = (last - first + 1).cast("double")
    slope_numerator = 2 * col("weighted") - (first + last) * revenue
    slope = coalesce(
        safe_divide(slope_numerator, n_months * (n_months * n_months - 1) / 6), lit(0.0)
    )
    forecast = safe_divide(revenue, n_months) + slope * (
        col("future") - (first + last) / 2
    )
    return (
        regression_stats.withColumns(month_bounds)
        .withColumn("future", explode(sequence(last + 1, last + months_ahead)))
        .withColumns(
            {**from_month_index("future"), "slope": slope, "forecast_revenue": forecast}
        )
        .select("category", "year", "month", "slope", "forecast_revenue")
    )


def rolling_totals(star: Star, days: int = 30) -> DataFrame:
    """Compute trailing-window orders, revenue and exact distinct buyers for each date in dim_date.

    To count each customer once, a purchase date covers a span that ends at the customer's next
    purchase date or when it leaves the window. Buyers are pre-aggregated by date and span length,
    so the number of rows to explode is bounded by the calendar rather than the customer count.
    """
    sales = star.joined(date=["full_date"])
    customer_days = sales.groupBy("customer_key", "full_date").agg(*fact_aggregates())
    next_purchase = lead("full_date").over(
        Window.partitionBy("customer_key").orderBy("full_date")
    )
    spans = (
        customer_days.withColumn(
            "span", least(datediff(next_purchase, "full_date"), lit(days))
        )
        .groupBy("full_date", "span")
        .agg(count("*").alias("buyers"), *rollup_aggregates())
    )
    exploded = spans.withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
    exploded = exploded.withColumn("full_date", date_add("full_date", "offset"))
    active_buyers = when(col("offset") < col("span"), col("buyers"))
    return (
        star.dates.join(exploded, "full_date", "left")
        .groupBy("full_date")
        .agg(
            zeroifnull(F.sum("orders")).alias(f"orders_{days}d"),
            total("revenue").alias(f"revenue_{days}d"),
            zeroifnull(F.sum(active_buyers)).alias(f"customers_{days}d"),
        )
    )


def discount_impact(star: Star) -> DataFrame:
    """Compute gross revenue, net revenue and total discount per month and category."""
    star = star.with_facts(with_net_amount(star.facts))
    totals = (
        star.joined(product=["category"], date=["year", "month"])
        .groupBy("year", "month", "category")
        .agg(
            count("*").alias("orders"),
            count_if(col("discount") > 0).alias("discounted_orders"),
            total("total_amount").alias("gross_revenue"),
            total("net_amount").alias("net_revenue"),
        )
    )
    discount_amount = col("gross_revenue") - col("net_revenue")
    return totals.withColumn("discount_given", discount_amount.cast(REVENUE))


def _monthly_category_totals(star: Star) -> DataFrame:
    return star.totals(product=["category"], date=["year", "month"])
