"""Approximate aggregations that avoid shuffling one row per customer or per fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    zeroifnull,
)

from starmart.functions import complex_literal
from starmart.functions.dates import month_label, quarter_label
from starmart.model import AMOUNT, REVENUE
from starmart.operators.sampling import sample_rows
from starmart.star import Star

# 2 ** 14 registers: about 8 kB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_monthly_buyer_sketches(star: Star) -> DataFrame:
    """Build a compact HyperLogLog sketch of each month's buyers that can be stored for reuse."""
    return (
        star.joined(date=["year", "quarter", "month"])
        .groupBy("year", "quarter", "month")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_key", SKETCH_PRECISION).alias("buyers"),
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per month, quarter, year and overall."""
    periods = {
        "month": month_label(),
        "quarter": quarter_label(),
        "year": col("year").cast("string"),
        "all": lit("all"),
    }
    return (
        sketches.select(
            "orders",
            "buyers",
            *(label.alias(grain) for grain, label in periods.items()),
        )
        .unpivot(["orders", "buyers"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def estimate_amount_percentiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate sale amount percentiles per category, using observed values without interpolation."""
    # The sketch stores doubles, which represent integer cents exactly.
    cents = (col("total_amount") * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    by_percentile = map_from_arrays(complex_literal(percentiles, "array<int>"), "found")
    return (
        star.joined(product=["category"])
        .groupBy("category")
        .agg(count("*").alias("orders"), quantiles.alias("found"))
        .select(
            "category", "orders", explode(by_percentile).alias("percentile", "cents")
        )
        .withColumn("amount", (col("cents").cast("decimal(12,0)") / 100).cast(AMOUNT))
        .select("category", "percentile", "orders", "amount")
    )


def estimate_category_revenue(star: Star, one_in: int = 10, *, seed: int) -> DataFrame:
    """Estimate revenue for every category by scaling up a deterministic sample of fact rows."""
    sample = star.with_facts(
        sample_rows(star.facts, 1 / one_in, row_id="sale_key", seed=seed)
    )
    categories = star.products.select("category").distinct()
    return categories.join(
        sample.totals(product=["category"]), "category", "left"
    ).select(
        "category",
        zeroifnull("orders").alias("sampled_orders"),
        (zeroifnull("revenue") * one_in).cast(REVENUE).alias("estimated_revenue"),
    )
