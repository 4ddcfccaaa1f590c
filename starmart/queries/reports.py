"""Reports on a data directory's star schema. See :mod:`starmart.reports` for definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.queries.trial import SEED, generate_sandbox_name, create_sandbox_warehouse
from starmart.reports import (
    customers,
    dashboards,
    estimates,
    hierarchies,
    products,
    sales,
    trends,
)
from starmart.reports.adhoc import run_sql
from starmart.sources.tables import read_feed, read_star
from starmart.storage.catalog import SUMMARY_VIEW, quote_qualified_name
from starmart.storage.outputs import store_table
from starmart.storage.scratch import scratch_folder

CATEGORY_YEARS_OF_REGION = """
SELECT year, category,
       sum(total_orders) AS total_orders,
       sum(total_quantity) AS total_quantity,
       CAST(sum(total_revenue) AS DECIMAL(22, 2)) AS total_revenue
FROM vw_sales_summary
WHERE region_name = :region
GROUP BY year, category
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product category."""
    return sales.revenue_by_category(read_star(spark, data_dir))


def net_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue net of discounts by product category."""
    return sales.revenue_by_category(read_star(spark, data_dir).after_discount())


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals from the fact table, for validating the materialized aggregate."""
    return sales.monthly_sales(read_star(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and unique customers by month."""
    return sales.monthly_sales_trend(read_star(spark, data_dir))


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by quarter."""
    return sales.quarterly_performance(read_star(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region."""
    return sales.sales_by_region(read_star(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchasing customer counts and revenue by segment."""
    return sales.customer_segments(read_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products, grouped by name."""
    return sales.top_products(read_star(spark, data_dir), limit=10)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-value customers, grouped by name."""
    return sales.top_customers(read_star(spark, data_dir), limit=10)


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and average monthly revenue, with captions."""
    return sales.revenue_kpis(read_star(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the summary view in the catalog, and read the view."""
    database_name = generate_sandbox_name()
    create_sandbox_warehouse(spark, data_dir, database_name)
    return spark.table(quote_qualified_name(database_name, SUMMARY_VIEW))


def run_warehouse_sql(
    spark: SparkSession, data_dir: str, region: str = "Europe West"
) -> DataFrame:
    """Run a parameterized ad hoc query for one region's sales by year and category."""
    release = create_sandbox_warehouse(spark, data_dir).open()
    return run_sql(release, CATEGORY_YEARS_OF_REGION, {"region": region})


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as a single denormalized table."""
    denormalized_df = sales.sales_detail(read_star(spark, data_dir))
    return store_table(denormalized_df, scratch_folder(spark, "sales_detail"))


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel datasets for the full dashboard."""
    output_dir = scratch_folder(spark, "dashboard")
    return dashboards.store_dashboard(read_star(spark, data_dir), output_dir)


def kpi_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel datasets for the KPI dashboard."""
    output_dir = scratch_folder(spark, "kpi_dashboard")
    return dashboards.store_kpi_dashboard(read_star(spark, data_dir), output_dir)


def product_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals at each level of the product hierarchy."""
    return hierarchies.product_hierarchy(read_star(spark, data_dir))


def geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals at each geographic level, from continent to customer country."""
    return hierarchies.geography(read_star(spark, data_dir))


def weekday_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region and day of week."""
    return trends.weekday_pattern(read_star(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth rates by category."""
    return trends.monthly_growth(read_star(spark, data_dir))


def rolling_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day revenue and unique customers for each day."""
    return trends.rolling_totals(read_star(spark, data_dir), days=30)


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the next three months from its trend."""
    return trends.forecast_revenue(read_star(spark, data_dir), months_ahead=3)


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per region and quarter."""
    return products.top_products_per_region(read_star(spark, data_dir), limit=5)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by revenue contribution."""
    return products.abc_classes(read_star(spark, data_dir))


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between charged prices and catalog list prices."""
    return products.price_variance(read_star(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders in the sales feed."""
    return products.find_frequent_product_pairs(
        read_feed(spark, data_dir, "sales"), min_orders=3
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value and rank."""
    return customers.lifetime_value(read_star(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(read_star(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly customer sketches and use them to estimate unique customers per period."""
    sketches_df = estimates.build_monthly_buyer_sketches(read_star(spark, data_dir))
    return estimates.estimate_buyers_per_period(
        store_table(sketches_df, scratch_folder(spark, "sketches"))
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sale amount percentiles by category."""
    return estimates.estimate_amount_percentiles(read_star(spark, data_dir))


def sampled_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue by category from a 10% sample of the fact table."""
    return estimates.estimate_category_revenue(
        read_star(spark, data_dir), one_in=10, seed=SEED
    )
