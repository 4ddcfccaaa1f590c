"""Profile raw feeds before loading. Profiles include both valid and invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.dates import parse_date
from starmart.functions.money import is_number, safe_divide
from starmart.functions.text import null_if_missing
from starmart.model import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    REGION_FEED,
    SALES_FEED,
    SALES_FILE_COLUMNS,
)
from starmart.operators.columns import union_all
from starmart.sources.feeds import Feeds

NUMERIC_COLUMNS = ("quantity", "unit_price", "discount")


def summarize_feeds(feeds: Feeds) -> DataFrame:
    """Combine the four profiles below into one table by section and label, scanning sales once."""

    def build_summary_row(section: str, label: str, **metrics: str) -> Column:
        types = {"row_count": "bigint", "amount": "double", "on_date": "date"}
        values = (
            expr(f"CAST({metrics.get(name, 'NULL')} AS {dtype}) AS {name}")
            for name, dtype in types.items()
        )
        return struct(lit(section).alias("section"), lit(label).alias("label"), *values)

    def build_count_section(section: str, counts: DataFrame) -> DataFrame:
        return counts.toDF("label", "row_count").withColumn("section", lit(section))

    sales_metrics = array(
        build_summary_row("feed", SALES_FEED.name, row_count="row_count"),
        build_summary_row("sales", "net_revenue", amount="net_revenue"),
        build_summary_row("sales", "average_order_value", amount="average_order_value"),
        build_summary_row("sales", "first_date", on_date="first_date"),
        build_summary_row("sales", "last_date", on_date="last_date"),
    )
    return union_all(
        [
            profile_sales(feeds.sales).select(inline(sales_metrics)),
            build_count_section(
                "feed", count_feed_rows(feeds).filter(col("source") != SALES_FEED.name)
            ),
            build_count_section(
                "category", count_products_per_category(feeds.products)
            ),
            build_count_section(
                "segment", count_customers_per_segment(feeds.customers)
            ),
        ]
    )


def count_feed_rows(feeds: Feeds) -> DataFrame:
    feeds_by_name = {
        SALES_FEED.name: feeds.sales,
        PRODUCT_FEED.name: feeds.products,
        CUSTOMER_FEED.name: feeds.customers,
        REGION_FEED.name: feeds.regions,
    }
    return union_all(
        df.groupBy().count().selectExpr(f"'{name}' AS source", "count AS row_count")
        for name, df in feeds_by_name.items()
    )


def profile_sales(sales: DataFrame) -> DataFrame:
    """Return one row with the row count, total and average net revenue, and order date range.

    Inputs are not range-checked and could overflow a decimal, so they are multiplied as doubles.
    """

    def parse_double(text: Column) -> Column:
        return when(is_number(text), text.try_cast("double"))

    discount = parse_double(coalesce(null_if_missing("discount"), lit("0")))
    net = (
        parse_double(col("quantity")) * parse_double(col("unit_price")) * (1 - discount)
    )
    totals = sales.select(net.alias("net"), parse_date("order_date").alias("day")).agg(
        count("*").alias("row_count"),
        zeroifnull(F.sum("net")).alias("net_revenue"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return totals.withColumn(
        "average_order_value", safe_divide("net_revenue", "row_count")
    )


def count_products_per_category(products: DataFrame) -> DataFrame:
    category = null_if_missing("category").alias("category")
    return products.groupBy(category).agg(count("*").alias("product_count"))


def count_customers_per_segment(customers: DataFrame) -> DataFrame:
    return customers.groupBy("segment").agg(count("*").alias("customer_count"))


def profile_columns(staged_sales: DataFrame) -> DataFrame:
    """Profile completeness, format validity and cardinality per batch and source column."""
    # Pre-aggregate by value so that each distinct value is validated only once.
    value_counts = (
        staged_sales.unpivot(
            "batch_id", list(SALES_FILE_COLUMNS), "column_name", "value"
        )
        .groupBy("batch_id", "column_name", "value")
        .count()
        .withColumn("value", null_if_missing("value"))
    )
    column_name = col("column_name")
    value = col("value")
    is_invalid_date = (column_name == "order_date") & parse_date(value).isNull()
    is_invalid_number = column_name.isin(*NUMERIC_COLUMNS) & ~is_number(value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("batch_id", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("missing"),
        count_rows_where(
            value.isNotNull() & (is_invalid_date | is_invalid_number)
        ).alias("malformed"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def find_frequent_ids(
    sales: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find ids that occur in at least ``share`` of all rows, without shuffling every distinct id.

    The first pass builds a bounded list of candidates per column, with no false negatives. The
    second pass counts only those candidates.
    """
    ids = sales.select([null_if_missing(name).alias(name) for name in columns])
    frequent_items = ids.stat.freqItems(list(columns), support=share / 2).toDF(*columns)
    candidates = frequent_items.unpivot([], list(columns), "column_name", "ids").select(
        "column_name", explode("ids").alias("id_value")
    )
    counts = (
        ids.unpivot([], list(columns), "column_name", "id_value")
        .join(broadcast(candidates), ["column_name", "id_value"], "left_semi")
        .groupBy("column_name", "id_value")
        .agg(count("*").alias("approx_rows"))
    )
    return counts.filter(
        safe_divide("approx_rows", sales.groupBy().count().scalar()) >= share
    )
