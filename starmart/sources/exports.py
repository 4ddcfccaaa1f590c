"""Export warehouse sales and customers in their source feed formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.text import format_padded_id
from starmart.model import DIM_CUSTOMER, SALES_FILE_COLUMNS
from starmart.operators.sizing import repartition_if_small
from starmart.sources.files import read_csv, read_json, write_csv, write_json
from starmart.star import Star

# Exported sale IDs are prefixed and zero-padded, e.g. SALE0000001.
SALE_ID_PREFIX = "SALE"
SALE_ID_DIGITS = 7


def export_sales(star: Star, location: str) -> DataFrame:
    """Write fact rows with a match in every dimension to CSV, then read the output back."""
    star = star.with_facts(repartition_if_small(star.facts, ["sale_key"]))
    sales = star.joined(
        product=["product_id"],
        customer=["customer_id"],
        date=[col("full_date").cast("string").alias("order_date")],
        region=[col("region_name").alias("region")],
    ).withColumn(
        "sale_id", format_padded_id(SALE_ID_PREFIX, "sale_key", SALE_ID_DIGITS)
    )
    records = sales.select([col(name).cast("string") for name in SALES_FILE_COLUMNS])
    write_csv(records, location)
    return read_csv(records.sparkSession, location, records.schema)


def export_customers(star: Star, location: str) -> DataFrame:
    """Write all customers as JSON Lines, then read the output back.

    Surrogate keys and audit timestamps are excluded.
    """
    records = star.customers.select(DIM_CUSTOMER.member_columns)
    write_json(records, location)
    return read_json(records.sparkSession, location, records.schema)
