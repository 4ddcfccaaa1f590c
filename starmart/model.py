"""Schemas and column constraints for the warehouse tables and their inputs.

Parquet enforces no constraints, so they are declared here once and applied by the loads,
the edits and the data quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
DISCOUNT = DecimalType(4, 2)
AMOUNT = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``max_length`` counts code points; ``low`` and ``high`` are inclusive.
    """

    name: str
    type: DataType = TEXT
    required: bool = False
    max_length: int | None = None
    low: int | None = None
    high: int | None = None


def to_struct_type(*fields: Field) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


def text_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


@dataclass(frozen=True, kw_only=True)
class Table:
    """A table definition.

    ``key`` names the surrogate key, if any. ``by_batch`` partitions the table by batch, so that
    one batch can be read or replaced without touching the others. ``by_month`` further partitions
    each batch by the month of each row's ``date_key``.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: str | None = None
    by_batch: bool = False
    by_month: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return to_struct_type(*self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A dimension table. Feeds reference its members by ``natural_key``, and facts by ``key``."""

    key: str
    natural_key: tuple[str, ...]

    @property
    def member_fields(self) -> list[Field]:
        """The natural key and attributes, excluding the surrogate key and audit timestamps."""
        system_columns = (self.key, CREATED_AT.name, UPDATED_AT.name)
        return [field for field in self.fields if field.name not in system_columns]

    @property
    def member_columns(self) -> list[str]:
        return [field.name for field in self.member_fields]

    @property
    def attributes(self) -> list[Field]:
        """The mutable, non-key fields of a member."""
        return [
            field for field in self.member_fields if field.name not in self.natural_key
        ]


CREATED_AT = Field("created_at", TIMESTAMP)
UPDATED_AT = Field("updated_at", TIMESTAMP)
BATCH_ID = Field("batch_id", BIGINT)
FILE_ID = Field("file_id", BIGINT)
FILE_NAME = Field("file_name")
LINE_NO = Field("line_no", BIGINT)

# Lineage fields. They uniquely identify a feed row, so that it is never loaded twice.
ORIGIN_FIELDS = (BATCH_ID, FILE_ID, FILE_NAME, LINE_NO)
ORIGIN_COLUMNS = tuple(field.name for field in ORIGIN_FIELDS)
# Sort order that determines the "first" and "latest" feed rows.
FEED_ORDER = ("file_id", "file_name", "line_no")

# Sales columns as named in the outlets' source files, and as named by the load.
SALES_FILE_COLUMNS = (
    "sale_id",
    "order_date",
    "customer_id",
    "product_id",
    "region",
    "quantity",
    "unit_price",
    "discount",
)
SALE_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "quantity",
    "unit_price",
    "discount",
    "region",
)

# The star schema.

DIM_PRODUCT = Dimension(
    name="dim_product",
    comment="One row per catalog product, with its list price",
    key="product_key",
    natural_key=("product_id",),
    fields=(
        Field("product_key", BIGINT, required=True),
        Field("product_id", required=True, max_length=50),
        Field("product_name", required=True, max_length=200),
        Field("category", required=True, max_length=100),
        Field("subcategory", max_length=100),
        Field("unit_price", PRICE, required=True, low=0),
        CREATED_AT,
        UPDATED_AT,
    ),
)

DIM_DATE = Dimension(
    name="dim_date",
    comment="One row per calendar day that has appeared in a sale",
    key="date_key",
    natural_key=("full_date",),
    fields=(
        Field("date_key", BIGINT, required=True),
        Field("full_date", DateType(), required=True),
        Field("day", INT, required=True, low=1, high=31),
        Field("month", INT, required=True, low=1, high=12),
        Field("year", INT, required=True),
        Field("quarter", INT, required=True, low=1, high=4),
        Field("day_of_week", required=True, max_length=20),
        Field("is_weekend", BooleanType(), required=True),
        CREATED_AT,
    ),
)

DIM_CUSTOMER = Dimension(
    name="dim_customer",
    comment="One row per customer account",
    key="customer_key",
    natural_key=("customer_id",),
    fields=(
        Field("customer_key", BIGINT, required=True),
        Field("customer_id", required=True, max_length=50),
        Field("customer_name", required=True, max_length=200),
        Field("segment", max_length=50),
        Field("country", max_length=100),
        Field("city", max_length=100),
        CREATED_AT,
        UPDATED_AT,
    ),
)

DIM_REGION = Dimension(
    name="dim_region",
    comment="One row per sales region, with the first country listed for it",
    key="region_key",
    natural_key=("region_name",),
    fields=(
        Field("region_key", BIGINT, required=True),
        Field("region_name", required=True, max_length=100),
        Field("country", required=True, max_length=100),
        Field("continent", required=True, max_length=50),
        CREATED_AT,
        UPDATED_AT,
    ),
)

FACT_SALES = Table(
    name="fact_sales",
    comment="One row per loaded order line; total_amount is before discount, net_amount after",
    key="sale_key",
    by_batch=True,
    by_month=True,
    fields=(
        Field("sale_key", BIGINT, required=True),
        Field("product_key", BIGINT, required=True),
        Field("date_key", BIGINT, required=True),
        Field("customer_key", BIGINT, required=True),
        Field("region_key", BIGINT, required=True),
        Field("quantity", INT, required=True, low=1),
        Field("unit_price", PRICE, required=True, low=0),
        Field("discount", DISCOUNT, required=True, low=0, high=1),
        Field("total_amount", AMOUNT, required=True, low=0),
        CREATED_AT,
        Field("order_id"),
        Field("net_amount", AMOUNT),
        *ORIGIN_FIELDS,
    ),
)

DIMENSIONS = (DIM_PRODUCT, DIM_DATE, DIM_CUSTOMER, DIM_REGION)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
MEASURES = ("quantity", "unit_price", "discount", "total_amount")
STAR_TABLES = (*DIMENSIONS, FACT_SALES)

ARCHIVED_FACTS = Table(
    name="archived_facts",
    comment="Facts that a repeated load had stored again, as they were when they were taken out",
    by_batch=True,
    fields=FACT_SALES.fields,
)

MONTHLY_SALES = Table(
    name="mv_monthly_sales",
    comment="Stored revenue, distinct buyers and order lines per month",
    fields=(
        Field("year", INT),
        Field("month", INT),
        Field("monthly_revenue", REVENUE),
        Field("unique_customers", BIGINT),
        Field("total_orders", BIGINT),
    ),
)

# Staging tables: raw text, kept in Parquet until it is loaded.

SALES_FEED = Table(
    name="sales_feed",
    comment="Raw order lines",
    fields=(
        LINE_NO,
        BATCH_ID,
        Field("received_at", TIMESTAMP),
        *text_fields(*SALES_FILE_COLUMNS),
    ),
)

PRODUCT_FEED = Table(
    name="product_feed",
    comment="Raw catalog rows, one full catalog per batch",
    fields=(LINE_NO, BATCH_ID, *text_fields(*DIM_PRODUCT.member_columns)),
)

_ADDRESS = Field("address", to_struct_type(*text_fields("street", "postcode")))

CUSTOMER_FEED = Table(
    name="customer_feed",
    comment="Raw customer objects, new and resent",
    fields=(
        LINE_NO,
        BATCH_ID,
        *text_fields(*DIM_CUSTOMER.member_columns),
        Field("contact", to_struct_type(*text_fields("email", "phone"), _ADDRESS)),
        Field("tags", ArrayType(TEXT)),
    ),
)

REGION_FEED = Table(
    name="region_feed",
    comment="Raw region sheet, one row per region and country",
    fields=(LINE_NO, *text_fields(*DIM_REGION.member_columns)),
)

INBOX_FILES = Table(
    name="inbox_files",
    comment="Whole files as outlets uploaded them",
    fields=(FILE_ID, Field("feed"), FILE_NAME, Field("content", BinaryType())),
)

DIMENSION_EDITS = Table(
    name="dimension_edits",
    comment="Manual changes to stored members, one column each",
    fields=(
        Field("edit_id", BIGINT),
        Field("edited_at", TIMESTAMP),
        *text_fields("target_table", "member_id", "column_name", "new_value"),
    ),
)
