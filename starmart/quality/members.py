"""Extract valid dimension members from raw feeds and report validation errors for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, create_map, lit, map_filter

from starmart.functions.dates import calendar_attributes, parse_date
from starmart.functions.text import null_if_empty, null_if_missing, strip_whitespace
from starmart.model import (
    CUSTOMER_FEED,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    ORIGIN_COLUMNS,
    PRODUCT_FEED,
    REGION_FEED,
    Dimension,
)
from starmart.operators.validation import get_validation_error, cast_text_to_field

_FEED_TABLES = {
    DIM_PRODUCT: PRODUCT_FEED,
    DIM_CUSTOMER: CUSTOMER_FEED,
    DIM_REGION: REGION_FEED,
}


class MemberFeed:
    """A dimension's source feed, split into valid and invalid rows."""

    def __init__(self, dimension: Dimension, rows: DataFrame):
        self.dimension = dimension
        self.rows = rows
        self.name = _FEED_TABLES.get(dimension, dimension).name
        self._texts = {
            field: _clean_feed_column(dimension, field.name)
            for field in dimension.member_fields
        }
        self._faults = {
            field.name: get_validation_error(field, text)
            for field, text in self._texts.items()
        }
        self._is_valid = coalesce(*self._faults.values()).isNull()

    def valid(self) -> DataFrame:
        """Return valid rows with lineage columns and member columns cast to their target types."""
        typed_columns = (
            cast_text_to_field(field, text).alias(field.name)
            for field, text in self._texts.items()
        )
        return self.rows.filter(self._is_valid).select(*ORIGIN_COLUMNS, *typed_columns)

    def invalid(self) -> DataFrame:
        """Return invalid rows: feed, lineage, and ``raw`` and ``reasons`` maps keyed by column."""
        raw_columns = {name: col(name) for name in self._faults}
        reasons = map_filter(
            _as_map(self._faults), lambda _, reason: reason.isNotNull()
        )
        return self.rows.filter(~self._is_valid).select(
            lit(self.name).alias("feed"),
            *ORIGIN_COLUMNS,
            _as_map(raw_columns).alias("raw"),
            reasons.alias("reasons"),
        )

    def count(self) -> tuple[int, int]:
        """Return the total and invalid row counts."""
        return tuple(self.rows.agg(F.count("*"), count_if(~self._is_valid)).first())

    def listed(self) -> DataFrame:
        """Return the distinct non-null natural keys of all rows, valid or not."""
        key_names = self.dimension.natural_key
        key_columns = [
            self._texts[self.dimension.field(name)].alias(name) for name in key_names
        ]
        return self.rows.select(key_columns).dropna().distinct()


def build_sales_calendar(sales: DataFrame) -> DataFrame:
    """Build one calendar row per valid order date, even for invalid sales. Gaps are not filled."""
    dates = (
        sales.select("order_date")
        .distinct()
        .select(parse_date("order_date").alias("full_date"))
    )
    return dates.dropna().withColumns(calendar_attributes("full_date"))


def _clean_feed_column(dimension: Dimension, name: str) -> Column:
    """Normalize a feed column's missing values to null."""
    if dimension is DIM_CUSTOMER:
        # JSON has a native null, so empty strings and N/A are treated as regular values.
        return col(name)
    text = null_if_missing(name)
    return null_if_empty(strip_whitespace(text)) if name == "region_name" else text


def _as_map(columns: dict[str, Column]) -> Column:
    return create_map(
        *(arg for name, value in columns.items() for arg in (lit(name), value))
    )
