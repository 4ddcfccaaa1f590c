"""The five star schema tables as DataFrames, with common joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from starmart.functions import ColumnOrName
from starmart.functions.money import net_amount, total
from starmart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_SALES,
    Table,
)
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.sizing import fits_broadcast

_DIMENSIONS = {
    "product": DIM_PRODUCT,
    "date": DIM_DATE,
    "customer": DIM_CUSTOMER,
    "region": DIM_REGION,
}


def fact_aggregates() -> list[Column]:
    """Return the fact aggregates ``orders`` (order lines), ``units`` and ``revenue``."""
    return [
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up :func:`fact_aggregates` results to a coarser grain."""
    return [
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    ]


def with_net_amount(facts: DataFrame) -> DataFrame:
    """Fill null ``net_amount`` values from quantity, unit price and discount."""
    computed = net_amount("quantity", "unit_price", "discount")
    return facts.withColumn("net_amount", coalesce("net_amount", computed))


class Star:
    """The star schema that reports query. Tables are loaded lazily through ``read``."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)

    @property
    def facts(self) -> DataFrame:
        return self.read(FACT_SALES)

    @property
    def products(self) -> DataFrame:
        return self.read(DIM_PRODUCT)

    @property
    def dates(self) -> DataFrame:
        return self.read(DIM_DATE)

    @property
    def customers(self) -> DataFrame:
        return self.read(DIM_CUSTOMER)

    @property
    def regions(self) -> DataFrame:
        return self.read(DIM_REGION)

    def with_facts(self, facts: DataFrame) -> Star:
        """Return a star with the same dimensions and the given facts, such as a filtered subset."""
        return Star(lambda table: facts if table is FACT_SALES else self.read(table))

    def after_discount(self) -> Star:
        """Return a star whose reports show net revenue instead of gross revenue."""
        facts = with_net_amount(self.facts)
        return self.with_facts(facts.withColumn("total_amount", col("net_amount")))

    def joined(self, **attributes: Sequence[ColumnOrName]) -> DataFrame:
        """Join dimension attributes to the facts, e.g. ``joined(date=["year"], region=[])``.

        Uses inner joins, so facts with no match in one of the named dimensions are dropped.
        """
        dims = dict(
            self._members(name, columns) for name, columns in attributes.items()
        )
        return join_lookup_tables(self.facts, dims, row_id=["sale_key"], how="inner")

    def totals(self, **attributes: Sequence[str]) -> DataFrame:
        """Aggregate orders, units and revenue by attributes, specified as in :meth:`joined`.

        Facts are pre-aggregated by join key before joining a dimension too large to broadcast.
        This reduces the shuffle and avoids skew on that key.
        """
        dims = dict(
            self._members(name, columns) for name, columns in attributes.items()
        )
        broadcast_dims = {
            key: dim_df for key, dim_df in dims.items() if fits_broadcast(dim_df)
        }
        large_dims = {
            key: dim_df for key, dim_df in dims.items() if key not in broadcast_dims
        }
        facts = join_lookup_tables(
            self.facts, broadcast_dims, row_id=["sale_key"], how="inner"
        )
        joined_cols = [
            column
            for dim_df in broadcast_dims.values()
            for column in dim_df.columns[1:]
        ]
        totals_df = facts.groupBy(*joined_cols, *large_dims).agg(*fact_aggregates())
        for key, dim_df in large_dims.items():
            totals_df = totals_df.join(dim_df, key)
        return totals_df.groupBy(*chain(*attributes.values())).agg(*rollup_aggregates())

    def customer_totals(self) -> DataFrame:
        """Aggregate orders, units and revenue by customer_key."""
        return self.facts.groupBy("customer_key").agg(*fact_aggregates())

    def monthly_buyers(self) -> DataFrame:
        """Aggregate by year, month and customer_key, allowing exact distinct customer counts."""
        dated_facts = self.joined(date=["year", "month"])
        return dated_facts.groupBy("year", "month", "customer_key").agg(
            *fact_aggregates()
        )

    def _members(
        self, name: str, columns: Sequence[ColumnOrName]
    ) -> tuple[str, DataFrame]:
        dimension = _DIMENSIONS[name]
        return dimension.key, self.read(dimension).select(dimension.key, *columns)
