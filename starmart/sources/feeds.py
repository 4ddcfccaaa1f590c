"""The four raw input feeds of a load, independent of source format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.dates import to_iso_date
from starmart.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    ORIGIN_FIELDS,
    SALE_COLUMNS,
    Dimension,
    to_struct_type,
    text_fields,
)
from starmart.operators.columns import (
    align_to_schema,
    rename_if_absent,
    require_columns,
    union_all,
)

# Columns loaded from each feed.
FEED_COLUMNS = {
    "sales": SALE_COLUMNS,
    "products": tuple(DIM_PRODUCT.member_columns),
    "customers": tuple(DIM_CUSTOMER.member_columns),
    "regions": tuple(DIM_REGION.member_columns),
}
# The customer feed is JSON, which has no header to validate; missing fields are read as null.
REQUIRED_COLUMNS = {**FEED_COLUMNS, "customers": ()}
# Aliases for required columns, used only when the canonical column is missing.
COLUMN_ALIASES = {
    "sales": {"sale_id": "order_id"},
    "regions": {"region": "region_name"},
}


def check_columns(
    raw_feeds: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> dict[str, DataFrame]:
    """Return the feeds with aliases resolved, or raise one error listing all missing columns."""
    renamed = {
        feed: rename_if_absent(df, COLUMN_ALIASES.get(feed, {}))
        for feed, df in raw_feeds.items()
    }
    require_columns({feed: (df, required[feed]) for feed, df in renamed.items()})
    return renamed


def conform_feed(feed: str, df: DataFrame) -> DataFrame:
    """Select the lineage columns, plus the feed's columns as strings. Requires ``line_no``."""
    renamed = check_columns({feed: df}, {feed: ("line_no", *REQUIRED_COLUMNS[feed])})[
        feed
    ]
    return align_to_schema(
        renamed, to_struct_type(*ORIGIN_FIELDS, *text_fields(*FEED_COLUMNS[feed]))
    )


@dataclass(frozen=True)
class Feeds:
    """The sales, product, customer and region feeds, as returned by :func:`conform_feed`."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame
    regions: DataFrame

    @classmethod
    def from_raw(
        cls,
        sales: DataFrame,
        products: DataFrame,
        customers: DataFrame,
        regions: DataFrame,
    ) -> Feeds:
        """Conform the four raw feeds, or raise one error listing all missing columns."""
        raw_feeds = {
            "sales": sales,
            "products": products,
            "customers": customers,
            "regions": regions,
        }
        return cls(
            **{
                feed: conform_feed(feed, df)
                for feed, df in check_columns(raw_feeds).items()
            }
        )

    def by_dimension(self) -> dict[Dimension, DataFrame]:
        """Return the dimension feeds, keyed by target dimension."""
        return {
            DIM_PRODUCT: self.products,
            DIM_CUSTOMER: self.customers,
            DIM_REGION: self.regions,
        }

    def batch_ids(self) -> list[int]:
        """Return the distinct batch IDs in ascending order."""
        ids_df = union_all(
            df.select("batch_id") for df in (self.sales, self.products, self.customers)
        )
        distinct_ids = [row["batch_id"] for row in ids_df.distinct().collect()]
        if None in distinct_ids:
            raise ValueError(
                "Some feed rows have no batch_id, so they belong to no delivery"
            )
        return sorted(distinct_ids)

    def batch(self, batch_id: int) -> Feeds:
        """Filter the feeds to one batch. The region feed is shared by all batches."""
        in_batch = col("batch_id") == batch_id
        batch_feeds = (
            df.filter(in_batch) for df in (self.sales, self.products, self.customers)
        )
        return Feeds(*batch_feeds, self.regions)

    def with_date_format(self, date_format: str) -> Feeds:
        """Accept an additional order date format, given as a Spark pattern such as dd/MM/yyyy."""
        iso_dates = to_iso_date("order_date", date_format)
        return replace(self, sales=self.sales.withColumn("order_date", iso_dates))
