"""Load and merge feed rows into the dimension tables.

Loads are insert-only and keep the first valid row per member. Merges also update existing members.
In both cases, a surrogate key never changes once assigned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import MapType

from starmart.model import (
    CREATED_AT,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FEED_ORDER,
    ORIGIN_COLUMNS,
    ORIGIN_FIELDS,
    TEXT,
    Dimension,
    Field,
    Table,
)
from starmart.operators.dedup import keep_first, keep_last, filter_new_rows
from starmart.operators.numbering import add_row_numbers
from starmart.plans.audit import LoadCounts
from starmart.quality.members import MemberFeed, build_sales_calendar
from starmart.session import run_in_parallel
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Warehouse

REJECTED_MEMBERS = Table(
    name="rejected_members",
    comment="Product, customer and region rows that break a rule, with the reason per column",
    fields=(
        Field("feed"),
        *ORIGIN_FIELDS,
        Field("raw", MapType(TEXT, TEXT)),
        Field("reasons", MapType(TEXT, TEXT)),
        CREATED_AT,
    ),
)


def load_members(
    draft: Transaction, dimension: Dimension, rows: DataFrame, load_time: datetime
) -> LoadCounts:
    """Insert new members from the feed into the dimension and quarantine invalid rows."""
    feed = MemberFeed(dimension, rows)
    deduplicated = keep_first(feed.valid(), dimension.natural_key, FEED_ORDER)
    inserted, (processed, rejected), _ = run_in_parallel(
        draft.spark,
        lambda: insert_members(
            draft, dimension, deduplicated.drop(*ORIGIN_COLUMNS), load_time
        ),
        feed.count,
        lambda: quarantine_members(draft, feed.invalid(), load_time),
    )
    return LoadCounts(dimension.name, processed, rejected, inserted)


def load_dates(
    draft: Transaction, order_dates: DataFrame, load_time: datetime
) -> LoadCounts:
    """Insert missing date dimension rows from a small DataFrame of raw ``order_date`` strings."""
    dates = build_sales_calendar(order_dates)
    inserted, processed = run_in_parallel(
        draft.spark,
        lambda: insert_members(draft, DIM_DATE, dates, load_time),
        dates.count,
    )
    return LoadCounts(DIM_DATE.name, processed, 0, inserted)


def find_new_members(
    dimension: Dimension, members: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the members whose natural key is not in ``existing``."""
    return members.join(existing, list(dimension.natural_key), "left_anti")


def insert_members(
    draft: Transaction,
    dimension: Dimension,
    members: DataFrame,
    load_time: datetime,
    key_order: Sequence[str] | None = None,
) -> int:
    """Append new members and return the number inserted. ``members`` must be deduplicated.

    Surrogate keys continue without gaps from the current maximum, by default in natural key order.
    """
    new_rows = find_new_members(dimension, members, draft.read(dimension))
    order = key_order or dimension.natural_key
    keyed = add_row_numbers(
        new_rows, order, dimension.key, after=draft.highest_key(dimension)
    )
    ts = lit(load_time)
    return draft.append(
        dimension, keyed.withColumns({"created_at": ts, "updated_at": ts})
    )


def quarantine_members(
    draft: Transaction, invalid: DataFrame, load_time: datetime
) -> None:
    """Quarantine the rows from :meth:`MemberFeed.invalid`, skipping any already quarantined."""
    new_rejects = filter_new_rows(
        invalid, draft.read(REJECTED_MEMBERS), ["feed", *ORIGIN_COLUMNS]
    )
    draft.append(REJECTED_MEMBERS, new_rejects.withColumn("created_at", lit(load_time)))


def merge_customers(
    warehouse: Warehouse, rows: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert the latest valid feed row for each customer into the customer dimension."""
    valid = MemberFeed(DIM_CUSTOMER, rows).valid()
    latest = keep_last(valid, DIM_CUSTOMER.natural_key, FEED_ORDER)
    return merge_members(warehouse, DIM_CUSTOMER, latest, load_time)


def merge_catalog(
    warehouse: Warehouse, rows: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert the product feed's latest catalog into the product dimension.

    Products no longer listed are retained because facts reference them. Their action is
    ``delisted``.
    """
    latest_batch = rows.agg(F.max("batch_id")).first()[0]
    catalog = MemberFeed(
        DIM_PRODUCT, rows.filter(col("batch_id").eqNullSafe(latest_batch))
    )
    products = keep_first(catalog.valid(), DIM_PRODUCT.natural_key, FEED_ORDER)
    merged = merge_members(warehouse, DIM_PRODUCT, products, load_time)
    listed = catalog.listed().withColumn("_listed", lit(True))
    action = when(col("_listed"), col("action")).otherwise("delisted")
    return (
        merged.join(listed, "product_id", "left")
        .withColumn("action", action)
        .drop("_listed")
    )


def merge_members(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert deduplicated members (SCD Type 1). Only changed rows get a new ``updated_at``.

    Returns the stored dimension with an ``action`` column: inserted, updated or unchanged.
    """
    attributes = [field.name for field in dimension.attributes]
    values = struct(*attributes)
    members = materialize(members.select(dimension.member_columns), "members")
    with warehouse.change() as draft:
        existing = draft.read(dimension)
        incoming = members.select(*dimension.natural_key, values.alias("_new"))
        new_values = {name: col("_new")[name] for name in attributes}
        new_values["updated_at"] = lit(load_time)
        changed = col("_new") != values
        updated = existing.join(
            incoming, list(dimension.natural_key), "left"
        ).withColumns(
            {
                name: when(changed, new).otherwise(col(name))
                for name, new in new_values.items()
            }
        )
        draft.replace(dimension, updated)
        insert_members(draft, dimension, members, load_time)

    previous = existing.select(dimension.key, values.alias("_old"))
    action = (
        when(isnull("_old"), "inserted")
        .when(col("_old") != values, "updated")
        .otherwise("unchanged")
    )
    merged = draft.read(dimension).join(previous, dimension.key, "left")
    return merged.withColumn("action", action).drop("_old")
