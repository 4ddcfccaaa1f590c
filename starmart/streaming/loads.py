"""Streaming loads into the star schema: sales, new customers and product edits."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, pmod, xxhash64, zeroifnull

from starmart.model import (
    BIGINT,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSION_EDITS,
    FEED_ORDER,
    Field,
    Table,
)
from starmart.operators.dedup import keep_first, keep_last
from starmart.plans import facts
from starmart.plans.dimensions import insert_members, load_dates, quarantine_members
from starmart.plans.edits import filter_valid_edits, with_latest_edits
from starmart.plans.monthly import mark_monthly_sales_stale
from starmart.quality.members import MemberFeed
from starmart.quality.sales import PreparedSales, SaleRules
from starmart.session import run_in_parallel
from starmart.sources.feeds import conform_feed
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Warehouse, get_partition_value
from starmart.streaming.job import StreamJob, deduplicate_stream

LATEST_PRODUCT_EDITS = Table(
    name="newest_product_edits",
    comment="The streamed edit that is in force for each product and column",
    fields=DIMENSION_EDITS.fields,
)


def load_sales(
    warehouse: Warehouse, sales: DataFrame, catalog: DataFrame, regions: DataFrame
) -> StreamJob:
    """Load each incoming sale as a fact or a rejected row, inserting missing dates first.

    Sales are validated against the dimension members stored at load time, the product feed
    ``catalog`` and the region feed. Rows already loaded by any job are skipped. The monthly totals
    are updated by a separate refresh job.
    """
    rules = SaleRules(catalog, regions)

    def load_batch(draft: Transaction, batch_df: DataFrame) -> None:
        prepared = PreparedSales.scan(batch_df)
        load_time = datetime.now(UTC)
        load_dates(draft, prepared.order_dates(), load_time)
        facts.load_sales(draft, prepared, rules, load_time)
        mark_monthly_sales_stale(draft)

    return StreamJob("load_sales", warehouse, conform_feed("sales", sales), load_batch)


def load_customers(warehouse: Warehouse, customers: DataFrame) -> StreamJob:
    """Insert new customers as they arrive, recording their source batch as ``first_batch_id``.

    Source batches that share a micro-batch get the same surrogate keys as if loaded sequentially.
    """

    def load_batch(draft: Transaction, batch_df: DataFrame) -> None:
        load_time = datetime.now(UTC)
        feed = MemberFeed(DIM_CUSTOMER, batch_df)
        deduped_df = keep_first(
            feed.valid(), DIM_CUSTOMER.natural_key, ["batch_id", *FEED_ORDER]
        )
        members = deduped_df.withColumnRenamed("batch_id", "first_batch_id").drop(
            *FEED_ORDER
        )
        key_order = ["first_batch_id", *DIM_CUSTOMER.natural_key]
        draft.add_columns(DIM_CUSTOMER, Field("first_batch_id", BIGINT))
        run_in_parallel(
            draft.spark,
            lambda: insert_members(draft, DIM_CUSTOMER, members, load_time, key_order),
            lambda: quarantine_members(draft, feed.invalid(), load_time),
        )

    return StreamJob(
        "load_customers", warehouse, conform_feed("customers", customers), load_batch
    )


def apply_product_edits(
    warehouse: Warehouse, edits: DataFrame, buckets: int = 16
) -> StreamJob:
    """Update the product dimension from edits that may be late, duplicated or out of order.

    The latest edit per product and column is stored in a separate table, so an older edit can never
    overwrite it. ``edits_seen`` counts a product's distinct valid edits.

    Both tables are hash-partitioned by product into ``buckets`` buckets, and a micro-batch rewrites
    only the affected ones. Choose a count that keeps buckets small; it can change at any restart.
    """
    new_edits = deduplicate_stream(
        filter_valid_edits(DIM_PRODUCT, edits), DIMENSION_EDITS.columns
    )
    apply_batch = partial(_apply_product_edits, buckets=buckets)
    return StreamJob(
        "apply_product_edits", warehouse, new_edits, apply_batch, large_state=True
    )


def _apply_product_edits(
    draft: Transaction, new_edits: DataFrame, buckets: int
) -> None:
    def to_bucket(id_column: str) -> Column:
        return format_string(
            f"%d-of-{buckets}", pmod(xxhash64(id_column), lit(buckets))
        )

    new_edits = materialize(new_edits, "new_edits")
    affected = {
        row[0] for row in new_edits.select(to_bucket("member_id")).distinct().collect()
    }
    skipped = {f"{index}-of-{buckets}" for index in range(buckets)} - affected
    # Folders written by other jobs are not bucketed yet, so include them in this rewrite.
    product_folders, edit_folders = (
        [
            f
            for f in draft.stored(table).folders
            if get_partition_value(f, "bucket") not in skipped
        ]
        for table in (DIM_PRODUCT, LATEST_PRODUCT_EDITS)
    )
    draft.add_columns(DIM_PRODUCT, Field("edits_seen", BIGINT))
    if not (affected or product_folders):
        return

    candidates = draft.read_folders(LATEST_PRODUCT_EDITS, edit_folders).unionByName(
        new_edits
    )
    latest = keep_last(
        candidates, ["member_id", "column_name"], ["edited_at", "edit_id"]
    )
    edit_counts = new_edits.groupBy("member_id").count()
    updates = latest.join(edit_counts, "member_id", "left_semi")
    products = (
        with_latest_edits(
            DIM_PRODUCT, draft.read_folders(DIM_PRODUCT, product_folders), updates
        )
        .join(
            edit_counts.withColumnRenamed("member_id", "product_id"),
            "product_id",
            "left",
        )
        .withColumn("edits_seen", zeroifnull("edits_seen") + zeroifnull("count"))
    )
    rewrite = draft.replace_folders
    run_in_parallel(
        draft.spark,
        lambda: rewrite(
            LATEST_PRODUCT_EDITS, edit_folders, latest, bucket=to_bucket("member_id")
        ),
        lambda: rewrite(
            DIM_PRODUCT, product_folders, products, bucket=to_bucket("product_id")
        ),
    )
