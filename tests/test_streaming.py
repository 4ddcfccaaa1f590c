"""Test streams by stopping after each input batch and replaying the last after a simulated crash."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from starmart import Warehouse, model
from starmart.plans import batches, etl, monthly
from starmart.plans.schema import create_warehouse, import_star
from starmart.reports.sales import monthly_sales
from starmart.streaming import intake, loads, totals
from starmart.streaming.job import read_parquet_stream
from tests.builders import (
    LATER_LOAD_TIME,
    LOAD_TIME,
    SALES_CSV,
    make_date_row,
    make_fact,
    collect_utc_timestamps,
    collect_sorted_rows,
    make_sale,
    make_feeds,
    make_star,
)

DAYS = [make_date_row(1, date(2025, 1, 10)), make_date_row(2, date(2025, 2, 10))]


def make_edit(edit_id, edited_at, column, value):
    values = (edit_id, edited_at, "dim_product", "p", column, value)
    return dict(zip(model.DIMENSION_EDITS.columns, values))


class CrashAfterPublishJob(Warehouse):
    """Warehouse that fails after publishing a micro-batch, before Spark checkpoints the commit."""

    def publish(self, draft):
        super().publish(draft)
        raise ConnectionError("lost")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(job_factory, table, *input_batches):
        for batch_number, rows in enumerate(input_batches, start=1):
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
            pq.write_table(
                arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
            stream_df = read_parquet_stream(spark, str(input_dir), table)
            if batch_number == len(input_batches):
                with pytest.raises(StreamingQueryException, match="lost"):
                    job_factory(
                        CrashAfterPublishJob(spark, warehouse.location), stream_df
                    ).catch_up()
            job_factory(warehouse, stream_df).catch_up()
        return warehouse.open()

    return run_stream


def test_customer_keys_are_stable_across_micro_batches(deliver):
    def make_customer_row(line_no, batch_id, customer_id, name="Acme"):
        return dict(
            zip(model.CUSTOMER_FEED.columns, (line_no, batch_id, customer_id, name))
        )

    release = deliver(
        loads.load_customers,
        model.CUSTOMER_FEED,
        [make_customer_row(5, 1, "z"), make_customer_row(6, 1, "b", None)],
        [
            make_customer_row(1, 3, "b", "Later"),
            make_customer_row(2, 3, "a"),
            make_customer_row(3, 2, "b"),
            make_customer_row(4, 2, "z", "Later"),
        ],
    )
    columns = ["customer_key", "customer_id", "customer_name", "first_batch_id"]
    assert collect_sorted_rows(release.read(model.DIM_CUSTOMER), *columns) == [
        (1, "z", "Acme", 1),
        (2, "b", "Acme", 2),
        (3, "a", "Acme", 3),
    ]


def test_older_edit_does_not_overwrite_newer_edit(spark, warehouse, deliver):
    stored_products = [
        {"product_key": k, "product_id": i, "subcategory": "s"}
        for k, i in enumerate("pq")
    ]
    import_star(warehouse, make_star(spark, dim_product=stored_products))
    latest_edit = make_edit(1, LATER_LOAD_TIME, "category", "New")
    products_df = deliver(
        loads.apply_product_edits,
        model.DIMENSION_EDITS,
        [latest_edit, make_edit(4, LATER_LOAD_TIME, "unit_price", "free")],
        [
            make_edit(2, LOAD_TIME, "category", "Old"),
            make_edit(3, LOAD_TIME, "subcategory", None),
        ],
        [latest_edit, latest_edit],
    ).read(model.DIM_PRODUCT)
    assert collect_sorted_rows(
        products_df, "product_id", "category", "subcategory", "edits_seen"
    ) == [
        ("p", "New", None, 3),
        ("q", None, "s", 0),
    ]
    assert collect_utc_timestamps(products_df, "product_id", "updated_at") == {
        "p": LATER_LOAD_TIME,
        "q": None,
    }


def test_each_upload_version_is_staged_once(deliver):
    def make_upload(file_id, name, content=SALES_CSV, feed="sales"):
        return {
            "file_id": file_id,
            "feed": feed,
            "file_name": name,
            "content": content.encode(),
        }

    release = deliver(
        intake.stage_uploads,
        model.INBOX_FILES,
        [
            make_upload(5, "a"),
            make_upload(6, "a"),
            make_upload(7, "b", ""),
            make_upload(8, "c", feed="products"),
        ],
        [
            make_upload(1, "a"),
            make_upload(2, "a", SALES_CSV + "\n"),
            make_upload(3, "b", ""),
            make_upload(4, "b"),
        ],
    )
    assert collect_sorted_rows(intake.summarize_uploads(release)) == [
        ("a", 4, 2, 0, 22),
        ("b", 3, 2, 1, 11),
    ]


def test_resent_sales_are_deduplicated_regardless_of_delay(deliver):
    variants = [make_sale(discount=discount) for discount in ("", "NULL", "0", None)]
    deliver(intake.drop_resent_sales, model.SALES_FEED, variants[2:] * 2, variants[1:])
    release = deliver(intake.drop_resent_sales, model.SALES_FEED, variants)
    deduplicated_rows = collect_sorted_rows(
        release.read(intake.DEDUPLICATED_SALES), "discount"
    )
    assert deduplicated_rows == [("",), ("0",), ("NULL",), (None,)]


def test_feed_health_counts_late_arrivals_in_their_hourly_window(deliver):
    window_end = datetime(2025, 1, 5, tzinfo=UTC)
    before_window_end = window_end - timedelta(microseconds=1)
    release = deliver(
        intake.watch_feed_health,
        model.SALES_FEED,
        [
            make_sale(received_at=window_end),
            make_sale(received_at=before_window_end, discount="NA"),
        ],
        [
            make_sale(
                received_at=before_window_end,
                order_date="soon",
                quantity=None,
                unit_price="x",
            )
        ],
    )
    health_df = release.read(intake.FEED_HEALTH)
    assert [row[1:] for row in collect_sorted_rows(health_df)] == [
        (2, 1, 1, 1, 0),
        (1, 0, 0, 0, 1),
    ]
    window_starts = collect_utc_timestamps(health_df, "row_count", "hour_start")
    assert window_starts == {2: window_end - timedelta(hours=1), 1: window_end}


def test_customer_is_counted_once_across_micro_batches(spark, warehouse, deliver):
    import_star(warehouse, make_star(spark, dim_date=DAYS))
    release = deliver(
        totals.total_months,
        model.FACT_SALES,
        [make_fact(1), make_fact(2, date_key=2), make_fact(3, date_key=404)],
        [make_fact(4), make_fact(5, customer_key=2), make_fact(6, customer_key=2)],
    )
    assert collect_sorted_rows(release.read(model.MONTHLY_SALES)) == [
        (2025, 1, Decimal(4), 2, 4),
        (2025, 2, Decimal(1), 1, 1),
    ]


def test_late_arriving_facts_are_reported_separately(spark, warehouse, deliver):
    regions = [{"region_key": 1, "region_name": "North"}]
    import_star(warehouse, make_star(spark, dim_date=DAYS, dim_region=regions))
    cutoff = datetime(2025, 1, 17, tzinfo=UTC)
    release = deliver(
        totals.total_region_days,
        model.FACT_SALES,
        [
            make_fact(1, "4.00", created_at=cutoff + timedelta(microseconds=1)),
            make_fact(2, region_key=404),
        ],
        [make_fact(3, "1.00", created_at=cutoff), make_fact(4, "2.00")],
    )
    assert collect_sorted_rows(release.read(totals.DAILY_REGION_REVENUE)) == [
        (date(2025, 1, 10), "North", 2, Decimal(3), 1, Decimal(4))
    ]


def test_micro_batch_is_retried_on_write_conflict(spark, warehouse, deliver):
    def make_conflicting_job(target, sales_df):
        job = intake.drop_resent_sales(target, sales_df)

        def apply_with_conflict(draft, batch_df):
            job.apply(draft, batch_df)
            with warehouse.change() as concurrent_draft:
                concurrent_draft.notes["other_job"] = "done"

        return replace(job, apply=apply_with_conflict)

    release = deliver(
        make_conflicting_job,
        model.SALES_FEED,
        [make_sale()],
        [make_sale(), make_sale(quantity="9")],
    )
    assert collect_sorted_rows(release.read(intake.DEDUPLICATED_SALES), "quantity") == [
        ("2",),
        ("9",),
    ]
    assert release.notes["other_job"] == "done"


def test_streams_reprocess_all_input_after_warehouse_reset(spark, warehouse, deliver):
    deliver(
        intake.watch_feed_health, model.SALES_FEED, [make_sale(received_at=LOAD_TIME)]
    )
    create_warehouse(spark, None, warehouse.location, reset=True)
    release = deliver(
        intake.watch_feed_health, model.SALES_FEED, [make_sale(received_at=LOAD_TIME)]
    )
    assert collect_sorted_rows(release.read(intake.FEED_HEALTH), "row_count") == [(2,)]
    assert release.notes["stream_watch_feed_health"] == 0


def test_stream_skips_sales_already_loaded_by_batch_job(spark, warehouse, deliver):
    feeds = make_feeds(spark, sales=[make_sale()])
    etl.load_feeds(warehouse, feeds, LOAD_TIME)
    job_factory = partial(
        loads.load_sales, catalog=feeds.products, regions=feeds.regions
    )
    release = deliver(
        job_factory,
        model.SALES_FEED,
        [make_sale(line_no=n, batch_id=1) for n in (1, 2)],
    )
    assert collect_sorted_rows(release.read(model.FACT_SALES), "line_no") == [
        (1,),
        (2,),
    ]


def test_refresh_between_micro_batches_does_not_double_count_facts(
    spark, warehouse, deliver
):
    import_star(
        warehouse,
        make_star(spark, dim_date=DAYS, fact_sales=[make_fact(1), make_fact(2)]),
    )
    deliver(totals.total_months, model.FACT_SALES, [make_fact(1)])
    monthly.refresh_monthly_sales(warehouse)
    release = deliver(totals.total_months, model.FACT_SALES, [make_fact(2)])
    assert collect_sorted_rows(release.read(model.MONTHLY_SALES)) == [
        (2025, 1, Decimal(2), 1, 2)
    ]


def test_edit_rewrites_only_affected_bucket(spark, warehouse, deliver):
    def apply_edits_and_list_files(*edits):
        release = deliver(loads.apply_product_edits, model.DIMENSION_EDITS, edits)
        return set(release.read(model.DIM_PRODUCT).inputFiles())

    stored_products = [
        {"product_key": key, "product_id": "p" * key} for key in range(1, 41)
    ]
    import_star(warehouse, make_star(spark, dim_product=stored_products))
    initial_files = apply_edits_and_list_files(
        make_edit(1, LOAD_TIME, "category", "Old")
    )
    assert (
        apply_edits_and_list_files(make_edit(2, LATER_LOAD_TIME, "unit_price", "free"))
        == initial_files
    )
    replaced_files = initial_files - apply_edits_and_list_files(
        make_edit(3, LATER_LOAD_TIME, "category", "New")
    )
    assert (
        len({uri.split("/")[-2] for uri in replaced_files}) == 1
        and len(replaced_files) < len(initial_files) / 4
    )
    products = collect_sorted_rows(
        warehouse.read(model.DIM_PRODUCT), "category", "edits_seen"
    )
    assert products == [("New", 2)] + [(None, 0)] * 39
