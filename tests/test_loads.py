"""End-to-end load tests on the sample shop in ``builders``, with hand-computed expected values."""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from starmart import Warehouse
from starmart.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    DIMENSIONS,
    FACT_SALES,
    INBOX_FILES,
    MONTHLY_SALES,
    STAR_TABLES,
)
from starmart.plans import batches, etl
from starmart.plans.audit import get_latest_audit
from starmart.plans.dimensions import REJECTED_MEMBERS
from starmart.plans.schema import create_warehouse
from starmart.quality.integrity import foreign_key_violations
from starmart.quality.sales import dry_run
from starmart.reports import sales
from starmart.storage.scratch import materialize
from tests import builders
from tests.builders import (
    LOAD_TIME,
    collect_utc_timestamps,
    collect_sorted_rows,
    make_sale,
    make_feeds,
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    """Return the sample warehouse after one successful load. Tests must not modify it."""
    warehouse = create_warehouse(spark, None, str(tmp_path_factory.mktemp("shop")))
    etl.load_feeds(warehouse, make_feeds(spark), LOAD_TIME, recount=True)
    return warehouse


def inject_fact_step_failure(feeds):
    """Return feeds whose last sale raises an error in a column that only the fact step reads."""
    failing_col = when(col("line_no") == 11, raise_error("lost")).otherwise(
        col("discount")
    )
    return replace(
        feeds,
        sales=materialize(feeds.sales, "test").withColumn("discount", failing_col),
    )


def assert_monthly_totals_are_current(warehouse):
    assert collect_sorted_rows(warehouse.read(MONTHLY_SALES)) == collect_sorted_rows(
        sales.monthly_sales(warehouse.star())
    )


def test_audit_row_counts_reconcile(shop):
    metrics = [
        "processed",
        "rejected",
        "inserted",
        "ignored",
        "rows_after",
        "revenue_after",
    ]
    assert collect_sorted_rows(
        get_latest_audit(shop.open()), "table_name", *metrics
    ) == [
        ("dim_customer", 5, 0, 4, 1, 4, None),
        ("dim_date", 6, 0, 6, 0, 6, None),
        ("dim_product", 6, 1, 4, 1, 4, None),
        ("dim_region", 6, 0, 5, 1, 5, None),
        ("fact_sales", 11, 6, 5, 0, 5, Decimal("376.50")),
    ]


def test_dimension_deduplication_keeps_first_row(shop):
    assert collect_sorted_rows(shop.read(DIM_PRODUCT), "product_key", "product_name")[
        0
    ] == (1, "Desk Lamp")
    assert collect_sorted_rows(shop.read(DIM_CUSTOMER), "customer_key", "city")[0] == (
        1,
        "Chicago",
    )
    assert collect_sorted_rows(shop.read(DIM_REGION), "region_key", "country")[4] == (
        5,
        "USA",
    )


def test_new_rows_use_load_time_for_audit_timestamps(shop):
    for table in STAR_TABLES:
        for column in {"created_at", "updated_at"} & set(table.columns):
            assert set(
                collect_utc_timestamps(shop.read(table), table.key, column).values()
            ) == {LOAD_TIME}


def test_sales_reports_match_expected_values(shop):
    star, money = shop.star(), Decimal
    assert sales.revenue_by_category(star).collect() == [
        ("Technology", money("300.00"), 2, 1),
        ("Furniture", money("40.00"), 1, 2),
        ("Office Supplies", money("36.50"), 2, 3),
    ]
    assert sales.monthly_sales_trend(star).collect() == [
        (2024, 12, money("56.50"), 2, "2024-12"),
        (2025, 1, money("120.00"), 2, "2025-01"),
        (2025, 4, money("200.00"), 1, "2025-04"),
    ]
    assert sales.customer_segments(star).collect() == [
        ("Corporate", 1, money("216.50"), money("57.5"), 1),
        (None, 1, money("100.00"), money("26.6"), 2),
        ("Consumer", 1, money("60.00"), money("15.9"), 3),
    ]
    assert sales.top_products(star, 1).collect() == [
        ("Desk Lamp", money("340.00"), 5, 1)
    ]
    assert sales.top_customers(star).collect()[1] == ("Acme", money("160.00"), 2)
    assert sales.revenue_kpis(star).first()[1:] == (
        3,
        money("125.50"),
        "$376.50",
        "$125.50",
    )
    assert sales.revenue_kpis(star.after_discount()).first().total_revenue == money(
        "331.68"
    )


def test_sale_validation_boundary_values(spark, shop):
    cases = [
        (make_sale(quantity="3.0", unit_price="1.005"), None, "3.02"),
        (make_sale(discount="1.004999", sale_id=None), None, "40.00"),
        (make_sale(discount="1.005"), "discount", "40.00"),
        (make_sale(quantity="1", unit_price="-0.004"), None, "0.00"),
        (make_sale(quantity="2", unit_price="-0.004"), "amount", None),
        (make_sale(quantity="100", unit_price="99999999.99"), None, "9999999999.00"),
        (make_sale(quantity="101", unit_price="99999999.99"), "amount", None),
        (make_sale(quantity="1", unit_price="99999999.995"), "price", None),
        (make_sale(quantity="2147483648", product_id="P1"), "product,quantity", None),
        ({}, "product,customer,region,date,quantity,price", None),
    ]
    validated_df = dry_run(
        shop.star(), make_feeds(spark, sales=[row for row, _, _ in cases])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            validated_df, "line_no", "reasons", "total_amount"
        )
    ] == [(reasons, amount and Decimal(amount)) for _, reasons, amount in cases]


def test_report_is_written_only_after_successful_load(spark, tmp_path):
    def run_pipeline(feeds):
        location = str(tmp_path / "warehouse")
        output_path = str(tmp_path / "dashboard")
        report_df = etl.load_and_report(
            spark, None, location, feeds, output_path, LOAD_TIME, history
        )
        return collect_sorted_rows(report_df)

    history = builders.make_star(spark, fact_sales=[builders.make_fact(1, "1000.00")])
    with pytest.raises(PySparkException, match="lost"):
        run_pipeline(inject_fact_step_failure(make_feeds(spark)))
    assert not (tmp_path / "dashboard").exists()

    panels = run_pipeline(make_feeds(spark))
    assert ("summary", "total", 1, Decimal("1376.50"), None, None) in panels
    assert len(list((tmp_path / "dashboard").glob("*/panel=*"))) == 7
    assert run_pipeline(make_feeds(spark)) == panels
