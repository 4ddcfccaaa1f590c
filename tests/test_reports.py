"""Test the reports on six synthetic fact rows against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starmart.model import DIM_PRODUCT
from starmart.queries import conforming, loads, reports
from tests.builders import (
    make_date_row,
    make_fact,
    collect_sorted_rows,
    make_sale,
    staged,
)
from tests.odd_data import write_dataset

# A Saturday, a Monday 30 days later, the next Monday, and a Tuesday after a month with no sales.
DAYS = [date(2023, 12, 2), date(2024, 1, 1), date(2024, 1, 8), date(2024, 3, 5)]
NEW_PRODUCT = {"product_name": "Kite", "category": "Toys"}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def make_product_row(key, category, subcategory, price):
        values = key, f"p{key}", "Kite", category, subcategory, Decimal(price)
        return dict(zip(DIM_PRODUCT.columns, values))

    def make_fact_row(
        key, amount, date_key, product_key, customer_key, region_key, **overrides
    ):
        dimension_keys = {
            "product_key": product_key,
            "customer_key": customer_key,
            "region_key": region_key,
        }
        return make_fact(key, amount, date_key=date_key, **dimension_keys, **overrides)

    tables = {
        "dim_date": [make_date_row(key, day) for key, day in enumerate(DAYS, start=1)],
        "dim_product": [
            make_product_row(1, "Home", "Lamps", 10),
            make_product_row(2, "Home", None, 5),
            make_product_row(3, "Toys", None, 1),
        ],
        "dim_customer": [
            {"customer_key": 1, "segment": "Retail", "country": "France"},
            {"customer_key": 2, "segment": "Retail", "country": None},
        ],
        "dim_region": [
            {"region_key": 1, "region_name": "North", "continent": "Europe"},
            {"region_key": 2, "region_name": "South", "continent": "Europe"},
        ],
        "fact_sales": [
            make_fact_row(
                1, "10", date_key=1, product_key=1, customer_key=1, region_key=1
            ),
            make_fact_row(2, "40", 2, 1, 1, 1, quantity=5, unit_price=Decimal(8)),
            make_fact_row(3, "10", 3, 1, 1, 1),
            make_fact_row(4, "20", 3, 1, 2, 1),
            make_fact_row(5, "20", 4, 2, 2, 2),
            make_fact_row(6, "999", 404, 404, 404, 404),
        ],
        "product_feed": staged(
            [
                {
                    "product_id": "p2",
                    **NEW_PRODUCT,
                    "unit_price": "free",
                    "batch_id": 2,
                },
                {
                    "product_id": "p3",
                    **NEW_PRODUCT,
                    "unit_price": "1.505",
                    "batch_id": 2,
                },
                {"product_id": "p3", **NEW_PRODUCT, "unit_price": "7", "batch_id": 2},
                {"product_id": "p0", **NEW_PRODUCT, "unit_price": "2", "batch_id": 2},
                {"product_id": "p9", **NEW_PRODUCT, "unit_price": "2"},
            ]
        ),
        "sales_feed": staged(
            [make_sale(product_id=product_id) for product_id in ("p1", "p2", "p0")]
        ),
    }
    data_dir = write_dataset(tmp_path_factory.mktemp("six_facts"), tables)
    return lambda query, *columns: collect_sorted_rows(query(spark, data_dir), *columns)


def test_summary_divides_revenue_by_distinct_customers(run):
    assert run(reports.sales_summary) == [
        (2023, 12, "North", "Home", "Retail", 1, 1, 10, 10),
        (2024, 1, "North", "Home", "Retail", 3, 7, 70, 35),
        (2024, 3, "South", "Home", "Retail", 1, 1, 20, 20),
    ]


def test_revenue_share_excludes_unknown_regions(run):
    assert run(reports.sales_by_region) == [
        ("North", 80, 4, 80, 1),
        ("South", 20, 1, 20, 2),
    ]


def test_quarters_are_labelled(run):
    expected = [(2023, 4, 10, "2023-Q4"), (2024, 1, 90, "2024-Q1")]
    assert run(reports.quarterly_performance) == expected


def test_geography_totals_include_share_of_parent_level(run):
    assert run(reports.geography_totals) == [
        ("continent", "Europe", None, None, 5, 100, 1),
        ("country", "Europe", "North", "France", 3, 60, 0.75),
        ("country", "Europe", "North", None, 1, 20, 0.25),
        ("country", "Europe", "South", None, 1, 20, 1),
        ("region", "Europe", "North", None, 4, 80, 0.8),
        ("region", "Europe", "South", None, 1, 20, 0.2),
        ("total", None, None, None, 5, 100, None),
    ]


def test_null_subcategory_is_not_treated_as_subtotal(run):
    assert [
        row[1:] for row in run(reports.product_hierarchy_totals) if row[0] == 2024
    ] == [
        ("category", "Home", None, 4, 8, 90, 2),
        ("subcategory", "Home", "Lamps", 3, 7, 70, 2),
        ("subcategory", "Home", None, 1, 1, 20, 1),
        ("total", None, None, 4, 8, 90, 2),
    ]


def test_monthly_growth_requires_consecutive_months(run):
    assert run(reports.monthly_growth) == [
        ("Home", 2023, 12, 10, 10, None, None),
        ("Home", 2024, 1, 70, 70, 6, None),
        ("Home", 2024, 3, 20, 90, None, None),
    ]


def test_rolling_window_spans_thirty_days(run):
    expected_metrics = [(1, 10, 1), (1, 40, 1), (3, 70, 2), (1, 20, 1)]
    assert run(reports.rolling_unique_customers) == [
        (d, *row) for d, row in zip(DAYS, expected_metrics)
    ]


def test_forecast_treats_missing_month_as_zero(run):
    # The least-squares fit of 10, 70, 0 and 20 is 31 - 4x.
    expected = [
        ("Home", 2024, 4, -4, 15),
        ("Home", 2024, 5, -4, 11),
        ("Home", 2024, 6, -4, 7),
    ]
    assert run(reports.forecast_category_revenue) == [
        pytest.approx(row) for row in expected
    ]


def test_cohorts_use_first_purchase_month(run):
    assert run(reports.cohort_retention) == [
        (date(2023, 12, 1), 0, 1, 1, 10, 1),
        (date(2023, 12, 1), 1, 1, 1, 50, 1),
        (date(2024, 1, 1), 0, 1, 1, 20, 1),
        (date(2024, 1, 1), 2, 1, 1, 20, 1),
    ]


def test_class_b_starts_after_exactly_eighty_percent_of_revenue(run):
    assert run(reports.product_abc_classes) == [
        (1, "p1", 80, 1, 80, "A"),
        (2, "p2", 20, 2, 100, "B"),
        (3, "p3", 0, 3, 100, "unsold"),
    ]


def test_price_variance_is_weighted_by_quantity(run):
    expected = [(1, "p1", 10, 4, 2, 8, 20, 0), (2, "p2", 5, 1, 1, 20, 20, 15)]
    assert run(reports.price_variance) == expected


def test_weekday_average_counts_only_days_with_sales(run):
    assert run(reports.weekday_sales_pattern) == [
        ("North", "Monday", False, 2, 3, 70, 35),
        ("North", "Saturday", True, 1, 1, 10, 10),
        ("South", "Tuesday", False, 1, 1, 20, 20),
    ]


def test_product_upsert_uses_only_latest_catalog(run):
    assert run(
        loads.upsert_dim_product, "product_key", "product_id", "unit_price", "action"
    ) == [
        (1, "p1", 10, "delisted"),
        (2, "p2", 5, "unchanged"),
        (3, "p3", Decimal("1.51"), "updated"),
        (4, "p0", 2, "inserted"),
    ]


def test_key_lookup_resolves_stored_product_missing_from_catalog(run):
    rows = run(conforming.lookup_keys, "line_no", "product_key", "in_catalog")
    assert rows == [(1, 1, False), (2, 2, True), (3, None, True)]
