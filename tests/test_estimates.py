"""Test that approximate and randomized queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from starmart.queries import conforming, reports
from starmart.reports.estimates import estimate_category_revenue
from starmart.sources.tables import read_star
from tests.builders import collect_sorted_rows
from tests.comparison import get_data_dir, fetch_duckdb_rows

SCALE = "sf0.01"


def run_exact_query(sql: str) -> list[tuple]:
    return fetch_duckdb_rows(get_data_dir(SCALE), sql)


def test_approx_unique_customers_is_within_three_percent(spark):
    expected = run_exact_query("""
        SELECT grain, period, count(*), count(DISTINCT customer_key) FROM (
            SELECT customer_key, unnest(['month', 'quarter', 'year', 'all']) AS grain,
                   unnest([printf('%d-%02d', year, month), year || '-Q' || quarter,
                           year || '', 'all']) AS period
            FROM fact_sales JOIN dim_date USING (date_key)
        ) GROUP BY ALL ORDER BY ALL
        """)
    actual = collect_sorted_rows(
        reports.approx_unique_customers(spark, get_data_dir(SCALE))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(abs(a[3] - e[3]) <= 0.03 * e[3] for a, e in zip(actual, expected))


def test_approx_percentiles_are_observed_values_within_rank_error(spark):
    amounts_by_category = dict(
        run_exact_query(
            "SELECT category, list(total_amount ORDER BY total_amount) "
            "FROM fact_sales JOIN dim_product USING (product_key) GROUP BY category"
        )
    )
    actual = collect_sorted_rows(
        reports.approx_amount_percentiles(spark, get_data_dir(SCALE))
    )
    assert len(actual) == 5 * len(amounts_by_category)
    for category, percentile, order_count, amount in actual:
        sorted_amounts = amounts_by_category[category]
        assert order_count == len(sorted_amounts) and amount in sorted_amounts
        assert (
            bisect_left(sorted_amounts, amount)
            <= (percentile / 100 + 0.001) * order_count + 1
        )
        assert (
            bisect_right(sorted_amounts, amount)
            >= (percentile / 100 - 0.001) * order_count - 1
        )


def test_sampled_revenue_is_within_error_bounds_and_independent_of_partitioning(spark):
    expected = run_exact_query(
        "SELECT category, count(sale_key), sum(total_amount), sqrt(sum(total_amount ** 2)) "
        "FROM dim_product LEFT JOIN fact_sales USING (product_key) GROUP BY ALL ORDER BY ALL"
    )
    actual = collect_sorted_rows(
        reports.sampled_category_revenue(spark, get_data_dir(SCALE))
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for (_, sample_size, estimate), (_, order_count, revenue, l2_norm) in zip(
        actual, expected
    ):
        assert abs(sample_size - order_count / 10) <= 1.5 * math.sqrt(order_count)
        assert abs(estimate - revenue) <= 15 * l2_norm

    star = read_star(spark, get_data_dir(SCALE))
    repartitioned_star = star.with_facts(star.facts.repartition(5))
    assert (
        collect_sorted_rows(estimate_category_revenue(repartitioned_star, seed=42))
        == actual
    )


def test_sample_join_assigns_one_uniformly_sampled_product_per_sale(spark):
    products = set(
        run_exact_query("SELECT product_key, product_id, unit_price FROM dim_product")
    )
    actual = collect_sorted_rows(conforming.sample_join(spark, get_data_dir(SCALE)))
    assert [row[:1] for row in actual] == run_exact_query(
        "SELECT line_no FROM sales_feed ORDER BY 1"
    )
    product_counts = Counter(row[1:] for row in actual)
    expected_count = len(actual) / len(products)
    assert product_counts.keys() == products
    chi_square = sum(
        (count - expected_count) ** 2 / expected_count
        for count in product_counts.values()
    )
    assert abs(chi_square - (len(products) - 1)) <= 4 * math.sqrt(2 * len(products))


def test_two_percent_of_discounts_are_masked_across_all_batches(spark):
    feed_rows = run_exact_query(
        "SELECT line_no, sale_id, discount, batch_id FROM sales_feed ORDER BY 1"
    )
    actual = collect_sorted_rows(conforming.mask_discounts(spark, get_data_dir(SCALE)))
    masked_counts = Counter()
    assert len(actual) == len(feed_rows)
    for (*values, is_masked), (line_no, sale_id, discount, batch_id) in zip(
        actual, feed_rows
    ):
        assert values == [line_no, sale_id, None if is_masked else discount]
        masked_counts[batch_id] += is_masked
    assert masked_counts.total() == len(feed_rows) // 50
    for batch_id, batch_size in Counter(row[3] for row in feed_rows).items():
        assert abs(masked_counts[batch_id] - batch_size / 50) <= 1 + math.sqrt(
            batch_size
        )
