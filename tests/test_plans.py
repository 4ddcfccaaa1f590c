"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart import cli
from starmart.model import DIM_CUSTOMER, ORIGIN_COLUMNS, STAR_TABLES
from starmart.operators import sizing
from starmart.plans.etl import load_feeds
from starmart.plans.extend import DIM_CITY, add_dimension
from starmart.plans.schema import create_warehouse
from starmart.quality.sales import PreparedSales, SaleRules, dry_run, validate_sales
from starmart.queries import reports
from starmart.queries.trial import generate_sandbox_name, create_sandbox_warehouse
from starmart.sources.tables import read_feeds, read_star, table_path
from tests.builders import (
    LOAD_TIME,
    executed_plans,
    collect_sorted_rows,
    session_settings,
    make_feeds,
)
from tests.comparison import get_data_dir

SCALE = "sf0.01"
SLOW_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize("name", cli.REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, like_a_cluster, name
):
    plan = get_query_plan(cli.REPORTS[name](read_star(spark, get_data_dir(SCALE))))
    assert not SLOW_OPERATORS.search(plan)
    assert "BroadcastExchange" not in plan


def test_report_prunes_unused_columns(spark):
    plan = get_query_plan(reports.revenue_by_category(spark, get_data_dir(SCALE)))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "product_key:bigint,total_amount:decimal(12,2)",
        "product_key:bigint,category:string",
    }


def test_facts_are_aggregated_before_large_dimension_join(spark, like_a_cluster):
    plan = get_query_plan(reports.top_customers(spark, get_data_dir(SCALE)))
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate(keys=[customer_key")


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = get_query_plan(reports.top_products_per_region(spark, get_data_dir(SCALE)))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_filter_on_reasons_does_not_reparse_sales(spark):
    data_dir = get_data_dir(SCALE)
    validated_df = dry_run(read_star(spark, data_dir), read_feeds(spark, data_dir))
    plan = get_query_plan(validated_df.where("reasons IS NOT NULL"))
    assert plan.count("RLIKE(quantity") == 1
    assert not SLOW_OPERATORS.search(plan)


def test_sales_join_large_dimensions_without_sort_or_repartition(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(sizing, "MIN_BYTES_PER_TASK", 1)
    star = read_star(spark, get_data_dir(SCALE))
    feeds = read_feeds(spark, get_data_dir(SCALE))
    sales = PreparedSales.scan(feeds.sales)
    rules = SaleRules(feeds.products, feeds.regions)
    plan = get_query_plan(validate_sales(sales, star, rules))
    assert re.findall(r"(\w+Join) .*LeftOuter", plan) == ["ShuffledHashJoin"] * 4
    assert "REPARTITION_BY_NUM" not in plan

    monkeypatch.setattr(sizing, "MAX_HASHED_BYTES_PER_TASK", 0)
    assert "ShuffledHashJoin" not in get_query_plan(validate_sales(sales, star, rules))


def test_added_dimension_needs_no_extra_sales_scan(
    spark, warehouse, like_a_cluster, tmp_path
):
    def count_sales_scans(target) -> int:
        with executed_plans(spark) as plans:
            load_feeds(target, make_feeds(spark), LOAD_TIME)
        return sum("RLIKE(quantity" in plan for plan in plans)

    add_dimension(warehouse, DIM_CITY, DIM_CUSTOMER, LOAD_TIME)
    assert (
        count_sales_scans(warehouse)
        == count_sales_scans(create_warehouse(spark, None, str(tmp_path / "plain")))
        > 0
    )

    customer_cities_df = warehouse.read(DIM_CUSTOMER).join(
        warehouse.read(DIM_CITY), ["country", "city"]
    )
    city_by_customer = dict(
        collect_sorted_rows(customer_cities_df, "customer_key", "city_key")
    )
    facts = collect_sorted_rows(warehouse.star().facts, "customer_key", "city_key")
    assert facts and city_by_customer
    assert facts == [
        (customer_key, city_by_customer.get(customer_key)) for customer_key, _ in facts
    ]


def test_summary_view_filters_by_region_before_shuffling_facts(spark):
    # Only the region and date dimensions are small enough to broadcast.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4500"}):
        plan = get_query_plan(reports.run_warehouse_sql(spark, get_data_dir(SCALE)))
    below_region_join = plan[plan.index("BroadcastHashJoin [region_key") :]
    assert "SortMergeJoin [customer_key" in plan
    assert "Exchange" not in below_region_join[: below_region_join.index("FileScan")]
    assert "EqualTo(region_name,Europe West)" in below_region_join


def test_catalog_table_supports_column_pruning_and_predicate_pushdown(spark):
    database = generate_sandbox_name()
    create_sandbox_warehouse(spark, get_data_dir(SCALE), database)
    plan = get_query_plan(
        spark.sql(f"SELECT sale_key FROM {database}.fact_sales WHERE quantity = 7")
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "sale_key:bigint,quantity:int"
    ]
    assert "EqualTo(quantity,7)" in plan


def test_summary_view_reads_one_release_and_prunes_columns(spark):
    summary_df = reports.sales_summary(spark, get_data_dir(SCALE))
    analyzed_plan = summary_df._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"View \(.*`_release`", analyzed_plan)) == 1
    assert "ReadSchema: struct<customer_key:bigint,segment:string>" in get_query_plan(
        summary_df
    )


def iter_shuffles(node) -> Iterator[tuple[str, list[int]]]:
    """Yield the partitioning and partition sizes in bytes of each shuffle in an executed plan."""
    if node.nodeName() == "ShuffleQueryStage":
        sizes = node.mapStats().get().bytesByPartitionId()
        yield node.outputPartitioning().toString(), list(sizes)
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_shuffles(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffles(node.children().apply(index))


def test_summary_view_handles_product_skew_without_aqe_skew_join(
    spark, like_a_cluster, tmp_path
):
    star = read_star(spark, get_data_dir(SCALE))
    hot_key = star.products.first().product_key
    use_hot_key = F.hash("sale_key", "date_key") % 3 == 0
    product_key = when(use_hot_key, hot_key).otherwise(col("product_key"))
    skewed_star = star.with_facts(star.facts.withColumn("product_key", product_key))
    for table in STAR_TABLES:
        skewed_star.read(table).write.parquet(table_path(str(tmp_path), table))
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        summary_df = reports.sales_summary(spark, str(tmp_path))
        summary_df.collect()
    shuffles = iter_shuffles(summary_df._jdf.queryExecution().executedPlan())
    sizes = max(
        (sizes for partitioning, sizes in shuffles if "product_key" in partitioning),
        key=sum,
    )
    assert max(sizes) < 1.3 * sum(sizes) / len(sizes)
