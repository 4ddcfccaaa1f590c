from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest

from starmart.model import (
    ARCHIVED_FACTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSION_EDITS,
    FACT_SALES,
    MONTHLY_SALES,
)
from starmart.plans import (
    archive,
    dimensions,
    edits,
    etl,
    extend,
    layout,
    mergers,
    monthly,
    schema,
)
from starmart.queries.trial import generate_sandbox_name, create_sandbox_warehouse
from starmart.reports.adhoc import run_sql
from starmart.reports.sales import monthly_sales
from starmart.sources.tables import read_star
from starmart.storage.warehouse import Snapshot
from tests.builders import (
    LATER_LOAD_TIME,
    LOAD_TIME,
    make_date_row,
    make_fact,
    make_df,
    collect_utc_timestamps,
    collect_sorted_rows,
    make_sale,
    make_feeds,
    make_star,
)
from tests.comparison import get_data_dir, fetch_duckdb_rows

MONTHS = [make_date_row(month, date(2025, month, 1)) for month in (1, 2, 3)]
AUDIT_TIMESTAMPS = {"created_at": LOAD_TIME, "updated_at": LOAD_TIME}


def make_customer(key: int, **overrides) -> dict:
    return {
        "customer_key": key,
        "customer_id": f"c{key}",
        "customer_name": "Acme",
        **overrides,
    }


def make_edit(
    edit_id: int, column: str, value: str | None, hours: int = 0, member: str = "p"
) -> dict:
    values = (
        edit_id,
        LATER_LOAD_TIME + timedelta(hours=hours),
        "dim_product",
        member,
        column,
        value,
    )
    return dict(zip(DIMENSION_EDITS.columns, values))


def description(spark, table_name: str) -> dict:
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    }


def assert_monthly_totals_are_current(warehouse):
    assert collect_sorted_rows(warehouse.read(MONTHLY_SALES)) == collect_sorted_rows(
        monthly_sales(warehouse.star())
    )


def test_catalog_tables_update_atomically_when_publish_fails(
    spark, tmp_path, monkeypatch
):
    database = generate_sandbox_name()
    original_sql = spark.sql
    warehouse = schema.create_warehouse(spark, database, str(tmp_path))
    tables = ("dim_customer", "dim_product", "fact_sales")
    count_query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {database}.{table})" for table in tables
    )

    def make_failing_sql(failure_step: int):
        alter_counter = count()

        def failing_sql(statement, *args):
            if statement.startswith("ALTER") and next(alter_counter) == failure_step:
                raise ConnectionError
            return original_sql(statement, *args)

        return failing_sql

    observed_counts = []
    locations_and_view_lengths = set()
    for step in range(5):
        txn = warehouse.begin()
        txn.append(DIM_CUSTOMER, make_df(spark, DIM_CUSTOMER, [make_customer(step)]))
        txn.replace(DIM_PRODUCT, spark.range(step + 1).toDF("product_key"))
        txn.append(FACT_SALES, make_df(spark, FACT_SALES, [make_fact(step)]))
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(spark, "sql", make_failing_sql(step))
            warehouse.publish(txn)
        observed_counts.append(set(spark.sql(count_query).first()))
        warehouse.publish(warehouse.begin())
        assert set(spark.sql(count_query).first()) == {step + 1}
        location = description(spark, f"{database}._fact_sales")["Location"]
        locations_and_view_lengths.add(
            (location, len(description(spark, f"{database}._release")["View Text"]))
        )
    assert observed_counts == [{0}, {1}, {2}, {3}, {5}]
    assert len(locations_and_view_lengths) == 1

    extend.add_dimension(warehouse, extend.DIM_CITY, DIM_CUSTOMER, LOAD_TIME)
    assert (
        collect_sorted_rows(spark.table(f"{database}.fact_sales"), "city_key")
        == [(None,)] * 5
    )
    assert spark.table(f"{database}.vw_sales_summary").count() == 0


def test_load_and_refresh_read_only_affected_month_partitions(
    spark, warehouse, monkeypatch
):
    history = [make_fact(key, date_key=key, created_at=LOAD_TIME) for key in (1, 2, 3)]
    schema.import_star(warehouse, make_star(spark, fact_sales=history, dim_date=MONTHS))
    monthly.refresh_changed_months(warehouse)
    scanned_files = set()
    original_read_folders = Snapshot.read_folders

    def spy_read_folders(snapshot, table, folders):
        df = original_read_folders(snapshot, table, folders)
        scanned_files.update(df.inputFiles() if table is FACT_SALES else ())
        return df

    monkeypatch.setattr(Snapshot, "read_folders", spy_read_folders)
    etl.load_feeds(
        warehouse,
        make_feeds(spark, sales=[make_sale(order_date="2025-02-20")]),
        LATER_LOAD_TIME,
    )
    assert collect_sorted_rows(
        monthly.refresh_changed_months(warehouse).filter("refreshed"), "month"
    ) == [(2,)]
    assert [uri.split("/")[-2] for uri in scanned_files] == ["month=2025-02"] * 2
    assert_monthly_totals_are_current(warehouse)


def test_reloaded_facts_are_removed_and_appended_to_archive(spark, warehouse):
    facts = [
        make_fact(key, created_at=ts)
        for key, ts in enumerate([LOAD_TIME, LOAD_TIME, LATER_LOAD_TIME, None])
    ]
    facts.append(make_fact(4, date_key=2))
    schema.import_star(warehouse, make_star(spark, fact_sales=facts, dim_date=MONTHS))
    [february_folder] = warehouse.open().folders_with(FACT_SALES, "month", ["2025-02"])
    expected = [(2025, 1, 3, 1, 3, 1, 1), (2025, 2, 1, 1, 1, 0, 0)]
    assert collect_sorted_rows(archive.remove_reloaded_facts(warehouse)) == expected
    deduplicated_snapshot = warehouse.open()
    assert february_folder in deduplicated_snapshot.stored(FACT_SALES).folders
    assert collect_sorted_rows(archive.remove_reloaded_facts(warehouse)) == expected
    assert warehouse.open().number == deduplicated_snapshot.number

    with warehouse.change() as txn:
        txn.append(
            FACT_SALES,
            make_df(spark, FACT_SALES, [make_fact(9, created_at=LATER_LOAD_TIME)]),
        )
    archive.remove_reloaded_facts(warehouse)
    assert collect_sorted_rows(warehouse.read(ARCHIVED_FACTS), "sale_key") == [
        (2,),
        (9,),
    ]
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "sale_key") == [
        (0,),
        (1,),
        (3,),
        (4,),
    ]


def test_merge_star_is_idempotent(spark, odd_folder):
    warehouse = create_sandbox_warehouse(spark, odd_folder)
    source_star = read_star(spark, odd_folder, "import_")
    existing_facts = collect_sorted_rows(warehouse.read(FACT_SALES))
    outcomes = collect_sorted_rows(
        mergers.merge_star(warehouse, source_star, "sister", LOAD_TIME)
    )
    assert {row[1] for row in outcomes} == {"loaded", "broken_rule", "no_member"}
    merged_snapshot = warehouse.open()
    facts = collect_sorted_rows(merged_snapshot.read(FACT_SALES))
    assert set(existing_facts) < set(facts) and len(facts) == len(
        {row[0] for row in facts}
    )
    assert ("quantity:range",) in collect_sorted_rows(
        merged_snapshot.read(mergers.REFUSED_IMPORTS), "reasons"
    )
    assert_monthly_totals_are_current(warehouse)
    assert (
        collect_sorted_rows(
            mergers.merge_star(warehouse, source_star, "sister", LATER_LOAD_TIME)
        )
        == outcomes
    )
    assert warehouse.open().number == merged_snapshot.number


def test_catalog_reflects_loads_until_reset(spark, tmp_path):
    database = generate_sandbox_name()
    location = str(tmp_path / "with space")

    def get_row_counts():
        return dict(
            collect_sorted_rows(
                schema.count_objects(spark, database), "object_name", "row_count"
            )
        )

    warehouse = schema.create_warehouse(spark, database, location)
    initial_counts = get_row_counts()
    assert len(initial_counts) == 7 and not any(initial_counts.values())
    assert spark.table(f"{database}.dim_product").schema == DIM_PRODUCT.schema
    assert (
        spark.catalog.getTable(f"{database}.dim_product").description
        == DIM_PRODUCT.comment
    )

    etl.load_feeds(warehouse, make_feeds(spark), LOAD_TIME)
    etl.load_feeds(
        warehouse, make_feeds(spark, sales=[make_sale(batch_id=2)]), LATER_LOAD_TIME
    )
    schema.create_warehouse(spark, database, location)
    expected_counts = {"fact_sales": 6, "vw_sales_summary": 5, "mv_monthly_sales": 3}
    assert get_row_counts().items() >= expected_counts.items()
    assert spark.table(f"{database}.rejected_sales").count() == 6

    schema.create_warehouse(spark, database, location, reset=True)
    assert get_row_counts() == initial_counts


def test_import_star_rejects_non_empty_target(spark, warehouse):
    star = make_star(spark, dim_customer=[make_customer(1)])
    schema.import_star(warehouse, star)
    with pytest.raises(ValueError, match="dim_customer"):
        schema.import_star(warehouse, star)


def test_query_parameters_prevent_sql_injection(spark, odd_folder):
    snapshot = create_sandbox_warehouse(spark, odd_folder).open()
    statement = "SELECT * FROM vw_sales_summary WHERE region_name = :region"
    assert run_sql(snapshot, statement, {"region": "Europe Central"}).count() > 0
    assert run_sql(snapshot, statement, {"region": "x' OR '1' = '1"}).count() == 0


def test_refresh_drops_months_without_facts(spark, warehouse):
    facts = [make_fact(1), make_fact(2, date_key=2)]
    schema.import_star(warehouse, make_star(spark, fact_sales=facts, dim_date=MONTHS))
    previous_df = warehouse.read(MONTHLY_SALES)
    with warehouse.change() as txn:
        txn.replace(FACT_SALES, make_df(spark, FACT_SALES, facts[1:]))
    assert collect_sorted_rows(monthly.refresh_monthly_sales(warehouse)) == [
        (2025, 2, Decimal(1), 1, 1)
    ]
    assert previous_df.count() == 2


def test_incremental_refresh_resumes_from_watermark(spark, warehouse):
    earliest = LOAD_TIME - timedelta(days=1)
    existing_facts = [
        make_fact(1),
        make_fact(2, date_key=2, created_at=earliest),
        make_fact(3, created_at=LOAD_TIME),
    ]
    schema.import_star(
        warehouse, make_star(spark, fact_sales=existing_facts, dim_date=MONTHS)
    )
    monthly.refresh_changed_months(warehouse)
    assert monthly.get_refresh_watermark(warehouse.open()) == LOAD_TIME

    new_facts = [
        make_fact(4, created_at=LATER_LOAD_TIME),
        make_fact(5, date_key=3, created_at=LATER_LOAD_TIME),
    ]
    with warehouse.change() as txn:
        txn.append(FACT_SALES, make_df(spark, FACT_SALES, new_facts))
    assert collect_sorted_rows(monthly.refresh_changed_months(warehouse)) == [
        (2025, 1, Decimal(3), 1, 3, True),
        (2025, 2, Decimal(1), 1, 1, False),
        (2025, 3, Decimal(1), 1, 1, True),
    ]
    assert monthly.get_refresh_watermark(warehouse.open()) == LATER_LOAD_TIME


def test_upsert_updates_timestamps_only_for_changed_rows(spark, warehouse):
    existing = [
        make_customer(1, **AUDIT_TIMESTAMPS),
        make_customer(2, city="Lyon", **AUDIT_TIMESTAMPS),
        make_customer(7, **AUDIT_TIMESTAMPS),
    ]
    schema.import_star(warehouse, make_star(spark, dim_customer=existing))
    incoming = [
        make_customer(1, city="Rome"),
        make_customer(1),
        make_customer(2),
        make_customer(3),
    ]
    feed_df = make_feeds(spark, customers=incoming).customers

    merged_df = dimensions.merge_customers(warehouse, feed_df, LATER_LOAD_TIME)
    assert collect_sorted_rows(merged_df, "customer_key", "city", "action") == [
        (1, None, "unchanged"),
        (2, None, "updated"),
        (7, None, "unchanged"),
        (8, None, "inserted"),
    ]
    expected_created_at = {1: LOAD_TIME, 2: LOAD_TIME, 7: LOAD_TIME, 8: LATER_LOAD_TIME}
    assert (
        collect_utc_timestamps(merged_df, "customer_key", "created_at")
        == expected_created_at
    )
    assert collect_utc_timestamps(merged_df, "customer_key", "updated_at") == {
        **expected_created_at,
        2: LATER_LOAD_TIME,
    }
    rerun_df = dimensions.merge_customers(
        warehouse, feed_df, LATER_LOAD_TIME + timedelta(days=1)
    )
    assert collect_sorted_rows(rerun_df.drop("action")) == collect_sorted_rows(
        merged_df.drop("action")
    )


def test_latest_valid_edit_is_applied_and_invalid_edits_are_quarantined(
    spark, warehouse
):
    product = {
        "product_key": 1,
        "product_id": "p",
        "subcategory": "Lamps",
        "category": "Home",
    }
    schema.import_star(
        warehouse, make_star(spark, dim_product=[{**product, **AUDIT_TIMESTAMPS}])
    )
    changes = [
        make_edit(1, "unit_price", "2.005", hours=2),
        make_edit(2, "unit_price", "9.00", hours=1),
        make_edit(3, "subcategory", "Desks"),
        make_edit(4, "subcategory", None),
        make_edit(5, "category", None, hours=9),
        make_edit(6, "category", "x" * 101, hours=9),
        make_edit(7, "unit_price", "-1", hours=9),
        make_edit(8, "product_id", "q", hours=9),
        make_edit(9, "category", "Garden", member="P"),
    ]
    duplicated_edits_df = make_df(spark, DIMENSION_EDITS, changes * 2)
    for _ in range(2):
        edited_df = edits.apply_edits(warehouse, DIM_PRODUCT, duplicated_edits_df)
    actual = collect_sorted_rows(edited_df, "category", "subcategory", "unit_price")
    assert actual == [("Home", None, Decimal("2.01"))]
    assert collect_utc_timestamps(edited_df, "product_key", "updated_at") == {
        1: LATER_LOAD_TIME + timedelta(hours=2)
    }
    assert collect_sorted_rows(
        warehouse.read(edits.REJECTED_EDITS), "edit_id", "reason"
    ) == [
        (5, "missing"),
        (6, "too_long"),
        (7, "out_of_range"),
        (8, "not_editable"),
        (9, "unknown_member"),
    ]


def test_price_history_for_product_with_many_edits(spark, like_a_cluster):
    products = [{"product_key": 1, "product_id": "p", "unit_price": Decimal(0)}]
    changes = [
        make_edit(hour, "unit_price", str(hour // 3), hour) for hour in range(900)
    ]
    changes.append(make_edit(900, "unit_price", "5", member="q"))
    history_df = edits.build_price_history(
        make_df(spark, DIM_PRODUCT, products), make_df(spark, DIMENSION_EDITS, changes)
    )
    assert collect_sorted_rows(history_df, "version", "unit_price") == [
        (n + 1, n) for n in range(300)
    ]
    boundaries = [
        None,
        *(LATER_LOAD_TIME + timedelta(hours=3 * n) for n in range(1, 300)),
        None,
    ]
    assert collect_utc_timestamps(history_df, "version", "valid_from") == dict(
        enumerate(boundaries[:-1], start=1)
    )
    assert collect_utc_timestamps(history_df, "version", "valid_to") == dict(
        enumerate(boundaries[1:], start=1)
    )


def test_added_dimension_keeps_surrogate_keys_across_loads(spark, warehouse):
    customers = [
        make_customer(1, country="Zambia", city="Ndola"),
        make_customer(9, country="Zambia"),
    ]
    facts = [make_fact(1), make_fact(2, customer_key=9), make_fact(3, customer_key=404)]
    schema.import_star(
        warehouse, make_star(spark, dim_customer=customers, fact_sales=facts)
    )
    rows_before = collect_sorted_rows(warehouse.read(FACT_SALES))
    extend.add_dimension(warehouse, extend.DIM_CITY, DIM_CUSTOMER, LOAD_TIME)
    assert (
        collect_sorted_rows(warehouse.read(FACT_SALES).drop("city_key")) == rows_before
    )

    files_before = set(warehouse.read(FACT_SALES).inputFiles())
    etl.load_feeds(
        warehouse,
        make_feeds(spark, sales=[make_sale(customer_id="c2")]),
        LATER_LOAD_TIME,
    )
    assert files_before < set(warehouse.read(FACT_SALES).inputFiles())
    cities = dict(
        collect_sorted_rows(warehouse.read(extend.DIM_CITY), "city_key", "city")
    )
    city_keys = [
        key
        for _, key in collect_sorted_rows(
            warehouse.read(FACT_SALES), "sale_key", "city_key"
        )
    ]
    assert cities == {1: "Ndola", 2: "Lyon", 3: "Berlin", 4: "Madrid"}
    assert city_keys == [1, None, None, 2]


def test_backfill_preserves_existing_net_amounts(spark, warehouse):
    discount = {"discount": Decimal("0.50")}
    facts = [
        make_fact(1, "0.05", **discount),
        make_fact(2, "0.05", net_amount=Decimal("0.02"), **discount),
    ]
    schema.import_star(warehouse, make_star(spark, fact_sales=facts))
    extend.backfill_net_amount(warehouse)
    actual = collect_sorted_rows(warehouse.read(FACT_SALES), "sale_key", "net_amount")
    assert actual == [(1, Decimal("0.03")), (2, Decimal("0.02"))]


def test_clustering_writes_non_overlapping_files_and_computes_statistics(
    spark, like_a_cluster
):
    data_dir = get_data_dir("sf0.001")
    database = generate_sandbox_name()
    warehouse = create_sandbox_warehouse(spark, data_dir, database)
    rows_before = collect_sorted_rows(warehouse.read(FACT_SALES))
    statistics = collect_sorted_rows(layout.cluster_and_analyze(warehouse))
    facts_df = warehouse.read(FACT_SALES)
    assert collect_sorted_rows(facts_df) == rows_before

    keys_by_month = defaultdict(list)
    for uri in facts_df.inputFiles():
        arrow_table = pq.ParquetFile(uri.removeprefix("file://")).read(
            ["date_key", "product_key"]
        )
        keys_by_month[uri.split("/")[-2]].append(
            list(zip(*arrow_table.to_pydict().values()))
        )
    assert (
        len(keys_by_month) >= 24 and len(facts_df.inputFiles()) < len(keys_by_month) + 8
    )
    for keys_per_file in keys_by_month.values():
        assert all(
            a <= b
            for a, b in pairwise(key for keys in sorted(keys_per_file) for key in keys)
        )

    assert len(statistics) == 7
    for table, column, *exact_stats, approx_distinct in statistics:
        key_expr = column if column.endswith("_key") else "NULL"
        aggregates = (
            f"count(*), count(*) - count({column}), min({key_expr}), max({key_expr})"
        )
        [(*expected, distinct_count)] = fetch_duckdb_rows(
            data_dir, f"SELECT {aggregates}, count(DISTINCT {column}) FROM {table}"
        )
        assert exact_stats == expected
        assert abs(approx_distinct - distinct_count) <= max(2, 0.2 * distinct_count)
    metadata = description(spark, f"{database}._fact_sales")
    assert metadata["Statistics"].endswith(f"{len(rows_before)} rows")
    assert not metadata["Statistics"].startswith("0 bytes")


def test_create_warehouse_rejects_database_at_another_location(spark, tmp_path):
    database = generate_sandbox_name()
    existing_warehouse = schema.create_warehouse(
        spark, database, str(tmp_path / "first")
    )
    schema.import_star(
        existing_warehouse, make_star(spark, dim_customer=[make_customer(1)])
    )
    for reset in (False, True):
        with pytest.raises(ValueError, match="another location"):
            schema.create_warehouse(
                spark, database, str(tmp_path / "second"), reset=reset
            )
    assert spark.table(f"{database}.dim_customer").count() == 1


def test_compaction_preserves_all_table_contents(spark, warehouse):
    def read_all_tables():
        snapshot = warehouse.open()
        tables = snapshot.all_tables()
        return {t.name: sorted(map(repr, snapshot.read(t).collect())) for t in tables}

    etl.load_feeds(warehouse, make_feeds(spark), LOAD_TIME)
    tables_before = read_all_tables()
    layout.cluster_tables(warehouse, max_folders=0)
    assert read_all_tables() == tables_before
