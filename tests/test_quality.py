from __future__ import annotations

from decimal import Decimal

from starmart.model import CUSTOMER_FEED, FACT_SALES
from starmart.quality import duplicates, integrity, profiles
from tests.builders import (
    LATER_LOAD_TIME,
    LOAD_TIME,
    make_fact,
    make_df,
    collect_sorted_rows,
    make_star,
)


def test_rule_violations_are_counted_per_column(spark):
    star = make_star(
        spark,
        fact_sales=[
            make_fact(1, quantity=0),
            make_fact(2, quantity=None, discount=Decimal("1.01")),
            make_fact(3),
        ],
        dim_region=[{"region_key": 1, "region_name": "😀" * 100, "country": "x" * 101}],
    )
    violations_df = integrity.rule_violations(star).filter("violations > 0")
    assert collect_sorted_rows(violations_df) == [
        ("dim_region", "continent", "not_null", 1, 1),
        ("dim_region", "country", "length", 1, 1),
        ("fact_sales", "discount", "range", 1, 3),
        ("fact_sales", "quantity", "not_null", 1, 3),
        ("fact_sales", "quantity", "range", 1, 3),
    ]


def test_duplicate_key_counts_exclude_nulls(spark):
    facts_df = make_df(
        spark, FACT_SALES, [make_fact(key) for key in (1, 1, 2, None, None, None)]
    )
    profile_df = integrity.profile_key_uniqueness(facts_df, "facts", "sale_key")
    assert collect_sorted_rows(profile_df) == [("facts", "sale_key", 6, 3, 2, 1, 2)]


def test_only_later_loads_count_as_reloads(spark):
    load_times = {9: LOAD_TIME, 8: LOAD_TIME, 1: LATER_LOAD_TIME, 2: None}
    facts = [
        make_fact(key, created_at=load_time) for key, load_time in load_times.items()
    ]
    facts.append(make_fact(3, "2.00", created_at=LATER_LOAD_TIME))
    reloaded_df = duplicates.reloaded_facts(make_df(spark, FACT_SALES, facts))
    assert collect_sorted_rows(reloaded_df, "sale_key", "first_sale_key") == [(1, 8)]


def test_customers_are_linked_transitively_by_contact_details(spark):
    # The email addresses and phone numbers are synthetic.
    contacts = [
        ("d", " Kim@Shop.test", None),
        ("c", "kim@shop.test", "+0 (12) 3"),
        ("b", None, "0123"),
        ("b", "other@shop.test", None),
        ("e", "other@shop.test", "none"),
        ("a", "0123", "none"),
        (None, "0123", "0123"),
    ]
    rows = [
        {"customer_id": c, "contact": {"email": e, "phone": p}} for c, e, p in contacts
    ]
    linked_df = duplicates.link_customers(make_df(spark, CUSTOMER_FEED, rows))
    assert collect_sorted_rows(linked_df) == [
        ("a", "a", 1),
        *((customer_id, "b", 4) for customer_id in "bcde"),
    ]


def test_finds_frequent_ids_in_high_cardinality_column(spark):
    df = spark.range(50_000).selectExpr(
        "CASE WHEN id % 100 = 7 THEN 'spread' WHEN id > 49000 THEN 'last' "
        "WHEN id % 10 = 0 THEN 'NA' ELSE string(id) END AS name"
    )
    frequent_ids_df = profiles.find_frequent_ids(df, ["name"])
    assert collect_sorted_rows(frequent_ids_df) == [
        ("name", "last", 989),
        ("name", "spread", 500),
    ]
