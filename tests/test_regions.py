from __future__ import annotations

import pytest

from starmart.operators.regions import RegionMatcher, alias_map, assign_region
from tests.builders import collect_sorted_rows, make_feeds

SPELLINGS = {
    None: (None, "missing"),
    "": (None, "missing"),
    "N/A": (None, "missing"),
    "   ": ("Europe Central", "partial"),
    " NORTH AMERICA\xa0": ("North America", "exact"),
    "europe south": ("Europe South", "exact"),
    "apj": ("Asia Pacific", "exact"),
    "emea": ("Europe Middle East Africa", "exact"),
    "Latin America": ("North America", "partial"),
    "pacific": ("Asia Pacific", "partial"),
    "Southern Europe": ("South America", "partial"),
    "Southeast Asia": ("Europe East", "partial"),
    "MIDDLE EAST": ("Europe East", "partial"),
    "AFRICA": ("Europe Middle East Africa", "partial"),
    "x" * 2_000 + " west": ("Europe West", "partial"),
    "sub-arctic zone 9b": ("Sub-Arctic Zone 9B", "none"),
    "100%_.*": ("100%_.*", "none"),
}


def collect_region_matches(spark, **options):
    feeds = make_feeds(spark, sales=[{"region": spelling} for spelling in SPELLINGS])
    conformed_df = RegionMatcher(feeds.regions, **options).conform(feeds.sales)
    return {
        row["region"]: (row["region_name"], row["match_kind"])
        for row in conformed_df.collect()
    }


@pytest.mark.parametrize("inline_limit", [500, 3])
def test_region_matches_are_independent_of_inline_limit(spark, inline_limit):
    assert collect_region_matches(spark, inline_limit=inline_limit) == SPELLINGS


def test_partial_matching_can_be_disabled(spark):
    matches = collect_region_matches(spark, partial=False)
    assert matches["Southern Europe"] == ("Southern Europe", "none")
    assert matches["apj"] == ("Asia Pacific", "exact")


def test_feed_names_override_and_extend_builtin_aliases(spark):
    names = ["Zeta", "ASIA", " Alpha\t", "ZETA", "Zeta", " ", "NA"]
    feeds = make_feeds(spark, regions=[{"region_name": name} for name in names])
    aliases = collect_sorted_rows(
        alias_map(feeds.regions), "priority", "alias", "canonical"
    )
    assert aliases[0] == (1, "europe central", "Europe Central")
    assert aliases[5] == (6, "asia", "ASIA")
    assert aliases[16:] == [(17, "zeta", "ZETA"), (18, "alpha", "Alpha")]


def test_assigns_first_listed_region_for_country(spark):
    region_countries = [
        ("NULL", "Peru"),
        (" Andes ", "Peru"),
        ("Coast", "Peru"),
        ("Nowhere", None),
    ]
    feeds = make_feeds(
        spark,
        regions=[
            {"region_name": name, "country": country}
            for name, country in region_countries
        ],
        customers=[{"country": country} for country in ("Peru", "peru", None)],
    )
    assigned_df = assign_region(feeds.customers, feeds.regions)
    assert collect_sorted_rows(assigned_df, "line_no", "region") == [
        (1, "Andes"),
        (2, "Other"),
        (3, "Other"),
    ]
