"""Compare the built-in queries with their reference SQL on sample and edge-case data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from starmart.model import STAR_TABLES
from starmart.queries import (
    loads,
    loads_sql,
)
from tests.builders import staged
from tests.comparison import assert_matches_sql, get_data_dir, fetch_duckdb_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else get_data_dir("sf0.001")


def test_new_facts_match_reference_sql_and_have_unique_keys(spark, data_dir):
    facts_df = loads.load_fact_sales(spark, data_dir)
    assert_matches_sql(facts_df.drop("sale_key"), data_dir, loads_sql.NEW_FACTS)
    stored_keys = fetch_duckdb_rows(data_dir, "SELECT sale_key FROM fact_sales")
    all_keys = facts_df.select("sale_key").collect() + stored_keys
    assert len(all_keys) == len({key for (key,) in all_keys})
