"""Helpers for comparing a DataFrame with a DuckDB query over the same data directory."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    return _to_rows(run_duckdb(data_dir, query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats have a tolerance."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, query)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        _to_rows(table), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-9)
    return found == expected
