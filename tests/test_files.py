"""Tests for feed files and exports. All test data, valid or malformed, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from hypothesis import strategies as st
from starmart.model import DIM_CUSTOMER, FACT_SALES
from starmart.operators.columns import MissingColumnsError, union_all
from starmart.plans.etl import load_files, load_uploads
from starmart.sources.exports import export_customers, export_sales
from starmart.storage.outputs import resolve_output_path
from tests import builders
from tests.builders import collect_sorted_rows, make_star

EDGE_CASE_TEXT = st.none() | st.text('a #,"\\\r\n\t\0é😀', max_size=5)
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "600",
    "spark.sql.files.openCostInBytes": "0",
}


def write_files(path: Path, *contents: str) -> str:
    path.mkdir()
    for index, content in enumerate(contents):
        (path / f"it's part {index}").write_text(content, newline="")
    return str(path)


def make_edge_case_products(count: int) -> list[list[str]]:
    """Build rows of five strings. One value spans several input splits with record-like lines."""
    rng = random.Random(count)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\r",
        "\n",
        "\r\n",
        "\0",
        "é😀",
        "{",
        "]",
        '",\n"',
    ]
    rows = [
        [
            str(product_id),
            *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4)),
        ]
        for product_id in range(1, count + 1)
    ]
    rows[count // 2][2] = "7,looks,like,a,record\n\n" * 90
    return rows


def test_export_overwrites_previous_export(spark, tmp_path):
    for customer_id in ("old", "new"):
        star = make_star(
            spark, dim_customer=[{"customer_key": 1, "customer_id": customer_id}]
        )
        exported_df = export_customers(star, str(tmp_path))
    assert collect_sorted_rows(exported_df) == [("new", None, None, None, None)]
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/current")) == [("new",)]
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path), recursiveFileLookup=True)
    ) == [("new",)]


def test_export_sales_writes_standard_csv(spark, tmp_path):
    star = make_star(
        spark,
        fact_sales=[
            builders.make_fact(42, "1234.50"),
            builders.make_fact(43, region_key=9),
        ],
        dim_product=[{"product_key": 1, "product_id": 'say "hi"'}],
        dim_customer=[{"customer_key": 1, "customer_id": " c\\ "}],
        dim_region=[{"region_key": 1, "region_name": "Île, Verte"}],
        dim_date=[builders.make_date_row(1, date(2024, 3, 9))],
    )
    export_sales(star, str(tmp_path))
    part_files = Path(resolve_output_path(spark, str(tmp_path))).glob("*.csv")
    assert {
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    } == {
        "sale_id,order_date,customer_id,product_id,region,quantity,unit_price,discount",
        'SALE0000042,2024-03-09, c\\ ,"say ""hi""","Île, Verte",1,1234.50,0.00',
    }
