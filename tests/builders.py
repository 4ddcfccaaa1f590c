"""Test data builders and helpers. All people, companies and sales here are fictional."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from starmart import Feeds, Star
from starmart.model import STAR_TABLES, Table
from starmart.session import create_local_dataframe
from starmart.sources.tables import STAGED_FEEDS

LOAD_TIME = datetime(2025, 5, 1, 2, tzinfo=UTC)
LATER_LOAD_TIME = datetime(2025, 6, 1, 2, tzinfo=UTC)

PRODUCTS_CSV = """product_id,product_name,category,subcategory,unit_price
p1,Desk Lamp,Furniture,Furnishings,20.00
p2,Notebook,Office Supplies,Paper,5.50
p3,Desk Lamp,Technology,Accessories,100.00
p1,Later Copy,Furniture,Chairs,99.00
p4,Unsold,Technology,,1.00
p5,No Price,Technology,,free
"""

CUSTOMERS_CSV = """customer_id,customer_name,segment,country,city
c1,Acme,Consumer,USA,Chicago
c2,Birch,Corporate,France,Lyon
c1,Later Copy,Corporate,Canada,Toronto
c3,Acme,,Germany,Berlin
c4,Idle,Consumer,Spain,Madrid
"""

REGIONS_CSV = """region_name,country,continent
North America,USA,North America
North America,Canada,North America
Europe West,France,Europe
Europe Central,Germany,Europe
Europe South,Spain,Europe
Asia Pacific,Australia,Oceania
"""

# The first five sales are valid. Each of the others has one deliberate data quality error.
SALES_CSV = """sale_id,order_date,customer_id,product_id,region,quantity,unit_price,discount
s1,2024-12-28,c1,p1,North America,2,20.00,0.10
s2,2024-12-30,c2,p2," west ",3,5.50,0.05
s3,2025-01-05,c3,p3,europe,1,100.00,
s4,2025-01-05,c1,p2,Latin America,4,5.00,0
s5,2025-04-01,c2,p3,Europe West,2,100.00,0.20
s6,2025-04-02,c1,p9,North America,1,10.00,0
s7,2025-04-02,c9,p1,North America,1,20.00,0
s8,2025-04-02,c1,p1,emea,1,20.00,0
s9,2025-04-03,c1,p1,North America,0,20.00,0
s10,2025-04-03,c1,p1,North America,1,20.00,1.5
s11,not-a-date,c1,p1,North America,1,20.00,0
"""


def parse_csv(text: str) -> list[dict]:
    return [
        {k: v or None for k, v in row.items()}
        for row in csv.DictReader(io.StringIO(text))
    ]


def staged(rows: Sequence[dict]) -> list[dict]:
    """Add a sequential ``line_no`` and a ``batch_id`` of 1 to each row, unless already set."""
    return [{"line_no": n, "batch_id": 1, **row} for n, row in enumerate(rows, start=1)]


def make_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, table.schema)


def make_feeds(spark: SparkSession, **overrides: Sequence[dict]) -> Feeds:
    """Build the sample feeds, replacing any that are named in ``overrides``."""
    rows = {
        "sales": parse_csv(SALES_CSV),
        "products": parse_csv(PRODUCTS_CSV),
        "customers": parse_csv(CUSTOMERS_CSV),
        "regions": parse_csv(REGIONS_CSV),
        **overrides,
    }
    raw = {
        feed: make_df(spark, table, staged(rows[feed]))
        for feed, table in STAGED_FEEDS.items()
    }
    return Feeds.from_raw(**{feed: df.coalesce(2) for feed, df in raw.items()})


def make_sale(**overrides) -> dict:
    """Build a sale from a valid sample row, with optional field overrides."""
    return {**parse_csv(SALES_CSV)[0], **overrides}


def make_fact(sale_key: int, amount: str = "1.00", **overrides) -> dict:
    keys = {"product_key": 1, "date_key": 1, "customer_key": 1, "region_key": 1}
    money = {
        "unit_price": Decimal(amount),
        "discount": Decimal(0),
        "total_amount": Decimal(amount),
    }
    return {"sale_key": sale_key, **keys, "quantity": 1, **money, **overrides}


def make_date_row(date_key: int, day: date) -> dict:
    return {
        "date_key": date_key,
        "full_date": day,
        "day": day.day,
        "month": day.month,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "day_of_week": f"{day:%A}",
        "is_weekend": day.weekday() >= 5,
    }


def make_star(spark: SparkSession, **tables: Sequence[dict]) -> Star:
    """Build a star schema from rows keyed by table name. Omitted tables are empty."""
    assert set(tables) <= {table.name for table in STAR_TABLES}
    return Star(lambda table: make_df(spark, table, tables.get(table.name, [])))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_utc_timestamps(df: DataFrame, key: str, column: str) -> dict:
    """Collect a mapping of key to UTC timestamp, regardless of the system time zone."""
    table = df.select(key, column).toArrow()
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))


def make_xlsx(rows: Mapping[int, Sequence], *, shared: bool = True) -> bytes:
    """Build an xlsx file with ``rows`` in its first sheet (sheet2.xml), omitting None cells."""
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:]))
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{number}", v) for i, v in enumerate(values)
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    base_uri = "http://schemas.openxmlformats.org"
    xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_uri = f"{base_uri}/officeDocument/2006/relationships"
    data = "".join(render_row(number, values) for number, values in rows.items())
    parts = {
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="{rels_uri}"><sheets>
            <sheet name="Regions" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships
            xmlns="{base_uri}/package/2006/relationships">
            <Relationship Id="a" Type="{rels_uri}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{rels_uri}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{rels_uri}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData>{data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans executed in the block. The yielded list is populated on exit."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    plans, previous = [], list_executions()
    last_id = -1 if previous.isEmpty() else previous.last().executionId()
    yield plans
    reverse_iter = list_executions().reverseIterator()
    while (
        reverse_iter.hasNext()
        and (execution := reverse_iter.next()).executionId() > last_id
    ):
        if plan := execution.physicalPlanDescription():
            plans.append(plan)
