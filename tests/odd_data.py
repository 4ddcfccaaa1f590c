"""Generate a small edge-case dataset for tests. All values, valid or invalid, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart import model
from starmart.sources.tables import STAGED_FEEDS
from tests.builders import make_date_row

TABLES = (
    *model.STAR_TABLES,
    *(replace(table, name=f"import_{table.name}") for table in model.STAR_TABLES),
    *STAGED_FEEDS.values(),
    model.DIMENSION_EDITS,
    model.INBOX_FILES,
)

MISSING_VALUES = [None, "", "NA", "N/A", "NaN", "NULL", "null"]
# The last two values sort in opposite order by code point and by UTF-16 code unit.
TEXTS = [
    "a",
    "A",
    " a",
    "a ",
    "é",
    'x"y',
    "x,y",
    "x\\",
    "x\r\ny",
    "#x",
    "NULL",
    "ｚ",
    "😀",
]
PRICES = [
    "0",
    "-0.004",
    "-0.005",
    "1.005",
    "99999999.994999",
    "99999999.995",
    "1.1234567",
    "007",
]
INVALID_NUMBERS = ["1e3", "+1", " 1", "1\n", "1.", ".5", "1,5", "５", "1234567890123"]
QUANTITIES = [
    "3.0",
    "3.000001",
    "0",
    "-1",
    "2147483647",
    "2147483648",
    "100",
    "101",
    "-0",
]
DISCOUNTS = ["1", "1.004999", "1.005", "-0.004", "-0.005", "0.125", "10%"]
DATES = [
    "2024-02-29",
    "2025-02-29",
    "2025-1-5",
    "2025-01-05 ",
    "0000-01-01",
    "1582-10-10",
]
REGIONS = [
    "Europe West",
    " EUROPE WEST\xa0",
    "  ",
    "west",
    "pacific",
    "isle-of 9b",
    "ÎLE",
    "e",
]


def write_dataset(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for table in TABLES:
        arrow_table = pa.Table.from_pylist(
            tables.get(table.name, []), to_arrow_schema(table.schema)
        )
        if table.key == model.FACT_SALES.key:
            arrow_table = arrow_table.drop_columns(
                ["order_id", "net_amount", *model.ORIGIN_COLUMNS]
            )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_star(rng),
        **_generate_feeds(rng),
        "dimension_edits": _generate_edits(rng),
    }
    return write_dataset(folder, tables | _generate_unvalidated_star(rng))


class _RandomDataGenerator(random.Random):
    def mostly(
        self,
        common_values: Sequence,
        edge_cases: Sequence,
        edge_case_rate: float = 0.12,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def text(self, max_length: int) -> str | None:
        return self.mostly(
            TEXTS, [*MISSING_VALUES, "😀" * max_length, "x" * (max_length + 1)], 0.2
        )

    def instant(self, start: datetime) -> datetime:
        jitter = timedelta(microseconds=self.choice([-1, 0, 0, 1]))
        return start + timedelta(days=self.randrange(10)) + jitter

    def numbered(self, rows: list[dict]) -> list[dict]:
        line_numbers = self.sample(range(-50, 5_000), len(rows) - 1) + [2**62]
        return [
            {"line_no": line_no, "batch_id": self.choice([-2, 0, 10]), **row}
            for line_no, row in zip(line_numbers, rows)
        ]


def _ids(prefix: str, count: int) -> list[str]:
    return [prefix + text for text in TEXTS][:count] + [
        f"{prefix}{n}" for n in range(count - 13)
    ]


def _generate_star(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_audit_timestamps() -> dict:
        start = datetime(2024, 11, 28, tzinfo=UTC)
        columns = ("created_at", "updated_at")
        return {name: rng.mostly([rng.instant(start)], [None]) for name in columns}

    def sample_decimal(common_values: list[str], edge_cases: list[str]) -> Decimal:
        return Decimal(rng.mostly(common_values, edge_cases))

    days = [date(2023, 11, 30), date(2023, 12, 1), date(2024, 1, 31), date(2024, 2, 29)]
    days += [
        date(2024, 3, 1),
        date(2024, 11, 27),
        date(2024, 11, 28),
        date(2024, 12, 27),
    ]
    nullable_texts = [*TEXTS[:4], "", None]
    products = [
        {
            "product_key": key * 3 - 7,
            "product_id": product_id,
            "product_name": rng.choice(TEXTS),
            "category": rng.choice(TEXTS[:4]),
            "subcategory": rng.choice(nullable_texts),
            "unit_price": sample_decimal(["1.00", "2.50"], ["0", "99999999.99"]),
            **generate_audit_timestamps(),
        }
        for key, product_id in enumerate([*_ids("p", 20)[6:], "NA"])
    ]
    customers = [
        {
            "customer_key": -3 - key * 2,
            "customer_id": customer_id,
            "customer_name": rng.choice([*TEXTS, "", "😀" * 200]),
            **{
                name: rng.choice(nullable_texts)
                for name in ("segment", "country", "city")
            },
            **generate_audit_timestamps(),
        }
        for key, customer_id in enumerate([*_ids("c", 20)[::2], "", "N/A"])
    ]
    regions = [
        {
            "region_key": 2**40 + key,
            "region_name": name,
            "country": "x",
            "continent": name[:1],
            **generate_audit_timestamps(),
        }
        for key, name in enumerate(
            ["Europe West", "europe west", "Europe Central", "Isle-Of 9B"]
        )
    ]
    dates = [make_date_row(90 - 7 * key, day) for key, day in enumerate(days)]
    dimensions = {
        "product": products,
        "date": dates,
        "customer": customers,
        "region": regions,
    }

    def sample_foreign_key(dimension: str) -> int:
        """Return a random foreign key, occasionally orphaned. The first dimension row is never referenced."""
        return rng.mostly(
            [row[f"{dimension}_key"] for row in dimensions[dimension][1:]],
            [10**15],
            0.04,
        )

    facts = [
        {
            **{f"{name}_key": sample_foreign_key(name) for name in dimensions},
            "quantity": rng.mostly([1, 2], [99]),
            "unit_price": sample_decimal(["1.00", "2.50"], ["0", "99999999.99"]),
            "discount": sample_decimal(["0", "0.15"], ["1"]),
            "total_amount": sample_decimal(
                ["0", "2.50", "5.00"], ["0.01", "9999999999.99"]
            ),
        }
        for _ in range(150)
    ]
    facts += rng.choices(facts, k=40)
    facts = [
        {"sale_key": 9_999_900 + 3 * n, **row, **generate_audit_timestamps()}
        for n, row in enumerate(facts)
    ]
    return {
        "fact_sales": facts,
        **{f"dim_{name}": rows for name, rows in dimensions.items()},
    }


def _generate_unvalidated_star(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    """Generate an external star schema to import, with new members, duplicates and constraint violations."""

    def maybe_mutate(field: model.Field, value):
        edge_cases = [None]
        if field.max_length:
            edge_cases += ["new", "x" * field.max_length, "x" * (field.max_length + 1)]
        bounds = (field.low, -1), (field.high, 1)
        edge_cases += [bound + offset for bound, offset in bounds if bound is not None]
        return rng.mostly([value], edge_cases, 0.06)

    tables = {}
    for table, rows in zip(
        (model.FACT_SALES, *model.DIMENSIONS), _generate_star(rng).values()
    ):
        rows += [
            {**row, table.key: row[table.key] - 1_000} for row in rng.sample(rows, 2)
        ]
        tables[f"import_{table.name}"] = [
            row
            | {
                field.name: maybe_mutate(field, row.get(field.name))
                for field in table.fields[1:]
            }
            for row in rows
        ]
    return tables


def _generate_feeds(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_contact() -> dict | None:
        email = rng.mostly(
            [None], ["a@shop.test", " A@shop.test ", "b@shop.test", " ", "12"], 0.2
        )
        phone = rng.mostly([None], ["+1 2", "(12)", "34", "none", "５"], 0.2)
        address = rng.choice([None, {"street": None, "postcode": ""}])
        return rng.mostly(
            [{"email": email, "phone": phone, "address": address}], [None]
        )

    sales = [
        {
            "received_at": rng.instant(datetime(2025, 1, 8, tzinfo=UTC)),
            "sale_id": rng.mostly(_ids("s", 25), MISSING_VALUES),
            "order_date": rng.mostly(
                ["2025-01-05", "2024-03-01", "2024-11-01"], DATES + MISSING_VALUES
            ),
            "customer_id": rng.mostly(_ids("c", 24), MISSING_VALUES, 0.05),
            "product_id": rng.mostly(_ids("p", 24), MISSING_VALUES, 0.05),
            "region": rng.mostly(REGIONS, MISSING_VALUES + TEXTS),
            "quantity": rng.mostly(
                ["1", "7"], QUANTITIES * 2 + INVALID_NUMBERS + MISSING_VALUES, 0.25
            ),
            "unit_price": rng.mostly(
                ["2.505"], PRICES * 3 + INVALID_NUMBERS + MISSING_VALUES, 0.4
            ),
            "discount": rng.mostly(
                ["0.1"], DISCOUNTS * 2 + INVALID_NUMBERS + MISSING_VALUES, 0.4
            ),
        }
        for _ in range(600)
    ]
    products = [
        {
            "product_id": rng.mostly(_ids("p", 22), [*MISSING_VALUES, "p" * 51]),
            "product_name": rng.text(200),
            "category": rng.text(100),
            "subcategory": rng.text(100),
            "unit_price": rng.mostly(
                ["1.00"], PRICES + INVALID_NUMBERS + MISSING_VALUES, 0.3
            ),
        }
        for _ in range(90)
    ]
    customers = [
        {
            "customer_id": rng.mostly(_ids("c", 22), [*MISSING_VALUES, "c" * 51]),
            "customer_name": rng.text(200),
            "segment": rng.text(50),
            "country": rng.text(100),
            "city": rng.text(100),
            "contact": generate_contact(),
            "tags": rng.choice([None, [], ["b", None, "b"]]),
        }
        for _ in range(60)
    ]
    region_names = [
        "Europe West",
        "\tÎle ",
        "île",
        "APJ",
        "Asia Pacific",
        " NA ",
        " ",
        "r" * 101,
    ]
    regions = [
        {
            "region_name": rng.mostly(region_names, MISSING_VALUES),
            "country": rng.text(100),
            "continent": rng.text(50),
        }
        for _ in range(25)
    ]
    return {
        "sales_feed": rng.numbered(sales + rng.choices(sales, k=60)),
        "product_feed": rng.numbered(products),
        "customer_feed": rng.numbered(customers),
        "region_feed": rng.numbered(regions),
    }


def _generate_edits(rng: _RandomDataGenerator) -> list[dict]:
    targets = [
        ("dim_product", _ids("p", 16), ["unit_price"] * 4 + model.DIM_PRODUCT.columns),
        ("dim_customer", _ids("c", 16), model.DIM_CUSTOMER.columns),
        ("dim_region", REGIONS[:2], model.DIM_REGION.columns),
    ]
    edits = []
    for edit_id in rng.sample(range(-100, 1_000), 400):
        table, member_ids, columns = rng.choice(targets[:1] + targets)
        column = rng.choice(columns)
        price = rng.mostly(
            ["1", "1.004", "2.50"], PRICES + INVALID_NUMBERS + MISSING_VALUES, 0.3
        )
        text = rng.text(rng.choice([50, 100, 200]))
        edits.append(
            {
                "edit_id": edit_id,
                "edited_at": rng.instant(datetime(2024, 11, 28, tzinfo=UTC)),
                "target_table": table,
                "member_id": rng.choice(member_ids),
                "column_name": column,
                "new_value": price if column == "unit_price" else text,
            }
        )
    return edits + rng.choices(edits, k=40)
