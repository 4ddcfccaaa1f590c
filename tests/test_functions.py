from __future__ import annotations

import sys
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from starmart.functions import dates, money, text
from starmart.model import REVENUE
from starmart.session import create_local_dataframe
from tests.builders import session_settings


def evaluate(spark, column, values, ddl="x string"):
    schema = StructType.fromDDL(ddl)
    rows = (
        dict(zip(schema.names, v if isinstance(v, tuple) else (v,))) for v in values
    )
    return (
        create_local_dataframe(spark, rows, schema)
        .select(column)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def round_half_up(value: Fraction) -> Decimal:
    return Decimal(int(value * 100 + Fraction(1, 2))).scaleb(-2)


def test_null_if_missing_matches_exact_tokens_only(spark):
    values = [None, "", "NA", "N/A", "NaN", "NULL", "null", "na", " NA", "None"]
    assert evaluate(spark, text.null_if_missing("x"), values) == [None] * 7 + values[7:]


def test_whitespace_chars_match_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE_CHARS) == whitespace - set(separators)


def test_strip_whitespace_preserves_inner_spaces(spark):
    values = ["\t a b\xa0\n", text.WHITESPACE_CHARS, None]
    assert evaluate(spark, text.strip_whitespace("x"), values) == ["a b", "", None]


@given(st.lists(st.text("abÉéßǆ -'9海\n", max_size=12), min_size=10, max_size=30))
def test_title_case_matches_python_title(spark, values):
    assert evaluate(spark, text.title_case("x"), values) == [
        v.lower().title() for v in values
    ]


def test_format_padded_id_does_not_truncate(spark):
    actual = evaluate(
        spark, text.format_padded_id("S%", "x", 3), [7, 12345], "x bigint"
    )
    assert actual == ["S%007", "S%12345"]


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = ["007", "-0.000001", "999999999999.999999"]
    invalid = [
        "1e3",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1,5",
        "５",
        "1.1234567",
        "1" * 13,
        "",
        None,
    ]
    expected = [Decimal(value) for value in valid] + [None] * len(invalid)
    assert evaluate(spark, money.parse_number("x"), valid + invalid) == expected


def test_parse_integer_accepts_zero_fractional_part(spark):
    actual = evaluate(
        spark, money.parse_integer("x"), ["3", "3.000", "-2", "2.5", "3.", "two"]
    )
    assert actual == [3, 3, -2, None, None, None]


@given(
    st.lists(
        st.tuples(
            st.integers(1, 100),
            st.decimals(0, "99999999.994999", places=6),
            st.decimals(0, 1, places=6),
        ),
        min_size=10,
    )
)
def test_amounts_have_no_intermediate_rounding(spark, rows):
    ddl = "q int, p decimal(18,6), d decimal(18,6)"
    gross = evaluate(spark, money.gross_amount("q", "p"), rows, ddl)
    net = evaluate(spark, money.net_amount("q", "p", "d"), rows, ddl)
    assert gross == [round_half_up(q * Fraction(p)) for q, p, _ in rows]
    assert net == [
        round_half_up(q * Fraction(p) * (1 - Fraction(d))) for q, p, d in rows
    ]


def test_percent_of_rounds_down_just_below_midpoint(spark):
    total = Decimal("1000000000000000000.00")
    amounts = [
        Decimal("122499999999999999.99"),
        Decimal("122500000000000000.00"),
        total,
    ]
    rows = [(amount, total) for amount in amounts] + [(Decimal(0), Decimal(0))]
    actual = evaluate(
        spark, money.percent_of("a", "b"), rows, "a decimal(22,2), b decimal(22,2)"
    )
    assert actual == [Decimal("12.2"), Decimal("12.3"), Decimal("100.0"), None]


def test_division_rounds_half_up(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("1.00"), 3), (Decimal("1.00"), 0)]
    mean = money.divide_half_up("a", "n", REVENUE)
    actual = evaluate(spark, mean, rows, "a decimal(22,2), n bigint")
    assert actual == [Decimal("0.03"), Decimal("0.33"), None]


@pytest.mark.parametrize(
    ("decimals", "label"), [(2, "$1,234,566.50"), (0, "$1,234,567")]
)
def test_format_currency(spark, decimals, label):
    amounts = [Decimal("1234566.50"), None]
    actual = evaluate(
        spark, money.format_currency("x", decimals), amounts, "x decimal(22,2)"
    )
    assert actual == [label, None]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-1-5",
        "2025-01",
        "2025-01-05 ",
        "2025-01-05T1",
        "0000-01-01",
    ]
    actual = evaluate(spark, dates.parse_date("x"), ["2024-02-29", *invalid])
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid)


def test_to_iso_date_converts_only_parseable_values(spark):
    values = ["31/01/2025", "31/02/2025", "2025-01-05"]
    actual = evaluate(spark, dates.to_iso_date("x", "dd/MM/yyyy"), values)
    assert actual == ["2025-01-31", *values[1:]]


def test_calendar_attributes_ignore_session_time_zone(spark):
    attributes = struct(
        *(c.alias(name) for name, c in dates.calendar_attributes("x").items())
    )
    # Samoa skipped 30 December 2011.
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        actual = evaluate(
            spark, attributes, [date(2011, 12, 30), date(2025, 1, 5)], "x date"
        )
    assert [tuple(row.values()) for row in actual] == [
        (30, 12, 2011, 4, "Friday", False),
        (5, 1, 2025, 1, "Sunday", True),
    ]


def test_truncate_to_utc_hour_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2025)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = evaluate(
            spark, dates.truncate_to_utc_hour("x"), timestamps, "x timestamp"
        )
    assert actual == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
