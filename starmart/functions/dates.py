"""Date and period expressions that are independent of the session's locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    format_string,
    pmod,
    timestamp_micros,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

from starmart.functions import ColumnOrName, as_column, complex_literal

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def to_iso_date(text: ColumnOrName, date_format: str) -> Column:
    """Convert dates in a Spark pattern (e.g. dd/MM/yyyy) to YYYY-MM-DD; other text is unchanged."""
    return coalesce(try_to_date(text, date_format).cast("string"), as_column(text))


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes for a date."""
    weekday = F.weekday(date)
    return {
        "day": dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "day_of_week": complex_literal(DAY_NAMES, "array<string>")[weekday],
        "is_weekend": weekday >= DAY_NAMES.index("Saturday"),
    }


def month_label(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Format a year and month as a label such as 2025-03."""
    return format_string("%d-%02d", year, month)


def quarter_label(
    year: ColumnOrName = "year", quarter: ColumnOrName = "quarter"
) -> Column:
    """Format a year and quarter as a label such as 2025-Q1."""
    return format_string("%d-Q%d", year, quarter)


def to_month_index(
    year: ColumnOrName = "year", month: ColumnOrName = "month"
) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def from_month_index(index: ColumnOrName) -> dict[str, Column]:
    """Convert a month index to year and month. Inverse of :func:`to_month_index`."""
    index = as_column(index)
    return {
        "year": floor(index / 12).cast("int"),
        "month": (pmod(index, 12) + 1).cast("int"),
    }


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC; ``date_trunc`` would use the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _MICROS_PER_HOUR))


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(date) * _MICROS_PER_DAY)
