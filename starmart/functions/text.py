"""Column expressions for cleaning, matching and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    format_string,
    initcap,
    lit,
    lower,
    nullif,
    split,
    substr,
    transform,
    when,
)

from starmart.functions import ColumnOrName, as_column

# Strings that represent missing values in CSV files and workbooks.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def is_present(text: ColumnOrName) -> Column:
    """Check that text is not a missing-value token. Returns null for null input."""
    return ~as_column(text).isin(*MISSING_TOKENS)


def null_if_missing(text: ColumnOrName) -> Column:
    return when(is_present(text), as_column(text))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalize_text(text: ColumnOrName) -> Column:
    """Strip and lowercase free text for comparison."""
    return lower(strip_whitespace(text))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each run of letters, as in Sub-Arctic Zone 9B; ``initcap`` only knows spaces."""
    parts = split(lower(text), f"(?<!{_CASED_LETTER})(?={_CASED_LETTER})")

    def capitalize(part: Column) -> Column:
        return concat(initcap(F.left(part, lit(1))), substr(part, lit(2)))

    return array_join(transform(parts, capitalize), "")


def contains_either(left: Column, right: Column) -> Column:
    return left.contains(right) | right.contains(left)


def format_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a zero-padded id such as SALE0000042. Unlike ``lpad``, this never truncates."""
    return concat(lit(prefix), format_string(f"%0{width}d", number))
