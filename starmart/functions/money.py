"""Exact decimal arithmetic for prices and amounts, always rounding half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    substring_index,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from starmart.functions import ColumnOrName, as_column
from starmart.model import AMOUNT, REVENUE

# Number format accepted in feeds: no plus sign, exponent, separators or padding.
NUMBER_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,6})?\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,12}(\.0{1,6})?\z"
NUMBER_TYPE = DecimalType(18, 6)

# Just wide enough for any storable price and discount at full precision, so that their product
# with a quantity stays within Spark's 38-digit decimal precision limit and remains exact.
_EXACT_PRICE_TYPE = DecimalType(14, 6)
_EXACT_DISCOUNT_TYPE = DecimalType(8, 6)


def is_number(text: ColumnOrName) -> Column:
    return as_column(text).rlike(NUMBER_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as an exact decimal, returning null if it is not a valid number."""
    return when(is_number(text), as_column(text).try_cast(NUMBER_TYPE))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse text such as 3 or 3.0 as an integer, returning null if non-numeric or fractional."""
    integer_part = substring_index(text, ".", 1)
    return when(as_column(text).rlike(INTEGER_PATTERN), integer_part.try_cast("bigint"))


def gross_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Return quantity times price rounded to the cent, or null if it overflows ``AMOUNT``."""
    return _line_amount(quantity, price).try_cast(AMOUNT)


def net_amount(
    quantity: ColumnOrName, price: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Return the amount after discount rounded to the cent, or null if it overflows ``AMOUNT``."""
    net_factor = 1 - as_column(discount).try_cast(_EXACT_DISCOUNT_TYPE)
    return (_line_amount(quantity, price) * net_factor).try_cast(AMOUNT)


def total(amount: ColumnOrName) -> Column:
    """Sum amounts as revenue, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(REVENUE)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def divide_half_up(
    dividend: ColumnOrName, divisor: ColumnOrName, result_type: DecimalType
) -> Column:
    """Divide non-negative amounts, rounding half up to ``result_type``; null for a zero divisor.

    Plain decimal division keeps only six decimal places for high-precision operands, so a quotient
    just below a half can be rounded up. Subtracting the remainder avoids this double rounding.
    """
    wide_type = DecimalType(26, 2)
    scale_factor = 10**result_type.scale
    divisor = as_column(divisor).cast(wide_type)
    numerator = as_column(dividend).cast(wide_type) * (2 * scale_factor) + divisor
    floored_numerator = numerator - try_mod(numerator, divisor * 2)
    return try_divide(floored_numerator, divisor * (2 * scale_factor)).cast(result_type)


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the percentage to one decimal place, or null if ``whole`` is 0."""
    return divide_half_up(as_column(part) * 100, whole, DecimalType(4, 1))


def format_currency(amount: ColumnOrName, decimals: int = 2) -> Column:
    """Format an amount as a locale-independent string such as $1,234,567.80."""
    return concat(lit("$"), format_number(F.round(amount, decimals), decimals))


def _line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    return as_column(quantity) * as_column(price).try_cast(_EXACT_PRICE_TYPE)
