"""Casting raw text to field types and reporting validation errors.

Invalid values never raise, regardless of ANSI mode: a bad row must not fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, when

from starmart.functions.money import is_number, parse_integer
from starmart.model import INT, TEXT, Field


def within_bounds(field: Field, value: Column) -> Column:
    """Check whether a value is within the field's inclusive bounds."""
    meets_minimum = lit(True) if field.low is None else value >= field.low
    return (
        meets_minimum if field.high is None else meets_minimum & (value <= field.high)
    )


def cast_number_to_field(field: Field, number: Column) -> Column:
    """Cast a number to the field's type, rounding half-up; null on overflow or if out of range."""
    value = number.try_cast(field.type)
    return when(within_bounds(field, value), value)


def cast_text_to_field(field: Field, text: Column) -> Column:
    """Cast text to a text, integer or decimal field; null for invalid or out-of-range numbers."""
    if field.type == TEXT:
        return text
    if field.type == INT:
        return cast_number_to_field(field, parse_integer(text))
    return when(is_number(text), cast_number_to_field(field, text))


def get_validation_error(field: Field, text: Column) -> Column:
    """Return the reason the text is invalid for a text or numeric field, or null if it is valid."""
    reason = when(text.isNull(), lit("missing" if field.required else None).cast(TEXT))
    if field.type != TEXT:
        cast_failed = cast_text_to_field(field, text).isNull()
        return reason.when(~is_number(text), "not_number").when(
            cast_failed, "out_of_range"
        )
    if field.max_length is not None:
        return reason.when(length(text) > field.max_length, "too_long")
    return reason
