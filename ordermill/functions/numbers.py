"""Exact numeric parsing and decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType

from ordermill.functions.text import padded, strip
from ordermill.model import MONEY, TOTAL

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Fast path: nearly all values match one of these patterns and only need a cast.
_PLAIN_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def is_number(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(padded(_NUMBER_PATTERN))


def _normalize_exponent(number: Column) -> Column:
    """Drop the exponent of zero values and clamp extreme ones that would stall the decimal cast."""
    clamped = F.regexp_replace(strip(number), r"([eE][+-]?)0*+\d{5,}\z", "$19999")
    return F.regexp_replace(clamped, r"\A([+-]?[0.]++)[eE].*", "$1")


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))


def parse_fractional(text: Column, data_type: FractionalType) -> Column:
    """Parse text as a decimal or floating-point type; return null on invalid input or overflow.

    Decimals are rounded from the exact digits using HALF_UP (ties away from zero).
    """
    number = F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text).when(
        is_number(text), _normalize_exponent(text)
    )
    value = number.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return value
    return F.when(F.abs(value) < float("inf"), value)


def to_money(text: Column) -> Column:
    return parse_fractional(text, MONEY)


def to_whole(text: Column) -> Column:
    """Parse text as a 64-bit integer, accepting ``2.0`` and ``1e1`` but not ``2.5``.

    A value is an integer if and only if rounding preserves its significant digits. This check
    works for any number of decimal places.
    """
    rounded = _normalize_exponent(text).try_cast("decimal(19,0)")
    is_integral = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_number(text) & is_integral, rounded.try_cast("bigint")
    )


def average_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents using HALF_UP (ties away from zero).

    Spark rounds a decimal quotient to six places, which can cause double rounding at a half cent.
    Truncating the total to a multiple of ``count * 0.001`` first makes the division exact.
    """
    truncated_total = total - total % (count * F.lit(Decimal("0.001")))
    return (truncated_total / count).cast(TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
