"""Shared rules for converting a column of any type to a declared type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampType,
)

from ordermill.functions.numbers import parse_fractional, to_whole
from ordermill.functions.text import to_boolean
from ordermill.functions.times import to_instant, utc_date


def parse(text: Column, target_type: DataType, formats: Sequence[str] = ()) -> Column:
    """Parse text as ``target_type``; null if invalid. ``formats`` lists extra datetime patterns."""
    if isinstance(target_type, IntegralType):
        return to_whole(text).try_cast(target_type)
    if isinstance(target_type, FractionalType):
        return parse_fractional(text, target_type)
    if isinstance(target_type, TimestampType):
        return to_instant(text, formats)
    if isinstance(target_type, DateType):
        return utc_date(to_instant(text, formats))
    if isinstance(target_type, BooleanType):
        return to_boolean(text)
    return text.try_cast(target_type)


def convert(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    formats: Sequence[str] = (),
) -> Column:
    """Convert from ``source_type`` to ``target_type`` using the same rules as string parsing."""
    if source_type == target_type:
        return value
    if isinstance(source_type, IntegralType) and isinstance(target_type, IntegralType):
        return value.try_cast(target_type)
    if isinstance(source_type, TimestampType) and isinstance(target_type, DateType):
        return utc_date(value)
    return parse(value.cast("string"), target_type, formats)
