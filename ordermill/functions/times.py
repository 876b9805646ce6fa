"""Timestamp and UTC date helpers. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import padded, strip

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}[-/]\d\d[-/]\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"
_ZONE_SUFFIX_PATTERN = rf"(?<![-/]\d\d)(?:Z|{_OFFSET_PATTERN})"
_TIMESTAMP_PATTERN = padded(
    rf"({_DATE_PATTERN}(?:{_TIME_PATTERN})?)(?:{_ZONE_SUFFIX_PATTERN})?"
)

# Zero-fills time components missing from the input. On its own it is not a valid date.
_ZERO_TIMESTAMP_TEMPLATE = "0000-00-00 00:00:00"


def to_instant(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a year-first date, with optional time and offset, as a timestamp; null if invalid.

    Slashes are treated as dashes, the time zone defaults to UTC and the time defaults to midnight.
    The format is validated before casting, because Spark would fill in today's date for a
    time-only string. ``formats`` lists fallback Spark datetime patterns without a time zone.
    """
    local_ts = F.replace(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    padded_ts = F.overlay(F.lit(_ZERO_TIMESTAMP_TEMPLATE), local_ts, 1)
    zoned_ts = F.concat(
        padded_ts, F.lit("UTC"), F.regexp_extract(text, _OFFSET_PATTERN, 0)
    )
    fallbacks = (
        F.try_to_timestamp(F.concat(strip(text), F.lit(" Z")), F.lit(f"{pattern} XXX"))
        for pattern in formats
    )
    return F.coalesce(zoned_ts.try_cast("timestamp"), *fallbacks)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds between two timestamps, rounded down."""
    return F.floor(micros_between(start, end) / MICROS_PER_SECOND)
