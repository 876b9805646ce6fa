"""DuckDB SQL equivalents of the string parsers, used to build the other ``sql`` modules.

Those modules compute each job's expected result independently of Spark for comparison in tests.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)"
    r"(?:Z|([+-])((?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?)?"
)

LINE_VALUE = "quantity * unit_price::DECIMAL(19, 2)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    return f"lower({strip_whitespace(text)})"


def is_valid_email(text: str) -> str:
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
    return f"coalesce(regexp_full_match({text}, '{pattern}'), false)"


def instant(text: str) -> str:
    """Return SQL that parses text as a timezone-naive UTC timestamp."""
    date, time, sign, offset = (
        f"regexp_extract(replace({strip_whitespace(text)}, '/', '-'), '^{_TIMESTAMP_PATTERN}$', {group})"
        for group in (1, 2, 3, 4)
    )
    local_ts = f"try_cast({date} AS DATE) + coalesce(nullif({time}, ''), '00:00')::TIME"
    offset_seconds = f"coalesce(epoch(nullif({offset}, '')::TIME), 0)"
    return f"({local_ts} - to_seconds(CASE {sign} WHEN '-' THEN -1 ELSE 1 END * {offset_seconds}))"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to naive UTC, in any connection time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def number(text: str) -> str:
    """Return SQL that evaluates to the trimmed text if it is numeric, otherwise null."""
    return (
        f"nullif(regexp_extract({strip_whitespace(text)}, '^{_NUMBER_PATTERN}$'), '')"
    )


def money(text: str) -> str:
    decimal_expr = f"try_cast({number(text)} AS DECIMAL(38, 18))"
    return f"try_cast(round({decimal_expr}, 2) AS DECIMAL(12, 2))"


def whole(text: str) -> str:
    decimal_expr = f"try_cast({number(text)} AS DECIMAL(38, 18))"
    return f"CASE WHEN {decimal_expr} = floor({decimal_expr}) THEN try_cast({decimal_expr} AS BIGINT) END"


def boolean(text: str) -> str:
    return f"""CASE
        WHEN {normalize_text(text)} IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
        WHEN {normalize_text(text)} IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0')
            THEN false
    END"""


def normalize_code(text: str) -> str:
    return f"rtrim(nullif({text}, ''), ' ')"


def status(text: str) -> str:
    """Return SQL that evaluates to the normalized status, or null if it is invalid."""
    return f"""CASE
        WHEN {normalize_text(text)} = 'complete' THEN 'placed'
        WHEN {normalize_text(text)} = 'processing' THEN 'shipped'
        WHEN {normalize_text(text)} IN ('placed', 'shipped', 'cancelled', 'refunded') THEN {normalize_text(text)}
    END"""
