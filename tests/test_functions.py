"""Tests for string parsers, using fixed cases and Python references. All dirty data is synthetic."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions import numbers, text, times
from tests.support import create_df, collect_column

# Limit the example count: each one is a whole column of values and triggers a Spark job.
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def column_strategy(value_strategy):
    return st.lists(value_strategy, min_size=40, max_size=60)


def apply(spark, column_fn, values):
    df = create_df(spark, "text string", [(value,) for value in values])
    return collect_column(df.select(column_fn(F.col("text")).alias("result")), "result")


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        "\t\xa0a  b\u2003\r\n": "a  b",
        "\u200ba": "\u200ba",
        "\x85\u3000": "",
        None: None,
    }
    assert_cases(spark, text.strip, cases)


def test_email_pattern_is_ascii_only_and_permissive(spark):
    valid = ["a..b+c@x.io", "A%_-@-.de"]
    invalid = [
        None,
        "",
        "a@b.c",
        "zoë@shop.test",
        "a@shop.test\n",
        "a b@shop.test",
        "a@@shop.test",
    ]
    assert_cases(
        spark, text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_booleans_accept_unambiguous_prefixes(spark):
    cases = {
        " TRUE\xa0": True,
        "ye": True,
        "on": True,
        "of": False,
        "n": False,
        "0": False,
    }
    assert_cases(
        spark, text.to_boolean, cases | dict.fromkeys(["o", "", "truth", "10", None])
    )


def test_name_standardization_matches_between_python_and_spark(spark):
    names = [" Full  Name\t", "ÉTÉ\xa0x", "already_fine"]
    assert apply(spark, text.to_standard_name, names) == list(
        map(text.standard_name, names)
    )
    assert text.standard_name(names[0]) == "full__name"


def test_to_instant_parses_valid_timestamps(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024/03-04 12:00": datetime(2024, 3, 4, 12),
        "2024-03-04T12:00Z": datetime(2024, 3, 4, 12),
        "\xa02024-03-04T00:30+02:00\n": datetime(2024, 3, 3, 22, 30),
        "2024-03-04T23:00:01.5-18:00": datetime(2024, 3, 5, 17, 0, 1, 500_000),
        "1582-10-10 00:00:00.000001": datetime(1582, 10, 10, 0, 0, 0, 1),
    }
    assert_cases(spark, times.to_instant, cases)


def test_to_instant_returns_null_for_invalid_timestamps(spark):
    day = "2024-03-04"
    suffixes = [
        "Z",
        "-02:00",
        "T12",
        "T24:00",
        "T12:60",
        "T12:00:60",
        "  12:00",
        "t12:00",
    ]
    suffixes += [
        "T12:00:00.",
        "T12:00:00.1234567",
        "T12:00+18:01",
        "T12:00+02:60",
        "T12:00+0200",
    ]
    other_cases = [
        None,
        "",
        "10:30:00",
        "2023-02-29",
        "2024-3-4",
        "0000-01-01",
        "today",
        "２０２４-03-04",
    ]
    assert_cases(
        spark,
        times.to_instant,
        dict.fromkeys([*(day + suffix for suffix in suffixes), *other_cases]),
    )


def test_custom_timestamp_formats_are_parsed_as_utc(spark):
    cases = {
        " 05.01.2021 ": datetime(2021, 1, 5),
        "May 1 2021": datetime(2021, 5, 1),
        "x": None,
    }
    assert_cases(
        spark,
        lambda value: times.to_instant(value, ["dd.MM.yyyy", "MMM d yyyy"]),
        cases,
    )


def test_utc_date_rounds_down_before_the_epoch(spark):
    cases = {
        "1969-12-31T23:59:59.9Z": date(1969, 12, 31),
        "1970-01-01T23:00": date(1970, 1, 1),
    }
    assert_cases(spark, lambda value: times.utc_date(times.to_instant(value)), cases)


@few_examples
@given(
    column_strategy(
        st.tuples(st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)), st.integers())
    )
)
def test_iso_timestamps_round_trip_with_any_utc_offset(spark, cases):
    zones = [timezone(timedelta(minutes=number % 2161 - 1080)) for _, number in cases]
    instants = [instant for instant, _ in cases]
    iso_strings = [
        instant.replace(tzinfo=timezone.utc).astimezone(zone).isoformat()
        for instant, zone in zip(instants, zones)
    ]
    assert apply(spark, times.to_instant, iso_strings) == instants


def test_integer_parsing(spark):
    cases = {
        "2.0": 2,
        " +1e1\t": 10,
        "1200e-2": 12,
        "-0": 0,
        "0e99999999999": 0,
        "7.": 7,
    }
    cases |= {"-9223372036854775808": -(2**63), "0" * 50 + "1": 1, "1." + "0" * 50: 1}
    invalid = [
        "2.5",
        "1." + "0" * 50 + "1",
        "9223372036854775808",
        "1e-999999999",
        "1d",
        "٣",
    ]
    assert_cases(
        spark, numbers.to_whole, cases | dict.fromkeys([*invalid, ".", "e1", "", None])
    )


def test_money_parsing(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1",
        "0e50": "0",
    }
    cases |= {
        "9999999999.994": "9999999999.99",
        "1e-999999999": "0",
        "12978e-2": "129.78",
    }
    invalid = [
        "9999999999.995",
        "1e2147483647",
        "NaN",
        "Infinity",
        "1,000",
        "€5",
        "1.2.3",
        None,
    ]
    expected = {value: Decimal(amount) for value, amount in cases.items()}
    assert_cases(spark, numbers.to_money, expected | dict.fromkeys(invalid))


@few_examples
@given(
    column_strategy(
        st.from_regex(r"\A[+-]?[0159]{0,20}\.?[0459]{0,9}([eE][+-]?[0-9])?\Z")
    )
)
def test_numeric_parsing_matches_exact_fractions(spark, texts):
    expected_integers, expected_amounts = [], []
    for value in texts:
        exact = Fraction(Decimal(value)) if re.match(r"[+-]?\.?\d", value) else None
        fits_bigint = (
            exact is not None and exact.denominator == 1 and -(2**63) <= exact < 2**63
        )
        expected_integers.append(exact if fits_bigint else None)
        cents = 10**12 if exact is None else int(abs(exact) * 100 + Fraction(1, 2))
        expected_amounts.append(
            Fraction(-cents if exact < 0 else cents, 100) if cents < 10**12 else None
        )
    assert apply(spark, numbers.to_whole, texts) == expected_integers
    assert apply(spark, numbers.to_money, texts) == expected_amounts


@pytest.mark.parametrize(
    ("total", "count", "average"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("49999.99", 10_000_000, "0"),
        ("10", 3, "3.33"),
    ],
)
def test_average_money_rounds_once(spark, total, count, average):
    df = create_df(spark, "total decimal(38,2), n bigint", [(Decimal(total), count)])
    result = df.select(
        numbers.average_money(F.col("total"), F.col("n")).alias("average")
    )
    assert collect_column(result, "average") == [Decimal(average)]


def is_standard_json_object(line):
    try:
        return isinstance(json.loads(line, parse_constant=int), dict)
    except ValueError:
        return False
