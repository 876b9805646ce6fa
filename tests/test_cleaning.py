"""Tests for cleaning rules, feed rule chains and cascading rejects. All dirty data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from ordermill.cleaning import bundle, feeds
from ordermill.model import CUSTOMERS, MONEY, ORDER_ITEMS, ORDERS
from ordermill.operators import constraints, rules
from ordermill.operators.outcomes import get_clean_rows, split
from tests.support import collect_multiset, create_df, collect_rows, collect_column


def test_standardize_columns_renames_and_raises_on_collision(spark):
    df = spark.range(1).select(
        F.col("id").alias(" Full Name "), F.col("id").alias("A.b")
    )
    assert rules.standardize_columns(df).columns == ["full_name", "a.b"]
    with pytest.raises(ValueError, match="full_name"):
        rules.standardize_columns(df.toDF("full name", "FULL_NAME"))


@pytest.mark.parametrize(
    "rule",
    [
        rules.normalize_email,
        rules.reject_invalid_email,
        lambda df: rules.trim_text(df, ["absent"]),
        lambda df: rules.parse_instants(df, ["absent"]),
        lambda df: rules.parse_dates(df, ["absent"]),
        lambda df: rules.cast_columns(df, {"absent": MONEY}),
        lambda df: rules.reject_unknown_terms(df, "absent", ["a"]),
        lambda df: rules.default_unknown_terms(df, "absent", ["a"], "b"),
        lambda df: rules.reject_nonpositive(df, "absent"),
        lambda df: rules.repair_sign(df, "absent"),
        lambda df: rules.reject_missing_keys(df, ["absent"]),
        feeds.clean_customers,
        feeds.clean_generic,
    ],
)
def test_rule_is_noop_when_column_is_missing(spark, rule):
    df = create_df(spark, "other string", [(" X ",), (None,)])
    assert collect_rows(get_clean_rows(rule(df))) == collect_rows(df)


def test_trim_text_handles_column_names_with_dots(spark):
    df = create_df(spark, "`a.b` string, n int", [("\xa0x ", 1)])
    assert collect_rows(rules.trim_text(df)) == [("x", 1)]


def test_cast_columns_applies_string_parsing_rules_to_typed_values(spark):
    df = create_df(
        spark, "a double, b double, c bigint, d string", [(2.0, 2.5, 2**40, "1e999")]
    )
    types = {
        "a": IntegerType(),
        "b": IntegerType(),
        "c": IntegerType(),
        "d": DoubleType(),
    }
    assert collect_rows(rules.cast_columns(df, types)) == [(2, None, None, None)]


def test_dates_and_ntz_timestamps_convert_to_utc_timestamps(spark):
    noon = datetime(2024, 3, 4, 12)
    df = create_df(
        spark, "a date, b timestamp_ntz, c timestamp", [(noon.date(), noon, noon)]
    )
    converted_df = rules.parse_dates(rules.parse_instants(df, ["a", "b"]), ["c"])
    assert collect_rows(converted_df) == [(datetime(2024, 3, 4), noon, noon.date())]


def test_synonyms_are_not_transitive_and_rejects_keep_original_value(spark):
    df = create_df(spark, "state string", [(" A ",), ("B",), ("c",), (None,)])
    result = rules.reject_unknown_terms(df, "state", ["c"], {"a": "b", "b": "c"})
    invalid = "invalid_state"
    assert collect_rows(result) == [
        (" A ", invalid),
        ("c", "clean"),
        ("c", "clean"),
        (None, invalid),
    ]


def test_empty_allowlist_accepts_all_values(spark):
    df = create_df(spark, "state string", [(" A ",), ("Z",), (None,)])
    expected = [("b",), ("z",), (None,)]
    labelled_df = rules.reject_unknown_terms(df, "state", [], {"a": "b"})
    assert collect_rows(get_clean_rows(labelled_df)) == expected
    assert (
        collect_rows(rules.default_unknown_terms(df, "state", [], "?", {"a": "b"}))
        == expected
    )


def test_default_unknown_terms_requires_default(spark):
    with pytest.raises(ValueError, match="default"):
        rules.default_unknown_terms(
            create_df(spark, "status string", []), "status", ["placed"], None
        )


def test_nonpositive_numbers_are_rejected_regardless_of_type(spark):
    string_df = create_df(spark, "n string", [("0.5",), ("0",), ("x",), (None,)])
    double_df = create_df(spark, "n double", [(0.5,), (float("nan"),), (-1.0,)])
    for df in (string_df, double_df):
        assert collect_column(
            get_clean_rows(rules.reject_nonpositive(df, "n")), "n"
        ) == [0.5]


def test_repair_sign_returns_null_on_bigint_overflow(spark):
    df = create_df(spark, "n bigint", [(-5,), (0,), (None,), (-(2**63),)])
    assert collect_column(rules.repair_sign(df, "n"), "n") == [5, 0, None, None]


def test_reject_orphans_does_not_fan_out_on_duplicate_parent_keys(spark):
    child_df = create_df(spark, "parent int", [(1,), (2,), (None,)])
    parent_df = create_df(spark, "id int", [(1,), (1,), (None,)])
    result = rules.reject_orphans(
        child_df, parent_df, ["parent"], "orphan", parent_keys=["id"]
    )
    assert collect_multiset(result) == Counter(
        [(1, "clean"), (2, "orphan"), (None, "orphan")]
    )


def test_first_failed_rule_sets_outcome_and_skips_later_rules(spark):
    schema = "order_id bigint, quantity string, unit_price string"
    items = create_df(spark, schema, [(9, "0", "-5"), (9, "1", "-5")])
    result = feeds.clean_order_items(items, create_df(spark, "order_id bigint", []))
    expected = [
        (9, 0, Decimal(-5), "invalid_quantity"),
        (9, 1, Decimal(5), "missing_order"),
    ]
    assert collect_multiset(result) == Counter(expected)


def test_conform_to_schema_matches_by_name_and_records_uncastable_values(spark):
    schema = (
        "is_active string, country_code string, customer_id string, signup_date string"
    )
    df = create_df(spark, schema, [("maybe", "DE  ", "x7", "2024/01/02")])
    conformed = constraints.conform_to_schema(
        constraints.conform_to_schema(df, CUSTOMERS), CUSTOMERS
    ).first()
    assert (conformed.country_code, conformed.signup_date) == ("DE", date(2024, 1, 2))
    assert conformed.email is None
    assert conformed.unfit_values == {"customer_id": "x7", "is_active": "maybe"}


def test_customer_deduplication_uses_feed_order_without_signup_date(odd):
    customers = odd["raw_customers"].drop("signup_date")
    deduplicated_df = feeds.clean_customers(customers).filter("outcome <> 'superseded'")
    expected_df = feeds.deduplicate_by_email(customers)
    assert collect_multiset(deduplicated_df.select("record_no")) == collect_multiset(
        expected_df.select("record_no")
    )


def test_customer_cleaning_ignores_partitioning_email_case_and_whitespace(odd):
    customers = odd["raw_customers"]
    padded_upper_df = customers.withColumn(
        "email", F.concat(F.lit("\u2003"), F.upper("email"))
    )
    expected = collect_multiset(feeds.clean_customers(customers))
    assert (
        collect_multiset(feeds.clean_customers(padded_upper_df.repartition(7)))
        == expected
    )


def test_cleaning_is_idempotent(odd):
    tables = {**odd.feeds(), "tickets": odd["support_tickets"]}
    cleaned = {
        name: get_clean_rows(df) for name, df in bundle.clean_bundle(tables).items()
    }
    for name, recleaned_df in bundle.clean_bundle(cleaned).items():
        assert collect_multiset(get_clean_rows(recleaned_df)) == collect_multiset(
            cleaned[name]
        )


def test_table_role_is_inferred_from_name():
    names = ["eu_customers_orders", "orders_items", "order_items", "tickets"]
    assert list(map(bundle.role_of, names)) == [CUSTOMERS, ORDERS, ORDER_ITEMS, None]


def test_missing_parent_table_raises(odd):
    with pytest.raises(ValueError, match="no customers"):
        bundle.clean_bundle({"orders": odd["raw_orders"]})


def test_reserved_outcome_column_in_source_raises(spark):
    with pytest.raises(ValueError, match="Rename"):
        bundle.clean_bundle(
            {"tickets": create_df(spark, "Outcome string", [("solved",)])}
        )


def test_output_row_counts_reconcile_with_input_regardless_of_table_order(
    spark, odd, tmp_path
):
    tables = dict(reversed({**odd.feeds(), "tickets": odd["support_tickets"]}.items()))
    cleaned = bundle.write_cleaned_bundle(tables, str(tmp_path))
    for name, df in tables.items():
        counts = {
            output: spark.read.parquet(
                f"{tmp_path}/{name}/output_name={output}"
            ).count()
            for output in ("clean", "rejected", "superseded")
        }
        assert list(counts.values()) == [
            output_df.count() for output_df in split(cleaned[name])
        ]
        assert sum(counts.values()) == df.count()
        assert (counts["rejected"] == 0) == (name == "tickets")
