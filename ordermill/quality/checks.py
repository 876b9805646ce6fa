"""Validate a raw feed against a table's constraints without loading it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType

from ordermill.functions.conditions import any_of, names_where
from ordermill.functions.conversion import convert
from ordermill.functions.text import empty_to_null
from ordermill.model import RECORD_NO, TableSpec
from ordermill.operators.joins import flag_matches
from ordermill.operators.reshape import (
    unpivot_column_metrics,
    union_with_source,
    union_all,
)


def _get_raw_value(df: DataFrame, name: str) -> Column:
    """Return the raw column, treating empty strings as null."""
    is_string = isinstance(df.schema[name].dataType, StringType)
    return empty_to_null(F.col(name)) if is_string else F.col(name)


def _parse_value(df: DataFrame, table: TableSpec, name: str) -> Column:
    """Parse a column to its schema type, or null on failure. Integer types are widened to long."""
    target_type = table.schema[name].dataType
    target_type = LongType() if isinstance(target_type, IntegralType) else target_type
    return convert(_get_raw_value(df, name), df.schema[name].dataType, target_type)


def null_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return raw rows with missing or unparseable required values, listing the affected columns."""
    missing = {name: _get_raw_value(df, name).isNull() for name in table.required}
    null_after_parse = {
        name: _parse_value(df, table, name).isNull() for name in table.required
    }
    unparseable = {
        name: null_after_parse[name] & ~missing[name] for name in table.required
    }
    return df.filter(any_of(null_after_parse.values())).withColumns(
        {
            "missing_columns": names_where(missing),
            "unreadable_columns": names_where(unparseable),
        }
    )


def summarize_nulls(
    df: DataFrame, violations_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Count total rows and :func:`null_violations` by type for each required column."""
    combined_df = union_all([df.select(F.lit(True).alias("is_row")), violations_df])
    counts = {
        name: [
            F.count("is_row").alias("row_count"),
            F.count_if(F.array_contains("missing_columns", name)).alias(
                "missing_count"
            ),
            F.count_if(F.array_contains("unreadable_columns", name)).alias(
                "unreadable_count"
            ),
        ]
        for name in table.required
    }
    return combined_df.select(unpivot_column_metrics(counts))


def find_rule_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per feed row and violated value rule. Missing and unparseable values pass."""
    rule_cols = list(dict.fromkeys(rule.column for rule in table.rules))
    parsed_df = df.select(
        RECORD_NO,
        F.struct(*rule_cols).alias("raw"),
        *(_parse_value(df, table, name).alias(name) for name in rule_cols),
    )
    violated_rules = names_where(
        {rule.name: F.expr(rule.broken) for rule in table.rules}
    )
    violations_df = parsed_df.withColumn("rule_name", F.explode(violated_rules))
    raw_value_exprs = (
        F.when(
            F.col("rule_name") == rule.name, F.col("raw")[rule.column].cast("string")
        )
        for rule in table.rules
    )
    raw_value = F.coalesce(*raw_value_exprs).alias("raw_value")
    return violations_df.select(RECORD_NO, "rule_name", raw_value)


def _find_collisions(
    df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    keys_df = df.select(
        RECORD_NO, *(_get_raw_value(df, name).alias(name) for name in key_cols)
    )
    counts_df = (
        keys_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("batch_rows"),
            F.count_distinct(RECORD_NO).alias("distinct_records"),
        )
    )
    key_text = F.concat_ws(":", *key_cols).alias("key_text")
    return (
        flag_matches(counts_df, stored_df, key_cols, "already_stored", unique=True)
        .filter((F.col("batch_rows") > 1) | F.col("already_stored"))
        .select(key_text, "batch_rows", "distinct_records", "already_stored")
    )


def find_key_collisions(
    df: DataFrame, stored_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Find keys and unique values that are duplicated in the feed or exist in the stored table."""
    collision_dfs = {
        f"{table.name}_{label}": _find_collisions(df, stored_df, key_cols)
        for label, key_cols in table.identities.items()
    }
    return union_with_source(collision_dfs, "rule_name")


def find_missing_parent_keys(
    df: DataFrame, key: str, *parent_dfs: DataFrame
) -> DataFrame:
    """Find foreign key values with no match in any of ``parent_dfs``. Null keys are ignored."""
    foreign_keys_df = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("child_rows"), F.min(RECORD_NO).alias("first_record_no")
        )
    )
    parent_keys_df = union_all(
        parent_df.select(key) for parent_df in parent_dfs
    ).distinct()
    return foreign_keys_df.join(parent_keys_df, key, "left_anti").withColumnRenamed(
        key, "parent_id"
    )
