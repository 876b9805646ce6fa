"""Row-level type and constraint validation, since Parquet tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from ordermill.functions.conversion import convert, parse
from ordermill.functions.text import empty_to_null
from ordermill.model import ColumnSpec, TableSpec
from ordermill.operators.outcomes import reject_where
from ordermill.operators.reshape import column

INVALID_VALUES_COL = "unfit_values"
UNPARSED_VALUES_COL = "unread_values"
INVALID_VALUES_TYPE = MapType(StringType(), StringType())

# Violations that can be detected from a single row, in order of precedence.
ROW_VIOLATION_TYPES = ("missing_value", "bad_type", "broken_rule")

_RAW_VALUES_COL = "_delivered"


def _cast_to_spec(spec: ColumnSpec, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(spec.data_type)
    value = column(spec.name)
    if isinstance(source_type, StringType):
        value = empty_to_null(value)
    converted = convert(value, source_type, spec.data_type)
    if spec.max_length is None:
        return converted
    trimmed = F.rtrim(converted)
    return F.when(F.length(trimmed) <= spec.max_length, trimmed)


def _collect_cast_failures(col_names: Sequence[str]) -> Column:
    """Build a map of column name to raw value for failed casts, or null if there are none."""
    if not col_names:
        return F.lit(None)
    raw_exprs = {name: f"string({_RAW_VALUES_COL}.`{name}`)" for name in col_names}
    cast_failed = {
        name: f"(`{name}` IS NULL AND {raw_expr} <> '')"
        for name, raw_expr in raw_exprs.items()
    }
    entries = ", ".join(
        f"if({cast_failed[name]}, map('{name}', {raw_exprs[name]}), map())"
        for name in col_names
    )
    return F.expr(
        f"CASE WHEN {' OR '.join(cast_failed.values())} THEN map_concat({entries}) END"
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``. Unparseable values become null and are kept in ``unread_values``."""
    cast_cols = {
        field.name: parse(column(field.name), field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    df = df.withColumns({**cast_cols, _RAW_VALUES_COL: F.struct(*cast_cols)})
    return df.withColumn(
        UNPARSED_VALUES_COL,
        _collect_cast_failures(list(cast_cols)).cast(INVALID_VALUES_TYPE),
    ).drop(_RAW_VALUES_COL)


def merge_unparsed_into_invalid(df: DataFrame) -> DataFrame:
    """Merge ``unread_values`` into ``unfit_values``, after validation has treated them as missing."""
    if UNPARSED_VALUES_COL not in df.columns:
        return df
    merged = F.coalesce(
        F.map_concat(UNPARSED_VALUES_COL, INVALID_VALUES_COL),
        UNPARSED_VALUES_COL,
        INVALID_VALUES_COL,
    )
    return df.withColumn(INVALID_VALUES_COL, merged).drop(UNPARSED_VALUES_COL)


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast the table's columns to their declared types, matching columns by name.

    Empty strings and missing columns become null. Values that fail the cast or length check also
    become null, and their raw text is kept in the ``unfit_values`` map, keyed by column name. Extra
    columns are preserved, and an already conformed DataFrame is returned unchanged.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if INVALID_VALUES_COL in source_types:
        return df
    cast_cols = {
        spec.name: _cast_to_spec(spec, source_types.get(spec.name))
        for spec in table.columns
    }
    cols_to_check = [
        spec.name
        for spec in table.columns
        if spec.name in source_types
        and (spec.max_length or source_types[spec.name] != spec.data_type)
    ]
    df = df.withColumns({**cast_cols, _RAW_VALUES_COL: F.struct(*cols_to_check)})
    return df.withColumn(
        INVALID_VALUES_COL,
        _collect_cast_failures(cols_to_check).cast(INVALID_VALUES_TYPE),
    ).drop(_RAW_VALUES_COL)


def build_violation_conditions(table: TableSpec) -> dict[str, dict[str, str]]:
    """Build SQL predicates for conformed rows, keyed by :data:`ROW_VIOLATION_TYPES`, then column or rule."""
    missing = {
        name: f"{name} IS NULL AND {INVALID_VALUES_COL}['{name}'] IS NULL"
        for name in table.required
    }
    invalid = {
        name: f"{INVALID_VALUES_COL}['{name}'] IS NOT NULL"
        for name in table.column_names
    }
    rule_violations = {rule.name: rule.broken for rule in table.rules}
    return dict(zip(ROW_VIOLATION_TYPES, (missing, invalid, rule_violations)))


def reject_invalid_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Conform ``df`` to the table's schema and reject rows that violate a row-level constraint."""
    df = conform_to_schema(df, table)
    for reason, conditions in build_violation_conditions(table).items():
        if conditions:
            df = reject_where(df, F.expr(" OR ".join(conditions.values())), reason)
    return df
