"""Cleaning and validation rules, to be chained with ``DataFrame.transform``.

A rule is skipped if its column is missing. Rejected rows are labelled rather than dropped (see
:mod:`ordermill.operators.outcomes`). All rules except :func:`reject_orphans` are row-level, and
all support streaming DataFrames.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    TimestampType,
)

from ordermill.functions.conditions import any_of
from ordermill.functions.conversion import convert
from ordermill.functions.text import (
    normalize_text,
    is_email,
    map_keyword,
    standard_name,
    strip,
)
from ordermill.operators.joins import flag_matches
from ordermill.operators.outcomes import (
    ensure_outcome_column,
    reject_where,
    update_clean_rows,
)
from ordermill.operators.reshape import column, get_string_columns


def _get_existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    available = set(rows.columns)
    return [name for name in names if name in available]


def standardize_columns(rows: DataFrame) -> DataFrame:
    """Standardize column names (``" Full Name "`` to ``full_name``), raising on collisions."""
    names = [standard_name(name) for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names collide once standardised: {', '.join(duplicates)}"
        )
    return rows.toDF(*names)


def trim_text(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Trim Unicode whitespace from the given columns, defaulting to all string columns."""
    trim_cols = (
        get_string_columns(rows)
        if names is None
        else _get_existing_columns(rows, names)
    )
    return rows.withColumns({name: strip(column(name)) for name in trim_cols})


def cast_columns(
    rows: DataFrame, types: Mapping[str, DataType], formats: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to the given types. Unparseable values become null."""
    schema = rows.schema
    cast_exprs = {
        name: convert(column(name), schema[name].dataType, types[name], formats)
        for name in _get_existing_columns(rows, types)
    }
    return rows.withColumns(cast_exprs)


def parse_instants(
    rows: DataFrame, names: Sequence[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse timestamps in mixed formats and time zones, assuming UTC if no zone is given."""
    return cast_columns(rows, dict.fromkeys(names, TimestampType()), formats)


def parse_dates(
    rows: DataFrame, names: Sequence[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse dates and timestamps as UTC dates."""
    return cast_columns(rows, dict.fromkeys(names, DateType()), formats)


def normalize_email(rows: DataFrame, name: str = "email") -> DataFrame:
    """Trim and lowercase email addresses without validating them."""
    return rows.withColumns(
        {
            col_name: normalize_text(column(col_name))
            for col_name in _get_existing_columns(rows, [name])
        }
    )


def reject_invalid_email(rows: DataFrame, name: str = "email") -> DataFrame:
    """Reject rows whose normalized email address is missing or invalid."""
    if name not in rows.columns:
        return ensure_outcome_column(rows)
    return reject_where(
        normalize_email(rows, name), ~is_email(column(name)), "invalid_email"
    )


def normalize_term(
    text: Column, allowed: Collection[str], synonyms: Mapping[str, str]
) -> Column:
    """Map text to an allowed term, ignoring case and surrounding whitespace, or null if unmatched.

    Synonyms are not resolved transitively. If ``allowed`` is empty, every value is accepted,
    and the rules below also accept null.
    """
    term = normalize_text(text)
    if not allowed:
        return F.coalesce(map_keyword(term, synonyms), term) if synonyms else term
    term_mapping = {**{word: word for word in allowed}, **synonyms}
    return map_keyword(
        term,
        {
            word: canonical
            for word, canonical in term_mapping.items()
            if canonical in allowed
        },
    )


def reject_unknown_terms(
    rows: DataFrame,
    name: str,
    allowed: Collection[str],
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize a categorical column and reject unknown values, as is, with ``invalid_<name>``."""
    if name not in rows.columns:
        return ensure_outcome_column(rows)
    rows = rows.withColumn(
        "_term", normalize_term(column(name), allowed, synonyms or {})
    )
    rows = reject_where(rows, F.isnull("_term") & bool(allowed), f"invalid_{name}")
    return update_clean_rows(rows, name, F.col("_term")).drop("_term")


def default_unknown_terms(
    rows: DataFrame,
    name: str,
    allowed: Collection[str],
    default: str,
    synonyms: Mapping[str, str] | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Normalize a categorical column, replacing unknown values with ``default``.

    ``flag`` names an optional boolean column that marks the defaulted rows.
    """
    if default is None:
        raise ValueError(
            f"Unknown values of {name} cannot be replaced without a default"
        )
    if name not in rows.columns:
        return rows
    term = normalize_term(column(name), allowed, synonyms or {})
    if flag:
        rows = rows.withColumn(flag, term.isNull() & bool(allowed))
    return update_clean_rows(
        rows, name, F.coalesce(term, F.lit(default)) if allowed else term
    )


def _ensure_numeric(rows: DataFrame, name: str) -> DataFrame:
    is_numeric = isinstance(rows.schema[name].dataType, NumericType)
    return rows if is_numeric else cast_columns(rows, {name: DoubleType()})


def reject_nonpositive(rows: DataFrame, name: str) -> DataFrame:
    """Reject rows with a null, NaN, unparseable, zero or negative value as ``invalid_<name>``."""
    if name not in rows.columns:
        return ensure_outcome_column(rows)
    value = column(name)
    is_invalid = value.isNull() | F.isnan(value) | (value <= 0)
    return reject_where(_ensure_numeric(rows, name), is_invalid, f"invalid_{name}")


def repair_sign(rows: DataFrame, name: str) -> DataFrame:
    """Replace each number with its absolute value. Zero and null are unchanged."""
    if name not in rows.columns:
        return rows
    rows = _ensure_numeric(rows, name)
    value = column(name)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, IntegralType):
        # The absolute value of the type's minimum overflows, so it becomes null.
        return update_clean_rows(
            rows, name, F.abs(value.cast("decimal(20,0)")).try_cast(data_type)
        )
    return update_clean_rows(rows, name, F.abs(value))


def reject_missing_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reject rows with a null in any primary key column."""
    return reject_where(
        rows,
        any_of(F.isnull(key) for key in _get_existing_columns(rows, keys)),
        "missing_key",
    )


def reject_orphans(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    reason: str,
    parent_keys: Sequence[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Reject rows whose foreign ``keys`` are null or have no match in ``parents``.

    ``parent_keys`` gives the parent's key column names, if they differ. Set ``unique`` to skip
    deduplication when the keys in ``parents`` are known to be unique.
    """
    parent_keys_df = parents.select(*(parent_keys or keys)).toDF(*keys)
    flagged = flag_matches(rows, parent_keys_df, keys, "_has_parent", unique)
    return reject_where(flagged, ~F.col("_has_parent"), reason).drop("_has_parent")
