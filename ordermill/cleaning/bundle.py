"""Clean a bundle of named tables together, rejecting child rows that have no clean parent."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning import feeds
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, TableSpec
from ordermill.operators.outcomes import (
    OUTCOME_COL,
    SUPERSEDED,
    get_clean_rows,
    is_clean,
    is_rejected,
    ensure_outcome_column,
    get_rejected_rows,
)
from ordermill.operators.reshape import union_with_source, union_all
from ordermill.scratch import materialize
from ordermill.sinks.split import write_split

# Maps a keyword in the source name to the table whose rules apply. The first match is used.
_ROLE_BY_KEYWORD = {"customers": CUSTOMERS, "orders": ORDERS, "items": ORDER_ITEMS}

_CLEANERS_BY_ROLE = {
    CUSTOMERS: feeds.clean_customers,
    ORDERS: feeds.clean_orders,
    ORDER_ITEMS: feeds.clean_order_items,
    None: feeds.clean_generic,
}

# Cleaning deduplicates on these columns, so a load can skip their uniqueness checks.
UNIQUE_COLUMNS_AFTER_CLEANING = ("email",)


def role_of(name: str) -> TableSpec | None:
    """Return the target table for a source name, or ``None`` if no keyword matches."""
    return next(
        (table for keyword, table in _ROLE_BY_KEYWORD.items() if keyword in name), None
    )


def clean_table(
    df: DataFrame, role: TableSpec | None, parent_df: DataFrame | None = None
) -> DataFrame:
    """Label raw rows using the rules for ``role``. Orders and items require ``parent_df``."""
    if OUTCOME_COL in map(str.lower, df.columns):
        raise ValueError(
            f"Rename the source's column {OUTCOME_COL}: cleaning puts its verdict there"
        )
    if role is None or role.parent is None:
        return ensure_outcome_column(_CLEANERS_BY_ROLE[role](df))
    if parent_df is None:
        raise ValueError(f"Cannot clean {role.name}: there are no {role.parent.name}")
    return _CLEANERS_BY_ROLE[role](df, parent_df)


def clean_bundle(
    bundle: Mapping[str, DataFrame],
    persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> dict[str, DataFrame]:
    """Label every row with its outcome, cleaning parent tables first regardless of bundle order.

    The ``persist`` callback may store each labelled table and return the stored copy, from which
    child tables then read their parent keys.
    """
    cleaned: dict[str, DataFrame] = {}
    for role in (*TABLES, None):
        for name in sorted(name for name in bundle if role_of(name) is role):
            parent_keys = (
                _get_clean_keys(role.parent, cleaned) if role and role.parent else None
            )
            cleaned[name] = persist(name, clean_table(bundle[name], role, parent_keys))
    return cleaned


def clean_and_materialize_bundle(
    bundle: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Run :func:`clean_bundle` and materialize the parent tables, for jobs that reuse them."""
    parent_tables = {table.parent for table in TABLES} - {None}

    def materialize_if_parent(name: str, df: DataFrame) -> DataFrame:
        return (
            materialize(df, role_of(name).name)
            if role_of(name) in parent_tables
            else df
        )

    return clean_bundle(bundle, materialize_if_parent)


def _get_clean_keys(
    table: TableSpec, cleaned: Mapping[str, DataFrame]
) -> DataFrame | None:
    sources = [
        get_clean_rows(df) for name, df in cleaned.items() if role_of(name) is table
    ]
    return union_all(df.select(*table.key) for df in sources) if sources else None


def write_by_outcome(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean``, ``rejected`` and ``superseded`` rows separately and return all rows."""
    outputs = {"clean": is_clean(), "rejected": is_rejected()}
    return write_split(df, output_dir, outputs, SUPERSEDED).read()


def write_cleaned_bundle(
    bundle: Mapping[str, DataFrame], target: str
) -> dict[str, DataFrame]:
    """Clean the bundle into one directory per table, reading and writing each table once."""
    return clean_bundle(
        bundle, lambda name, df: write_by_outcome(df, f"{target}/{name}")
    )


def union_rejected_rows(cleaned: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the rejected rows of all tables, with the reject reason and any ``columns`` present."""
    reason = F.col(OUTCOME_COL).alias("reject_reason")
    rejects = {
        name: get_rejected_rows(df).select(
            reason, *(c for c in columns if c in df.columns)
        )
        for name, df in cleaned.items()
    }
    return union_with_source(rejects)
