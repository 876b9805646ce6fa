"""Row-level validation outcomes: rules label rows instead of dropping them.

Every row has an ``outcome`` that starts as ``clean``. The first rule the row fails replaces it
with a rejection reason. A chain of rules therefore runs in a single pass, and the output row
counts always reconcile with the input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.reshape import column

OUTCOME_COL = "outcome"
CLEAN = "clean"
SUPERSEDED = "superseded"


class Split(NamedTuple):
    """Clean rows, rejected rows (with their rejection reason), and superseded duplicates."""

    clean: DataFrame
    rejected: DataFrame
    superseded: DataFrame


def is_clean() -> Column:
    return F.expr(f"{OUTCOME_COL} = '{CLEAN}'")


def is_rejected() -> Column:
    return F.expr(f"{OUTCOME_COL} NOT IN ('{CLEAN}', '{SUPERSEDED}')")


def ensure_outcome_column(df: DataFrame) -> DataFrame:
    """Add the outcome column, set to ``clean``, if it does not already exist."""
    return df if OUTCOME_COL in df.columns else df.withColumn(OUTCOME_COL, F.lit(CLEAN))


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the outcome to ``reason`` on clean rows that match ``condition``."""
    outcome = F.when(is_clean() & condition, reason).otherwise(column(OUTCOME_COL))
    return ensure_outcome_column(df).withColumn(OUTCOME_COL, outcome)


def update_clean_rows(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Update a column on clean rows only, so rejected rows keep the value that failed."""
    if OUTCOME_COL in df.columns:
        value = F.when(is_clean(), value).otherwise(column(col_name))
    return df.withColumn(col_name, value)


def get_clean_rows(df: DataFrame) -> DataFrame:
    return ensure_outcome_column(df).filter(is_clean()).drop(OUTCOME_COL)


def get_rejected_rows(df: DataFrame) -> DataFrame:
    return ensure_outcome_column(df).filter(is_rejected())


def split(df: DataFrame) -> Split:
    superseded = (
        ensure_outcome_column(df)
        .filter(F.col(OUTCOME_COL) == SUPERSEDED)
        .drop(OUTCOME_COL)
    )
    return Split(get_clean_rows(df), get_rejected_rows(df), superseded)
