"""Skew-safe deduplication and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.operators.outcomes import (
    OUTCOME_COL,
    SUPERSEDED,
    is_clean,
    ensure_outcome_column,
    reject_where,
)
from ordermill.operators.reshape import column
from ordermill.session import fits_one_partition, get_target_partition_bytes

_SALT_COL = "_salt"
_COPY_COUNT_COL = "_copies"

# Each group gets this many salt buckets per input partition, so the bucket count scales with the
# data. The cap keeps the final ranking of each bucket's top row small enough for one task.
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 65_536

# Estimated bytes per row in a sort, and the expected sample size for a key at the skew threshold.
# Both affect only how the work is partitioned, not the result.
_ROW_BYTES, _PROBED_ROWS = 100, 100


def _has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has too many rows to rank in one task."""
    max_rows = max(get_target_partition_bytes(df.sparkSession) // _ROW_BYTES, 1)
    fraction = min(_PROBED_ROWS / max_rows, 1.0)
    sample_counts = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias(_COPY_COUNT_COL))
    )
    return not sample_counts.filter(
        F.col(_COPY_COUNT_COL) > max_rows * fraction
    ).isEmpty()


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    duplicate_outcome: str = SUPERSEDED,
    descending: bool = False,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Keep the first clean row per key by ``order_by`` and label the rest ``duplicate_outcome``.

    Nulls sort last and null keys form one group. Exact copies of the first row are also labelled.

    Without skew, the input is evaluated once and ranked in a single shuffle by key. Skew detection
    uses ``same_keys`` if provided: a DataFrame with the keys of every row that is cheaper to
    compute than ``df``.

    With skew, only rows with duplicate keys are ranked, in two stages: first within salt buckets,
    then across the top row of each bucket. The salt hashes the row's values with its input
    partition id, so it also spreads exact duplicates while staying deterministic across task
    retries.
    """
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    sort_cols = [direction(column(name)) for name in order_by]

    def mark_duplicates(candidates: DataFrame, *extra_keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*sort_cols)
        )
        return reject_where(candidates, rank > 1, duplicate_outcome)

    df = ensure_outcome_column(df)
    if fits_one_partition(df) or not _has_skewed_key(
        df if same_keys is None else same_keys, keys
    ):
        clean_first_window = Window.partitionBy(*keys).orderBy(
            F.desc(is_clean()), *sort_cols
        )
        return reject_where(
            df, F.row_number().over(clean_first_window) > 1, duplicate_outcome
        )

    key_counts = df.groupBy(*keys).agg(F.count("*").alias(_COPY_COUNT_COL))
    duplicate_keys = broadcast_if_small(
        key_counts.filter(F.col(_COPY_COUNT_COL) > 1).drop(_COPY_COUNT_COL)
    )
    bucket = F.pmod(F.hash(*map(column, order_by)), F.lit(_BUCKETS_PER_PARTITION))
    salt = F.pmod(F.hash(F.spark_partition_id(), bucket), F.lit(_MAX_BUCKETS))
    candidates = lookup(df, duplicate_keys, keys, "left_semi").withColumn(
        _SALT_COL, salt
    )
    ranked = mark_duplicates(
        mark_duplicates(candidates, OUTCOME_COL, _SALT_COL),
        F.when(~is_clean(), column(_SALT_COL)),
    )
    return lookup(df, duplicate_keys, keys, "left_anti").union(ranked.drop(_SALT_COL))


def first_by(value: Column, order_by: Sequence[str]) -> Column:
    """Return an aggregate for the first ``value`` in a group by ``order_by``, nulls last."""
    sort_cols = (expr for name in order_by for expr in (F.isnull(name), F.col(name)))
    return F.min_by(value, F.struct(*sort_cols))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies
    the limit before the shuffle, so each input partition sends at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, treating null as oldest."""
    return top_per_group(df, keys, [F.desc_nulls_last(version_col)], 1, "_rank").drop(
        "_rank"
    )
