"""Upsert one table into another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_RESULT_COL = "merge_result"


def merge(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``changes`` upserted. Both must have one row per key.

    Updates overwrite all non-key columns, even with nulls. ``merge_result`` is ``inserted``,
    ``updated`` if any value changed, or ``unchanged``.

    Uses a left join plus an anti join on the keys alone. A full outer join could not broadcast a
    small batch of changes and would shuffle the entire target.
    """
    value_cols = [name for name in target.columns if name not in keys]
    values = F.struct(*value_cols)
    new_values = F.col("_new")
    merge_result = F.when(
        new_values.isNull() | new_values.eqNullSafe(values), "unchanged"
    ).otherwise("updated")
    existing = target.join(
        changes.select(*keys, values.alias("_new")), list(keys), "left"
    ).select(
        *keys,
        *(
            F.when(new_values.isNull(), F.col(name))
            .otherwise(new_values[name])
            .alias(name)
            for name in value_cols
        ),
        merge_result.alias(MERGE_RESULT_COL),
    )
    inserted = changes.join(target.select(*keys), list(keys), "left_anti").select(
        *target.columns, F.lit("inserted").alias(MERGE_RESULT_COL)
    )
    return inserted.unionByName(existing)
