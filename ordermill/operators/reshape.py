"""Helpers for selecting columns, unioning DataFrames and unpivoting metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted because source headers may contain dots."""
    return F.expr("`" + name.replace("`", "``") + "`")


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union like :func:`union_all`, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def unpivot_column_metrics(metrics: Mapping[str, Sequence[Column]]) -> Column:
    """Unpivot a single row into one row per ``column_name``, holding that column's metrics."""
    structs = (
        F.struct(F.lit(name).alias("column_name"), *values)
        for name, values in metrics.items()
    )
    return F.inline(F.array(*structs))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals)
