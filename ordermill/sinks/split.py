"""Write multiple outputs in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.filesystem import FileSystem

_OUTPUT_COL = "output_name"


@dataclass(frozen=True)
class SplitOutput:
    """The result of a split write, with one Parquet partition folder per output."""

    spark: SparkSession
    folder: str
    schema: StructType

    def path(self, name: str) -> str:
        return f"{self.folder}/{_OUTPUT_COL}={name}"

    def read(self, *names: str) -> DataFrame:
        """Read the named outputs, or all outputs if no names are given."""
        paths = [self.path(name) for name in names] or [self.folder]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def write_nonempty_outputs(
    df: DataFrame, folder: str, outputs: Mapping[str, Column], otherwise: str
) -> SplitOutput:
    """Write each row to the first output whose condition matches. Empty outputs get no folder."""
    output_name = F.coalesce(
        *(F.when(cond, name) for name, cond in outputs.items()), F.lit(otherwise)
    )
    df.withColumn(_OUTPUT_COL, output_name).write.partitionBy(_OUTPUT_COL).parquet(
        folder
    )
    return SplitOutput(df.sparkSession, folder, df.schema)


def write_split(
    df: DataFrame, folder: str, outputs: Mapping[str, Column], otherwise: str
) -> SplitOutput:
    """Like :func:`write_nonempty_outputs`, but also write empty outputs as readable tables.

    ``folder`` must not exist yet.
    """
    result = write_nonempty_outputs(df, folder, outputs, otherwise)
    fs = FileSystem(df.sparkSession, folder)
    for name in (*outputs, otherwise):
        if not fs.exists(result.path(name)):
            df.limit(0).write.parquet(result.path(name))
    return result


def write_report(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame backed by the written files."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
