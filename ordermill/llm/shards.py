"""Write sorted rows to sharded files in formats that Spark has no writer for.

Shard boundaries depend only on the data, so output is deterministic regardless of input
partitioning. Each task writes to an attempt-specific path and renames the file on completion.
Retries are idempotent because they overwrite a file with identical bytes. Spark commits a manifest
listing the files, and a single rename then publishes the whole directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ordermill.filesystem import FileSystem

_MANIFEST = "manifest"
_SAMPLES_PER_SHARD = 64

# By default, shard count and shard size both scale with the square root of the data size: 1 GB
# produces about 60 shards of 16 MB, and 100 TB about 20,000 shards of 5 GB.
_SHARD_SCALE = 2**18


def _compute_range_boundaries(
    sizes: DataFrame, keys: Sequence[str], shards: int | None
) -> list[str]:
    """Return the lower bound of every shard but the first as JSON, from a size-weighted sample."""
    total_size = sizes.agg(F.sum("size")).first()[0] or 1
    shards = shards or math.ceil(math.sqrt(total_size / _SHARD_SCALE))
    step = F.lit(math.ceil(total_size / (shards * _SAMPLES_PER_SHARD)))
    sample = (
        sizes.where(F.pmod(F.xxhash64(*keys), step) < F.col("size"))
        .groupBy(F.struct(*keys).alias("key"))
        .agg(F.sum(F.greatest("size", step)).alias("size"))
    )
    offset = F.sum("size").over(Window.orderBy("key")) - F.col("size")
    shard = F.floor(offset / F.sum("size").over(Window.partitionBy()) * shards)
    min_keys = (
        sample.withColumn("shard", shard).groupBy("shard").agg(F.to_json(F.min("key")))
    )
    return [key for _, key in sorted(min_keys.collect())[1:]]


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(sorted_array, index + step) <= value
        return F.when(can_advance, index + step).otherwise(index)

    steps = [2**power for power in range(length.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def sort_into_shards(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame, shards: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``keys``, nulls first, adding the partition id as ``shard``.

    ``sizes`` must contain the keys and a positive ``size`` for each row, and is scanned twice. Rows
    with equal keys are assigned to the same shard.
    """
    bounds = _compute_range_boundaries(sizes, keys, shards)
    bounds_array = F.from_json(
        F.lit(f"[{','.join(bounds)}]"), ArrayType(sizes.select(*keys).schema)
    )
    sharded = df.withColumn(
        "shard", _bisect_right(bounds_array, len(bounds), F.struct(*keys))
    )
    return sharded.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(*keys)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    arrow_fs, fs_path = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return (
        fs.LocalFileSystem(use_mmap=True) if arrow_fs.type_name == "local" else arrow_fs
    ), fs_path


def open_file(path: str) -> pa.NativeFile:
    """Open a file listed in a manifest for random access. Local files are memory-mapped."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


@dataclass(frozen=True)
class Output:
    """Creates a task's output files in the staging directory."""

    staged: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        arrow_fs, folder = _resolve_filesystem(self.staged)
        temp_path = f"{folder}/attempts/{name}.{uuid4().hex}"
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        arrow_fs.move(temp_path, f"{folder}/output/{name}")


def write_shards(
    shards: DataFrame,
    target: str,
    write_fn: Callable[[Iterator[pa.RecordBatch], Output], Iterable[dict]],
    manifest_schema: str,
) -> None:
    """Write each partition with ``write_fn``, which returns one manifest row per ``file``.

    ``target`` must not exist and is published atomically.
    """
    filesystem = FileSystem(shards.sparkSession, target)
    target = filesystem.qualified(target)
    if filesystem.exists(target):
        raise FileExistsError(target)
    schema = to_arrow_schema(StructType.fromDDL(manifest_schema))

    with filesystem.staging_folder(
        f"{target.rpartition('/')[0]}/_staging"
    ) as staging_dir:

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                list(write_fn(batches, Output(staging_dir))), schema
            )

        filesystem.make_folder(f"{staging_dir}/attempts")
        manifest = shards.mapInArrow(write_shard, manifest_schema)
        manifest.write.parquet(f"{staging_dir}/output/{_MANIFEST}")
        filesystem.publish(f"{staging_dir}/output", target)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder`` and add each file's fully qualified ``path``."""
    folder = FileSystem(spark, folder).qualified(folder)
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    return manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "file"))


def repartition_by_shard(manifest: DataFrame) -> DataFrame:
    """Create one partition per shard, since manifest size does not reflect the data volume."""
    max_shard = manifest.agg(F.max("shard")).first()[0] or 0
    return manifest.repartitionById(max_shard + 1, "shard").sortWithinPartitions("file")
