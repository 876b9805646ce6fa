"""Access to a corpus stored as a directory of Parquet tables, and to its tokenizer files."""

from __future__ import annotations

import os
from functools import lru_cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from ordermill.filesystem import FileSystem
from ordermill.scratch import make_scratch_path
from ordermill.session import configure

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Document sizes vary by 1000x, so limit Arrow batches by bytes as well as by row count.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


@lru_cache(maxsize=8)
def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to executors. If loaded from an archive, it is already on their path."""
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{make_scratch_path(spark, package_dir.name)}.zip"
        FileSystem(spark, path).write_file(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Configure a session for this package's operators without overriding existing settings."""
    _distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return configure(spark)


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)


class Corpus:
    """A directory of tables, each stored as a file or subdirectory called ``<name>.parquet``.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``
    (0 or 1) for a subset of the documents; ``benchmark`` has ``item_id`` and ``text``; ``pages``
    has ``page_id``, ``url`` and ``html``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_for_texts(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
