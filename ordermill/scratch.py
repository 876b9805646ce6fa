"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.filesystem import FileSystem
from ordermill.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp folder."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession) -> str:
    checkpoint_folder = get_checkpoint_folder(spark).rstrip("/")
    return FileSystem(spark, checkpoint_folder).application_folder(
        checkpoint_folder, "ordermill"
    )


def _make_unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application ends."""
    return _make_unique_path(_get_session_folder(spark), label)


def _write_and_reload(parent: str, rows: DataFrame, label: str) -> DataFrame:
    folder = _make_unique_path(parent, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def working_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete all data that the current thread materialized inside the block.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    parent = _working_folder.get() or _get_session_folder(spark)
    with FileSystem(spark, parent).staging_folder(parent) as folder:
        token = _working_folder.set(folder)
        try:
            yield partial(_write_and_reload, parent)
        finally:
            _working_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed only once.

    Besides truncating the lineage, this gives Spark actual size statistics for choosing join
    strategies and allows column pruning in downstream reads.
    """
    return _write_and_reload(
        _working_folder.get() or _get_session_folder(rows.sparkSession), rows, label
    )
