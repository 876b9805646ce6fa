"""Parquet tables with atomic, idempotent commits of named batches.

The folder layout is ``<table>/<version>/<batch>/``. Each batch is written to a staging folder and
published with a single rename, so readers never see partial writes. Replayed batches are detected
by name. Overwriting a table creates a new version and leaves the previous one untouched.

Like Structured Streaming checkpoints, this requires a single writer per table and a file system
with atomic folder renames.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.filesystem import FileSystem
from ordermill.operators.ranking import get_latest_records
from ordermill.operators.reshape import column
from ordermill.session import configure
from ordermill.sinks.split import write_nonempty_outputs

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_VERSION_NAME_PATTERN = re.compile(r"v\d{9}")
_BASE_PREFIX = "base-"


def new_batch_name() -> str:
    """Generate a unique batch name."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


class TableStore:
    """A collection of tables that share a root folder and a staging area.

    If ``keep_versions`` is set, each table retains only that many of the versions written through
    this instance. Versions from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        self.spark = configure(spark)
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.keep_versions = keep_versions

    def table(self, name: str, schema: StructType | str) -> BatchTable:
        return BatchTable(self, name, schema)

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def staging(self) -> AbstractContextManager[str]:
        return self.files.staging_folder(f"{self.root}/_staging")

    def route(
        self,
        df: DataFrame,
        batch: str,
        outputs: Mapping[BatchTable, Column],
        otherwise: BatchTable,
    ) -> None:
        """Write ``df`` in one pass, routing each row to the first table whose condition matches.

        Unmatched rows go to ``otherwise``. It is committed last, so if it has the batch, all tables
        do. The files contain every column of ``df``; each table exposes only those in its schema.
        """
        tables = {
            str(index): table for index, table in enumerate([*outputs, otherwise])
        }
        *names, default = tables
        with self.staging() as folder:
            staged = write_nonempty_outputs(
                df, folder, dict(zip(names, outputs.values())), default
            )
            for name, table in tables.items():
                if not table.has(batch):
                    self.files.make_folder(staged.path(name))
                    table.commit(staged.path(name), batch)


class BatchTable:
    """A table in a :class:`TableStore`. Writing an already committed batch is a no-op."""

    def __init__(self, store: TableStore, name: str, schema: StructType | str):
        self.store = store
        self.name = name
        self.path = f"{store.root}/{name}"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[str]:
        """List all version folders, oldest first."""
        names = self.store.files.children(self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def location(self) -> str:
        """Return the folder of the current version."""
        return max(self.versions(), default=self._version_folder(0))

    def batches(self) -> list[str]:
        """List the batch names in the current version."""
        return self.store.files.children(self.location())

    def batch_folder(self, batch: str) -> str | None:
        """Return the batch's folder in the latest version that contains it, or ``None``."""
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"A batch name takes letters, digits, '.', '_' and '-', not {batch!r}"
            )
        versions = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            self.store.files.children_with(self.path, batch),
        )
        return max(
            (f"{self.path}/{version}/{batch}" for version in versions), default=None
        )

    def has(self, batch: str) -> bool:
        return self.batch_folder(batch) is not None

    def read(
        self, batch: str | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of one batch. Later commits do not affect the result.

        Pass ``schema`` to read columns that are in the files but not in the table schema.
        """
        folder = self.location() if batch is None else self.batch_folder(batch)
        if folder is None:
            raise KeyError(f"{self.path} has no batch {batch}")
        folders = [folder] if self.store.files.exists(folder) else []
        return self.store.scan(folders, schema or self.schema)

    def bind(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, matching columns by name."""
        return df.select(*map(column, self.schema.names)).to(self.schema)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` atomically, matching columns by name."""
        batch = batch or new_batch_name()
        if self.has(batch):
            return
        with self.store.staging() as folder:
            self.bind(df).write.parquet(folder)
            self.commit(folder, batch)

    def commit(self, staging_folder: str, batch: str) -> None:
        """Commit the Parquet files in a staging folder as one batch."""
        self.store.files.publish(staging_folder, f"{self.location()}/{batch}")

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self.rewrite(self.bind(df), batch or new_batch_name())

    def rewrite(self, df: DataFrame, batch: str) -> None:
        """Like :meth:`replace`, but ``df`` must already be typed and may have extra columns."""
        if self.has(batch):
            return
        next_version = int(self.location().rpartition("/v")[2]) + 1
        with self.store.staging() as folder:
            df.write.parquet(f"{folder}/{batch}")
            self.store.files.publish(folder, self._version_folder(next_version))
        if self.store.keep_versions:
            for version in self.versions()[: -self.store.keep_versions]:
                self.store.files.remove_if_own(version)

    def drop_earlier_versions(self) -> list[str]:
        """Delete superseded batches written by this store and return those left by other runs."""
        fs, remaining_batches = self.store.files, []
        for version in self.versions()[:-1]:
            fs.remove_if_own(version)
            for batch in fs.children(version):
                fs.remove_if_own(f"{version}/{batch}")
            remaining_batches += (
                f"{version}/{batch}" for batch in fs.children(version)
            )
        return remaining_batches

    def _version_folder(self, version_no: int) -> str:
        return f"{self.path}/v{version_no:09d}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key and low write amplification.

    Updates are appended to ``log``, and reads keep the highest ``version`` per key. To avoid
    rewriting a large table for every small batch, updates are compacted into the base data only
    once they reach ``merge_at`` times its size and the log has at least ``min_batches`` batches.
    """

    log: BatchTable
    keys: Sequence[str]
    version: str
    merge_at: float = 0.25
    min_batches: int = 2

    def begin_with(self, df: DataFrame) -> None:
        """Write the initial base data, which must have one row per key. Later calls are no-ops."""
        if not self.log.batches():
            self.log.append(df, f"{_BASE_PREFIX}initial")

    def read(self) -> DataFrame:
        df = self.log.read()
        is_compacted = all(
            file.split("/")[-2].startswith(_BASE_PREFIX) for file in df.inputFiles()
        )
        return df if is_compacted else get_latest_records(df, self.keys, self.version)

    def merge_if_due(self) -> None:
        location = self.log.location()
        batches = self.log.batches()
        size = self.log.store.files.size
        base_size = sum(
            size(f"{location}/{name}")
            for name in batches
            if name.startswith(_BASE_PREFIX)
        )
        if (
            len(batches) >= self.min_batches
            and size(location) - base_size >= self.merge_at * base_size
        ):
            self.log.replace(self.read(), _BASE_PREFIX + new_batch_name())
