"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime, timezone
from pathlib import Path
from threading import Event
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.filesystem import FileSystem
from ordermill.sources.dataset import SCHEMAS

# Prevents adaptive query execution from coalescing small inputs into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Makes even a small input exceed the advisory partition size, so it is planned like a large one.
SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}


def create_arrow_table(schema: StructType | str, rows: Iterable[Sequence]) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, treating naive datetimes as UTC."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_partial_dataset(data_dir: Path, **partial_tables: Sequence) -> str:
    """Write tables given as a header of column names followed by rows. Omitted columns are null."""
    tables = dict.fromkeys(SCHEMAS, [])
    for name, (header, *rows) in partial_tables.items():
        records = [dict(zip(header.split(), row, strict=True)) for row in rows]
        tables[name] = [
            tuple(map(record.get, SCHEMAS[name].names)) for record in records
        ]
    return write_dataset(data_dir, tables)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting arrays to tuples and timestamps to naive UTC datetimes."""
    return list(
        map(
            _normalize_value,
            zip(*(column.to_pylist() for column in df.toArrow().columns)),
        )
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


def assert_rows_equal(df: DataFrame, *expected: tuple) -> None:
    assert collect_multiset(df) == Counter(map(_normalize_value, expected))


def collect_column(df: DataFrame, column_name: str) -> list:
    return [value for (value,) in collect_rows(df.select(column_name))]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return column_names, list(map(_normalize_value, result.fetchall()))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    column_names, rows = run_sql(data_dir, sql)
    actual = collect_multiset(df)
    expected = Counter(rows)
    assert df.columns == column_names
    assert (
        actual == expected
    ), f"{data_dir}: extra {actual - expected}, missing {expected - actual}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle records its stages write."""
    return _sum_stage_metric(spark, job, "shuffleWriteRecords")


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows its stages read from files."""
    return _sum_stage_metric(spark, job, "inputRecords")


def _sum_stage_metric(
    spark: SparkSession, job: Callable[[], object], metric: str
) -> int:
    """Run ``job`` and sum a metric across its stages.

    In a long session Spark quickly evicts skipped stages from the status store. They ran no
    tasks, so the total is unaffected.
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metric_values = []
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in stage_ids:
        with suppress(Py4JJavaError):
            metric_values.append(getattr(store.lastStageAttempt(stage_id), metric)())
    assert len(stage_ids) - len(metric_values) <= sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    return sum(metric_values)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output mid-stage, once per job.

    Stages get more tasks than there are cores, so some tasks read the original output and the
    rest must read the recomputed output. The block fails unless Spark retried a stage.
    """
    sc = spark.sparkContext
    done = Event()
    disrupted_stages = {}
    tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_output() -> None:
        while not done.wait(0.01):
            for job_id in set(tracker.getActiveJobsIds()) - disrupted_stages.keys():
                for stage in map(tracker.getStageInfo, tracker.getActiveStageIds()):
                    if (
                        0
                        < stage.numCompletedTasks
                        < stage.numTasks - stage.numActiveTasks
                    ):
                        disrupted_stages[job_id] = stage.stageId
                        map_output_tracker.removeOutputsOnHost(host)

    host = sc._jsc.sc().env().blockManager().blockManagerId().host()
    shuffle_settings = {"spark.sql.shuffle.partitions": str(3 * sc.defaultParallelism)}
    with settings(
        spark, {**NO_COALESCE_SETTINGS, **shuffle_settings}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            done.set()
    future.result()
    assert any(
        tracker.getStageInfo(stage_id).currentAttemptId
        for stage_id in disrupted_stages.values()
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def stopped_at(destination: str, after_commit: bool = False) -> Iterator[None]:
    """Simulate a crash at the enclosed job's first commit to a matching path, with no cleanup."""
    original_publish = FileSystem.publish

    def publish_or_crash(fs: FileSystem, staged: str, target: str) -> None:
        should_crash = re.search(destination, target)
        if after_commit or not should_crash:
            original_publish(fs, staged, target)
        if should_crash:
            raise RuntimeError("the process ended")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the process ended"
    ):
        patch.setattr(FileSystem, "publish", publish_or_crash)
        patch.setattr(FileSystem, "remove_if_own", lambda fs, directory: None)
        yield
