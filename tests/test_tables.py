"""Tests for atomic, idempotent writes to batch tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermill.filesystem import FileSystem
from ordermill.sinks.tables import KeyedTable, TableStore
from tests.support import collect_multiset, create_df, collect_rows

SCHEMA = "id bigint, version int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_append_resolves_columns_by_name_and_is_idempotent(spark, store):
    table = store.table("t", SCHEMA)
    assert collect_rows(table.read()) == []
    for _ in range(2):
        table.append(
            create_df(spark, "extra string, version int, id int", [("x", 2, 1)]),
            "first",
        )
    table.append(create_df(spark, SCHEMA, []))
    assert collect_rows(table.read()) == [(1, 2)]


@pytest.mark.parametrize("operation", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, store, operation):
    table = store.table("t", SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, 1)]))
    failing_df = spark.range(8).withColumn(
        "version", F.expr("if(id < 7, 1, raise_error('lost'))")
    )
    with pytest.raises(PySparkException):
        getattr(table, operation)(failing_df, "second")
    assert collect_rows(table.read()) == [(1, 1)]
    assert not table.has("second")


def test_read_returns_snapshot_isolated_from_later_writes(spark, store):
    table = store.table("t", SCHEMA)
    table.append(create_df(spark, SCHEMA, [(1, 1)]), "first")
    snapshot_df = table.read()
    table.append(create_df(spark, SCHEMA, [(2, 1)]))
    table.replace(table.read().withColumn("version", F.lit(2)))
    assert collect_rows(snapshot_df) == [(1, 1)]
    assert sorted(collect_rows(table.read())) == [(1, 2), (2, 2)]
    assert table.has("first")


def test_retention_only_deletes_versions_from_current_run(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(1, 1)])
    TableStore(spark, str(tmp_path)).table("t", SCHEMA).replace(df, "earlier-run")
    table = TableStore(spark, str(tmp_path), keep_versions=2).table("t", SCHEMA)
    for batch in "abcd":
        table.replace(df, batch)
    assert list(filter(table.has, ["earlier-run", *"abcd"])) == [
        "earlier-run",
        "c",
        "d",
    ]


def test_unowned_directories_are_not_moved_or_deleted(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    fs.remove_if_own(str(tmp_path))
    with pytest.raises(ValueError, match="not staged"):
        fs.publish(str(tmp_path), f"{tmp_path}-moved")
    assert tmp_path.exists()


@pytest.mark.parametrize("batch", ["../up", "_hidden", "a*"])
def test_append_rejects_unsafe_batch_names(spark, store, batch):
    with pytest.raises(ValueError, match="batch name"):
        store.table("t", SCHEMA).append(create_df(spark, SCHEMA, []), batch)


def test_updates_are_compacted_once_size_threshold_is_reached(spark, store):
    def create_versioned_df(num_rows, version):
        return spark.range(num_rows, numPartitions=1).withColumn(
            "version", F.lit(version)
        )

    table = KeyedTable(store.table("t", SCHEMA), ["id"], "version")
    table.begin_with(create_versioned_df(9000, None))
    for num_rows, version, expected_batches in ((1, 5, 2), (2, 4, 3), (6000, 3, 1)):
        table.log.append(create_versioned_df(num_rows, version))
        table.merge_if_due()
        assert (len(table.log.batches()), table.read().count()) == (
            expected_batches,
            9000,
        )
    assert collect_multiset(table.log.read().select("version")) == {
        (5,): 1,
        (4,): 1,
        (3,): 5998,
        (None,): 3000,
    }
