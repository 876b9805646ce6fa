"""Streaming results must not depend on arrival order, batch boundaries or restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ordermill.session import BROADCAST_LIMITS
from ordermill.sources.dataset import SCHEMAS, Dataset
from ordermill.streaming import sql
from ordermill.streaming.customers import CustomerDedupJob
from ordermill.streaming.items import ItemViolationCountsJob, ItemOrderJoinJob, arrivals
from ordermill.streaming.orders import OrderUpsertJob, OrderIngestJob
from ordermill.streaming.revenue import DailyMetricsJob, WeeklyTopSkusJob
from tests.support import assert_matches_sql, count_shuffled_rows, settings, stopped_at

NUM_DELIVERIES = 4

# Job name -> (factory taking a target path and the static tables, streaming source tables,
# last table committed, reference SQL for the expected result).
JOBS = {
    "intake": (
        lambda spark, target, data: OrderIngestJob(
            spark, target, data["stored_customers"]
        ),
        ["order_json_lines"],
        "orders",
        sql.STREAM_INGEST_ORDERS,
    ),
    "customers": (
        lambda spark, target, data: CustomerDedupJob(spark, target),
        ["raw_customers"],
        "customers",
        sql.STREAM_DEDUP_CUSTOMERS,
    ),
    "orders": (
        lambda spark, target, data: OrderUpsertJob(spark, target).begin_with(
            data["stored_orders"]
        ),
        ["raw_orders"],
        "orders",
        sql.STREAM_UPSERT_ORDERS,
    ),
    "matches": (
        lambda spark, target, data: ItemOrderJoinJob(spark, target),
        ["raw_order_items", "raw_orders"],
        "matched",
        sql.STREAM_MATCH_ITEMS_TO_ORDERS,
    ),
    "daily": (
        lambda spark, target, data: DailyMetricsJob(
            spark, target, data["stored_orders"]
        ),
        ["stored_order_items"],
        "daily_metrics",
        sql.STREAM_DAILY_METRICS,
    ),
    "ranking": (
        lambda spark, target, data: WeeklyTopSkusJob(
            spark, target, data["stored_order_items"], 3
        ),
        ["stored_orders"],
        "weekly_top_skus",
        f"SELECT * FROM ({sql.STREAM_TOP_SKUS}) WHERE sku_rank <= 3",
    ),
    "faults": (
        lambda spark, target, data: ItemViolationCountsJob(spark, target),
        ["raw_order_items"],
        "fault_counts",
        sql.STREAM_ITEM_FAULT_COUNTS,
    ),
}


def deliver(
    source_dir: str, input_dir: Path, table_names: list[str], delivery_id: int
) -> None:
    """Write a random split of each table, so rows arrive late and duplicates span deliveries."""
    for name in table_names:
        table, rng = pq.read_table(f"{source_dir}/{name}.parquet"), Random(name)
        split = table.filter(
            [rng.randrange(NUM_DELIVERIES) == delivery_id for _ in range(len(table))]
        )
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(split, input_dir / f"{name}.parquet" / f"{delivery_id}.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_with_out_of_order_data_and_restarts(
    spark, odd, odd_dir, tmp_path, name
):
    build_job, source_tables, last_table, reference_sql = JOBS[name]
    input_dir = tmp_path / "inbox"

    def run_job():
        streams = [
            Dataset(spark, str(input_dir)).stream(table, batch_bytes=1)
            for table in source_tables
        ]
        stream_df = arrivals(*streams) if len(streams) > 1 else streams[0]
        return build_job(spark, str(tmp_path / "target"), odd).catch_up(stream_df)

    deliver(odd_dir, input_dir, source_tables, 0)
    run_job()
    deliver(odd_dir, input_dir, source_tables, 1)
    for after_commit in (False, True):
        with stopped_at(f"target/{last_table}/", after_commit):
            run_job()
    for delivery_id in range(2, NUM_DELIVERIES):
        deliver(odd_dir, input_dir, source_tables, delivery_id)
    assert_matches_sql(run_job(), odd_dir, reference_sql)
    assert_matches_sql(run_job(), odd_dir, reference_sql)


@pytest.mark.parametrize("name", ["intake", "matches", "daily", "ranking"])
def test_shuffle_volume_is_bounded_by_batch_size_with_late_row(spark, tmp_path, name):
    batch_size, late_order_id = 100, 0
    source_df = spark.range(50_000).selectExpr(
        *(
            f"id AS {key}"
            for key in ("order_id", "customer_id", "record_no", "file_id")
        ),
        *(
            f"timestamp_seconds(id * 3600) AS {ts_col}"
            for ts_col in ("order_ts", "delivered_at")
        ),
        "'placed' AS status",
        "string(id) AS sku",
        "1 AS line_no",
        "1 AS quantity",
        "2.50 AS unit_price",
        "to_json(named_struct('customer_id', id, 'status', 'placed')) AS line_text",
    )

    def select_table_columns(df, table_name):
        return df.select([c for c in df.columns if c in str(SCHEMAS[table_name])])

    build_job, source_tables, *_ = JOBS[name]
    job = build_job(
        spark,
        str(tmp_path),
        {table: select_table_columns(source_df, table) for table in SCHEMAS},
    )
    for batch_id in range(5):
        input_df = source_df.filter(
            f"order_id DIV {batch_size} = {batch_id} OR order_id = {late_order_id}"
        )
        batch = [select_table_columns(input_df, table) for table in source_tables]
        batch = job.prepare(arrivals(*batch) if len(batch) > 1 else batch[0])
        with settings(spark, dict.fromkeys(BROADCAST_LIMITS, "-1")):
            shuffled_rows = count_shuffled_rows(
                spark, partial(job.write, batch, f"batch-{batch_id}")
            )
        if batch_id == 1:
            baseline_shuffled_rows = shuffled_rows
    assert shuffled_rows <= 1.1 * baseline_shuffled_rows < 40 * batch_size


def test_state_store_defaults_to_rocksdb(spark, odd_dir, tmp_path):
    session = spark.newSession()
    stream_df = Dataset(session, odd_dir).stream("raw_customers")
    CustomerDedupJob(session, str(tmp_path)).catch_up(stream_df)
    assert any(tmp_path.rglob("*.changelog")) and not any(tmp_path.rglob("*.delta"))


def test_streaming_missing_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Dataset(spark, str(tmp_path)).stream(next(iter(SCHEMAS)))
