"""Spark session settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Defaults for any session that runs the jobs. They affect query plans, never results.
JOB_SETTINGS = {
    # Joins rely on AQE to handle hot keys. By default it won't split a skewed partition if that
    # adds a shuffle, which is a poor trade-off once one key accounts for a third of the rows.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The JVM won't JIT-compile methods above this size, and long rule chains come close to it.
    # Above it, Spark skips whole-stage codegen, running about twice as fast as interpreted code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let partitioned writes with few outputs keep one file open per output to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Static size estimates use compressed file sizes and ignore exploded arrays, so they can be 100x
# too low. Except for tiny inputs, broadcast only on the basis of runtime shuffle statistics.
BROADCAST_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# Only for sessions this library creates: these configs are either static or up to the owner.
START_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One load overflows the default 100-class cache, forcing the next batch to recompile.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state has one row per customer, which is too large for the default on-heap state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def set_config_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings and broadcast limits without overriding existing configuration."""
    set_config_defaults(spark, JOB_SETTINGS)
    if all(spark.conf.get(key, None) is None for key in BROADCAST_LIMITS):
        set_config_defaults(spark, BROADCAST_LIMITS)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_config_bytes(spark: SparkSession, key: str) -> int:
    size = spark.conf.get(key)
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int, max_bytes: int) -> Iterator[None]:
    """Temporarily use at least ``partitions`` shuffle partitions and cap tasks near ``max_bytes``.

    Use for stages that fan out rows or whose data is much larger in memory than compressed. The
    overrides also apply to other threads sharing the session, but do not affect their results.
    """
    size_keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )
    overrides = {
        key: min(max_bytes, _get_config_bytes(spark, key)) for key in size_keys
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        partitions, get_shuffle_partitions(spark)
    )
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory partition size in bytes."""
    return _get_config_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``; at least ``sys.maxsize`` if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def fits_one_partition(df: DataFrame) -> bool:
    """Return whether the estimated source size of ``df`` is within the target partition size."""
    return estimate_source_bytes(df) <= get_target_partition_bytes(df.sparkSession)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one given to spark-submit."""
    session_settings = {**START_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("ordermill").config(map=session_settings)
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
