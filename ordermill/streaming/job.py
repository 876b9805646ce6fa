"""Base class for streaming jobs: output directory, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.scratch import make_scratch_path, working_space
from ordermill.session import STATE_STORE_SETTINGS, set_config_defaults
from ordermill.sinks.tables import BatchTable, TableStore

# Tables that are overwritten on every batch retain this many versions for concurrent readers.
_RETAINED_VERSIONS = 8


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``target``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. That ID identifies
    the batch in every table, so data that was already committed is not written twice.
    Without a target, the job uses a scratch directory and cannot be resumed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str | None):
        output_dir = target or make_scratch_path(spark, "stream")
        self.store = TableStore(spark, output_dir, keep_versions=_RETAINED_VERSIONS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of :meth:`prepare` output to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if it is unset."""
        set_config_defaults(stream_df.sparkSession, STATE_STORE_SETTINGS)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_space(self.store.spark):
            self.write(batch_df, f"batch-{batch_id:09d}")


def is_replay(batch_df: DataFrame, table: BatchTable, batch_name: str) -> bool:
    """Return whether the batch is already committed to ``table``.

    If it is, ``batch_df`` is still evaluated with a no-op write so that Spark saves its state.
    """
    if not table.has(batch_name):
        return False
    batch_df.write.format("noop").mode("append").save()
    return True
