"""Read the shop's tables from a folder of Parquet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from ordermill.model import DELIVERED_AT, RECORD_NO, TABLES, TableSpec
from ordermill.session import configure

LINES_SCHEMA = "file_id bigint, line_no int, line_text string"
TICKETS_SCHEMA = (
    "ticket_id bigint, email string, created_at string, updated_at string, topic string, "
    "message string"
)


def build_feed_schema(table: TableSpec) -> StructType:
    """Build the raw feed schema. Non-key data columns are strings so bad values can be reported."""
    key_columns = table.key + (table.parent.key if table.parent else ())
    schema = StructType().add(RECORD_NO, LongType())
    for column in table.columns:
        schema.add(
            column.name,
            column.data_type if column.name in key_columns else StringType(),
        )
    return schema.add(DELIVERED_AT, TimestampType())


SCHEMAS = {
    **{f"raw_{table.name}": build_feed_schema(table) for table in TABLES},
    **{f"stored_{table.name}": table.schema for table in TABLES},
    "customer_csv_lines": LINES_SCHEMA,
    "order_json_lines": LINES_SCHEMA,
    "support_tickets": TICKETS_SCHEMA,
}


class Dataset:
    """A folder containing one ``<name>.parquet`` file or subfolder per table.

    ``raw_*`` tables are the feeds before cleaning; ``stored_*`` tables hold previously loaded data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def feeds(self) -> dict[str, DataFrame]:
        return {table.name: self[f"raw_{table.name}"] for table in TABLES}

    def stored(self) -> dict[str, DataFrame]:
        return {table.name: self[f"stored_{table.name}"] for table in TABLES}

    def orders_and_items(self) -> tuple[DataFrame, DataFrame]:
        return self["stored_orders"], self["stored_order_items"]

    def stream(self, name: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Stream the table's existing and new files in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(self[name].schema)
        # The file source rejects a single-file path but accepts a glob that matches one file.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
