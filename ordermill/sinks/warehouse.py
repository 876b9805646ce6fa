"""The target warehouse: typed landing tables, tables for excluded rows, and a view layer."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from ordermill.concurrency import run_concurrently
from ordermill.model import DELIVERED_AT, RECORD_NO, TABLES, TableSpec
from ordermill.operators.constraints import INVALID_VALUES_COL, INVALID_VALUES_TYPE
from ordermill.operators.outcomes import OUTCOME_COL
from ordermill.operators.reshape import unpivot_column_metrics, union_with_source
from ordermill.scratch import make_scratch_path
from ordermill.sinks.tables import BatchTable, TableStore, new_batch_name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_declared_constraints(table: TableSpec) -> dict[str, object]:
    """Return the constraint metadata that is stored in the catalog for other tools to read."""
    parent = table.parent
    return {
        "required": table.required,
        "key": list(table.key),
        "unique": list(table.unique),
        "rules": {rule.name: rule.predicate for rule in table.rules},
        "foreign_key": (
            {"table": parent.name, "columns": list(parent.key)} if parent else None
        ),
    }


def build_reject_schema(table: TableSpec) -> StructType:
    """Extend the table schema with delivery metadata, raw invalid values and the reject reason."""
    return (
        table.schema.add(RECORD_NO, LongType())
        .add(DELIVERED_AT, TimestampType())
        .add(INVALID_VALUES_COL, INVALID_VALUES_TYPE)
        .add(OUTCOME_COL, StringType())
    )


class LandingTable(BatchTable):
    """A batch table registered in the Spark catalog for use in SQL queries and views."""

    def __init__(self, store: TableStore, spec: TableSpec, layer: str):
        super().__init__(store, f"landing/{spec.name}", spec.schema)
        self.spec = spec
        self.catalog_name = f"{layer}.{spec.name}"

    def create_if_absent(self) -> None:
        spark = self.store.spark
        if spark.catalog.tableExists(self.catalog_name):
            self._follow_current_version()
            return
        location = self.location()
        self.store.files.make_folder(location)
        constraints = _quote_sql_string(json.dumps(get_declared_constraints(self.spec)))
        spark.sql(
            f"CREATE TABLE {self.catalog_name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(location)} "
            f"TBLPROPERTIES ('ordermill.constraints' = {constraints})"
        )

    def commit(self, staging_folder: str, batch: str) -> None:
        super().commit(staging_folder, batch)
        self.store.spark.catalog.refreshTable(self.catalog_name)

    def rewrite(self, df: DataFrame, batch: str) -> None:
        super().rewrite(df, batch)
        self._follow_current_version()

    def _follow_current_version(self) -> None:
        spark = self.store.spark
        metadata = spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.catalog_name} AS JSON"
        ).first()[0]
        catalog_path = self.store.files.qualified(json.loads(metadata)["location"])
        if catalog_path.rpartition("/")[0] != self.path:
            raise ValueError(
                f"{self.catalog_name} already stands for {catalog_path}; use a prefix"
            )
        location = self.location()
        if catalog_path != location:
            spark.sql(
                f"ALTER TABLE {self.catalog_name} SET LOCATION {_quote_sql_string(location)}"
            )
        spark.catalog.refreshTable(self.catalog_name)


class Warehouse(TableStore):
    """A target folder and its catalog schemas ``<prefix>landing`` and ``<prefix>structured``.

    All state is stored in the folder. :meth:`set_up` registers it with a session, even if that
    session's catalog has no record of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        tables: Sequence[TableSpec] = TABLES,
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A layer prefix takes letters, digits and '_', not {prefix!r}"
            )
        super().__init__(spark, root)
        self.tables = tuple(tables)
        self.prefix = prefix
        self.landing_layer = f"{prefix}landing"
        self.structured_layer = f"{prefix}structured"

    @classmethod
    def temporary(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a warehouse with uniquely named schemas, which remain in a persistent metastore.

        Without ``root``, it starts empty and its files are deleted when the application ends.
        """
        return cls(
            spark,
            root or make_scratch_path(spark, "warehouse"),
            f"tmp_{uuid4().hex[:12]}_",
        )

    def set_up(self) -> Warehouse:
        """Create both schemas and the landing tables if missing. Existing data is not modified."""
        layers = {self.landing_layer: "landing", self.structured_layer: "structured"}
        for layer, folder in layers.items():
            location = _quote_sql_string(f"{self.root}/{folder}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {location}")
        for table in self.tables:
            self.landing(table).create_if_absent()
        return self

    def landing(self, table: TableSpec) -> LandingTable:
        return LandingTable(self, table, self.landing_layer)

    def rejects(self, table: TableSpec) -> BatchTable:
        """Return the table of rows that failed a cleaning rule."""
        return self.table(f"rejects/{table.name}", build_reject_schema(table))

    def quarantine(self, table: TableSpec) -> BatchTable:
        """Return the table of rows that passed cleaning but would violate a constraint."""
        return self.table(f"quarantine/{table.name}", build_reject_schema(table))

    def skipped(self, table: TableSpec) -> BatchTable:
        """Return the table of valid rows that were skipped as duplicate or superseded."""
        return self.table(f"skipped/{table.name}", build_reject_schema(table))

    def recovered(self, table: TableSpec) -> BatchTable:
        """Return the table of previously rejected rows that are ready to load."""
        return self.table(f"recovered/{table.name}", build_reject_schema(table))

    def changes(self, table: TableSpec) -> BatchTable:
        """Return the change log of rows applied by each upsert."""
        return self.table(f"changes/{table.name}", table.schema)

    def in_load_order(self, dfs: Mapping[str, DataFrame]) -> dict[TableSpec, DataFrame]:
        """Re-key ``dfs`` from table name to table spec, with parent tables first."""
        unknown_tables = sorted(set(dfs) - {table.name for table in self.tables})
        if unknown_tables:
            raise ValueError(
                f"The warehouse has no table named {', '.join(unknown_tables)}"
            )
        return {table: dfs[table.name] for table in self.tables if table.name in dfs}

    def append_trusted(
        self, dfs: Mapping[str, DataFrame], batch: str | None = None
    ) -> None:
        """Append rows known to satisfy all constraints, such as data from another warehouse.

        Tables are staged concurrently and then committed with parent tables first.
        """
        batch = batch or new_batch_name()
        pending = {
            table: df
            for table, df in self.set_up().in_load_order(dfs).items()
            if not self.landing(table).has(batch)
        }
        with self.staging() as staging_folder:

            def stage_table(table: TableSpec, df: DataFrame) -> None:
                self.landing(table).bind(df).write.parquet(
                    f"{staging_folder}/{table.name}"
                )

            run_concurrently(self.spark, stage_table, pending)
            for table in pending:
                self.landing(table).commit(f"{staging_folder}/{table.name}", batch)

    def describe(self) -> DataFrame:
        """Return the catalog metadata and non-null count of every landing table column."""
        return union_with_source(
            {table.name: self._describe(table) for table in self.tables}
        )

    def _describe(self, table: TableSpec) -> DataFrame:
        df = self.spark.table(self.landing(table).catalog_name)
        metrics = {
            name: [
                F.lit(position).alias("column_no"),
                F.lit(name in table.required).alias("required"),
                F.count(name).alias("filled_rows"),
            ]
            for position, name in enumerate(df.columns, start=1)
        }
        return df.select(unpivot_column_metrics(metrics))
