"""Strict load: one invalid row aborts the append to its table and to all subsequent tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.concurrency import run_concurrently
from ordermill.model import TableSpec
from ordermill.operators.constraints import (
    conform_to_schema,
    build_violation_conditions,
)
from ordermill.operators.joins import flag_matches
from ordermill.operators.outcomes import get_clean_rows
from ordermill.operators.reshape import column, create_single_row_df, union_all
from ordermill.sinks.split import write_report
from ordermill.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


class AuditResult(NamedTuple):
    """A batch's total row count, invalid row count and violation count per failed constraint."""

    batch_rows: int
    bad_rows: int
    failures: Mapping[str, int]


@dataclass(frozen=True)
class TableLoadResult:
    """The result of loading a batch into one table."""

    table_name: str
    audit: AuditResult
    appended: bool
    rows_after: int


class ConstraintViolationError(RuntimeError):
    """Raised when rows in a strict load violate a constraint."""


def _flag_violations(
    df: DataFrame, table: TableSpec, combined_dfs: Mapping[TableSpec, DataFrame]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the flagged rows and a SQL condition for each violation except duplicate keys."""
    violations = {
        f"{kind}: {name}": condition
        for kind, conditions in build_violation_conditions(table).items()
        for name, condition in conditions.items()
    }
    for name in table.unique:
        duplicates_df = combined_dfs[table].groupBy(name).count().filter("count > 1")
        df = flag_matches(df, duplicates_df, [name], f"_repeated_{name}", unique=True)
        violations[f"duplicate_{name}"] = f"_repeated_{name}"
    if table.parent:
        df = flag_matches(
            df, combined_dfs[table.parent], table.parent.key, "_has_parent"
        )
        fk_not_null = (f"{name} IS NOT NULL" for name in table.parent.key)
        violations["missing_parent"] = " AND ".join([*fk_not_null, "NOT _has_parent"])
    return df, violations


def _audit_batch(
    df: DataFrame,
    table: TableSpec,
    existing_df: DataFrame,
    combined_dfs: Mapping[TableSpec, DataFrame],
) -> AuditResult:
    """Count a batch's violations, aggregating by key first to also detect duplicate keys.

    ``combined_dfs`` holds the union of the existing and incoming rows of each table.
    """
    df, violations = _flag_violations(df, table, combined_dfs)
    conditions = {
        "brought": "true",
        "faulty": " OR ".join(violations.values()),
        **violations,
    }
    flags_df = df.selectExpr(
        *table.key, *(f"{sql} AS `{name}`" for name, sql in conditions.items())
    )
    is_duplicate_key = F.expr(f"count({', '.join(table.key)}) > 1 AS repeated")
    key_counts_df = (
        union_all([flags_df, existing_df.select(*table.key)])
        .groupBy(*table.key)
        .agg(
            is_duplicate_key,
            *(F.expr(f"count_if(`{name}`) AS `{name}`") for name in conditions),
        )
    )
    totals_df = key_counts_df.selectExpr(
        "sum(brought) AS batch_rows",
        "sum(if(repeated, brought, faulty)) AS bad_rows",
        "sum(if(repeated, brought, 0)) AS duplicate_key",
        *(f"sum(`{name}`) AS `{name}`" for name in violations),
    )
    counts = {
        name: count for name, count in totals_df.first().asDict().items() if count
    }
    return AuditResult(counts.pop("batch_rows", 0), counts.pop("bad_rows", 0), counts)


def _stage_and_audit(
    warehouse: Warehouse, incoming_dfs: Mapping[TableSpec, DataFrame], staging_dir: str
) -> dict[TableSpec, AuditResult]:
    def stage_table(table: TableSpec, df: DataFrame) -> DataFrame:
        return write_report(
            conform_to_schema(get_clean_rows(df), table), f"{staging_dir}/{table.name}"
        )

    staged_dfs = run_concurrently(warehouse.spark, stage_table, incoming_dfs)
    existing_dfs = {
        table: warehouse.landing(table).read() for table in warehouse.tables
    }
    combined_dfs = existing_dfs | {
        table: union_all([existing_dfs[table], staged_dfs[table]])
        for table in staged_dfs
    }
    return run_concurrently(
        warehouse.spark,
        lambda table, df: _audit_batch(df, table, existing_dfs[table], combined_dfs),
        staged_dfs,
    )


def load_strict(
    warehouse: Warehouse, dfs: Mapping[str, DataFrame], batch: str
) -> list[TableLoadResult]:
    """Append each table's clean rows atomically, parents first, until a table fails validation.

    Uses write-audit-publish: rows are staged, audited as written and committed by a rename, so
    the committed data is exactly what was validated. All tables are audited before any append, so
    one run reports all violations. Tables that already contain the batch are skipped.
    """
    incoming_dfs = {
        table: df
        for table, df in warehouse.set_up().in_load_order(dfs).items()
        if not warehouse.landing(table).has(batch)
    }
    results: list[TableLoadResult] = []
    with warehouse.staging() as staging_dir:
        for table, audit in _stage_and_audit(
            warehouse, incoming_dfs, staging_dir
        ).items():
            landing = warehouse.landing(table)
            should_append = not audit.bad_rows and all(
                result.appended for result in results
            )
            if should_append:
                landing.commit(f"{staging_dir}/{table.name}", batch)
            else:
                log.warning(
                    "%s refused: %s",
                    table.name,
                    audit.failures or "a parent was refused",
                )
            results.append(
                TableLoadResult(
                    table.name, audit, should_append, landing.read().count()
                )
            )
    return results


def raise_on_violations(results: Sequence[TableLoadResult]) -> None:
    failures = {
        result.table_name: result.audit.failures
        for result in results
        if result.audit.failures
    }
    if failures:
        raise ConstraintViolationError(f"Rows break these constraints: {failures}")


def load_results_to_df(
    spark: SparkSession, results: Sequence[TableLoadResult]
) -> DataFrame:
    """Convert load results to a DataFrame with one row per table."""
    df = union_all(
        create_single_row_df(
            spark,
            table_name=result.table_name,
            batch_rows=result.audit.batch_rows,
            bad_rows=result.audit.bad_rows,
            appended=result.appended,
            rows_after=result.rows_after,
        )
        for result in results
    )
    count_cols = ("batch_rows", "bad_rows", "rows_after")
    return df.withColumns({name: column(name).cast("bigint") for name in count_cols})
