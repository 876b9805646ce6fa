"""Skew-safe lag and running sums over groups of any size.

A window processes each group in a single task, which fails when one group holds much or all of the
table. Instead, rows are range-partitioned into evenly sized slices and windows run within each
slice. One summary row per slice carries a group's state over to the next slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.scratch import materialize

_SLICE_COL = "_slice"
_POSITION_COL = "_position"
_GLOBAL_GROUP_COL = "_all_rows"
_CARRY_COL = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within their groups. Create instances with :func:`sort_within_groups`."""

    sliced: DataFrame
    keys: tuple[str, ...]

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL, _POSITION_COL, _GLOBAL_GROUP_COL)

    def with_previous(self, output_col: str, columns: Sequence[str]) -> OrderedGroups:
        """Add the previous row's ``columns`` as a struct, which is null on a group's first row."""
        values = F.struct(*columns)
        last_rows = self._last_of_each_slice(self.sliced.withColumn(_CARRY_COL, values))
        previous = F.coalesce(F.lag(values).over(self._window()), F.col(_CARRY_COL))
        return self._carry(last_rows, {output_col: previous})

    def with_running_sums(self, **values: Column) -> OrderedGroups:
        """Add a running sum per group for each named expression. Values must be non-null."""
        sums = F.struct(*(F.sum(value).alias(name) for name, value in values.items()))
        slice_totals = self.sliced.groupBy(_SLICE_COL, *self.keys).agg(
            sums.alias(_CARRY_COL), F.max(_POSITION_COL).alias(_POSITION_COL)
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        cumulative_totals = (
            F.sum(F.col(_CARRY_COL)[name]).over(cross_slice_window).alias(name)
            for name in values
        )
        state = self._last_of_each_slice(slice_totals).withColumn(
            _CARRY_COL, F.struct(*cumulative_totals)
        )

        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.sum(value).over(running_window)
            + F.coalesce(F.col(_CARRY_COL)[name], F.lit(0))
            for name, value in values.items()
        }
        return self._carry(state, running_sums)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COL, *self.keys).orderBy(_POSITION_COL)

    def _last_of_each_slice(self, df: DataFrame) -> DataFrame:
        """Return each slice's final state, since only its last group can span into the next."""
        last_row = F.max_by(F.struct(*self.keys, _CARRY_COL), _POSITION_COL)
        return (
            df.groupBy(_SLICE_COL)
            .agg(last_row.alias("last"))
            .select(_SLICE_COL, "last.*")
        )

    def _carry(self, state: DataFrame, columns: dict[str, Column]) -> OrderedGroups:
        """Compute ``columns`` using the previous slice's state, broadcast at one row per slice."""
        previous_state = F.broadcast(
            state.withColumn(_SLICE_COL, F.col(_SLICE_COL) + 1)
        )
        joined = lookup(self.sliced, previous_state, [_SLICE_COL, *self.keys])
        return replace(self, sliced=joined.withColumns(columns).drop(_CARRY_COL))


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Sort each group by ``order_by``, which must have no ties. Empty ``keys`` means one group.

    The result is materialized because range boundaries are sampled and could differ between
    evaluations. Each boundary comes from an actual row, so no intermediate slice is empty.
    """
    sort_cols = [*keys, *order_by]
    sliced = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                _POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )
    if not keys:
        sliced = sliced.withColumn(_GLOBAL_GROUP_COL, F.lit(True))
        keys = [_GLOBAL_GROUP_COL]
    return OrderedGroups(materialize(sliced, "ordered"), tuple(keys))
