"""Prune a large table to the rows relevant to a batch before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.session import fits_one_partition

# Above this limit the closest ranges are merged, which keeps the scan filter short and can only widen it.
_MAX_RANGES = 16


@dataclass(frozen=True)
class KeyRangeSummary:
    """The ``keys`` of materialized ``rows`` and the value ranges of their integer ``position`` column."""

    rows: DataFrame
    keys: Sequence[str]
    position: str

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """A few ranges covering all positions, so one late-arriving row does not force a full scan.

        Positions are binned by the logarithm of their distance from the median, which bounds the
        number of bins at any scale. The overall range is then split at the widest gaps between bins.
        """
        position = F.col(self.position)
        median = self.rows.agg(
            F.percentile_approx(position.cast("double"), 0.5, 100)
        ).scalar()
        bin_id = F.floor(8 * F.asinh(position - median)).alias("scale")
        binned = self.rows.select(position, bin_id).dropna().groupBy("scale")
        bins = sorted(
            row[1:] for row in binned.agg(F.min(position), F.max(position)).collect()
        )
        gaps = [(prev_bin[1], next_bin[0]) for prev_bin, next_bin in pairwise(bins)]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        bounds = (
            [bins[0][0], *(bound for gap in widest_gaps for bound in gap), bins[-1][1]]
            if bins
            else []
        )
        return list(zip(bounds[::2], bounds[1::2]))

    def overlaps(self, min_col: str, max_col: str, margin: int = 0) -> Column:
        """Return a predicate for whether ``[min_col, max_col]`` overlaps any range padded by ``margin``."""
        conditions = (
            (F.col(max_col) >= lower - margin) & (F.col(min_col) <= upper + margin)
            for lower, upper in self.ranges
        )
        return reduce(or_, conditions, F.lit(False))

    @cached_property
    def _distinct_keys(self) -> DataFrame:
        return broadcast_if_small(self.rows.select(*self.keys).distinct())

    def narrow(self, table: DataFrame, range_col: str, margin: int = 0) -> DataFrame:
        """Semi-join ``table`` on the keys, applying a range filter first to enable data skipping."""
        in_range = table.filter(self.overlaps(range_col, range_col, margin))
        return lookup(in_range, self._distinct_keys, self.keys, "left_semi")


def get_candidate_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return lookup ``keys`` from ``table``: all those shared with ``batch``, and possibly others.

    A large table is reduced to the shared keys, and an integer first key lets the scan skip data
    outside the batch's ranges. If the batch's keys are small enough to broadcast, the table is never
    shuffled. If the shared keys are small enough to broadcast, the batch's rows avoid a shuffle too.
    """
    table_keys = table.select(*keys)
    range_col = keys[0]
    if fits_one_partition(table):
        return table_keys
    batch_keys = broadcast_if_small(batch.select(*keys).distinct())
    if isinstance(batch_keys.schema[range_col].dataType, IntegralType):
        table_keys = table_keys.filter(
            KeyRangeSummary(batch_keys, keys, range_col).overlaps(range_col, range_col)
        )
    return broadcast_if_small(table_keys.join(batch_keys, list(keys), "left_semi"))
