"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.reshape import union_with_source
from ordermill.scratch import materialize
from ordermill.session import get_shuffle_partitions

# Per-row overhead in a broadcast hash table, in bytes.
_ROW_OVERHEAD = 96


def broadcast_if_small(df: DataFrame, max_bytes: int = 128 * 2**20) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its size is at most ``max_bytes``.

    Intended for dimension tables, such as products, that are usually far smaller than the other
    side of the join. Adaptive query execution (AQE) would also broadcast them, but only after
    shuffling the large side.
    """
    df = materialize(df, "lookup")
    (size_bytes,) = df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD)
    ).first()
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have one row per key.

    AQE splits a skewed partition across tasks only if both sides of the join have their own
    shuffle. A table just aggregated by the join key would skip that shuffle, disabling the skew
    optimization. Null-safe equality partitions by expressions derived from the key, which forces
    the shuffle. A table measured to be small is still broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    unique: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``.

    Null keys never match. Lookup keys are deduplicated to prevent join fan-out; set ``unique``
    to skip that step when they are known to be unique.
    """
    lookup_keys = lookup_df.select(*keys).dropna()
    if not unique:
        lookup_keys = lookup_keys.distinct()
    joined = lookup(df, lookup_keys.withColumn(flag_col, F.lit(True)), keys)
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 256
) -> DataFrame:
    """Perform a salted inner join that handles key skew on both sides.

    AQE detects skew from a join's input size, not its output size. This splits each side of a hot
    key into salt buckets of about ``tile`` rows, gives every pair of left and right buckets its own
    join key, and distributes the pairs over a fixed number of partitions.
    """
    sides = {"_left": left, "_right": right}
    all_keys = union_with_source(
        {side: df.select(*keys) for side, df in sides.items()}, "_side"
    )
    bucket_counts = (
        F.ceil(F.count_if(F.col("_side") == side) / tile).alias(side) for side in sides
    )
    skewed_keys = (
        all_keys.groupBy(*keys).agg(*bucket_counts).filter("_left > 1 OR _right > 1")
    )
    skew_lookup = broadcast_if_small(skewed_keys)

    def salt_and_repartition(side: str, other_side: str) -> DataFrame:
        df = sides[side].dropna(subset=list(keys))
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(side, F.lit(1)))
        other_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(other_side, F.lit(1)) - 1)
        )
        joined = df.join(skew_lookup, list(keys), "left").filter(
            f"{other_side} IS DISTINCT FROM 0"
        )
        salted = joined.withColumn(side, salt).withColumn(other_side, other_salts)
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *sides
        )

    pairs = salt_and_repartition("_left", "_right").join(
        salt_and_repartition("_right", "_left").hint("merge"), [*keys, *sides]
    )
    return pairs.drop(*sides)
