"""Connected components by iterative graph contraction.

Implements the local contraction of Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions" (2018). Each iteration merges every node into the node with the lowest
pseudo-random priority within two hops. Paths shrink by a constant factor per iteration regardless
of node ids, and fully contracted components drop out. High-degree nodes only go through
aggregations and skew-safe lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup
from ordermill.scratch import materialize, working_space


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    """Return the distinct undirected edges of a two-column DataFrame, excluding self-loops."""
    endpoints = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = endpoints.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(edges.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative: the node with the lowest hash within two hops."""
    directed_edges = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
                F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
            )
        )
    )
    min_hash_node = F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias(
        "leader"
    )
    candidates = directed_edges.select(
        "node", F.explode(F.array("node", "neighbour")).alias("leader")
    )
    one_hop = (
        candidates.groupBy("node")
        .agg(min_hash_node)
        .withColumnRenamed("node", "neighbour")
    )
    two_hop = (
        lookup(directed_edges, one_hop, ["neighbour"], "inner")
        .groupBy("node")
        .agg(min_hash_node)
    )
    return materialize(two_hop, "leaders")


def _map_to_representatives(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    joined = lookup(df, representatives.toDF(node_col, "_leader"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def find_component_representatives(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's representative, ``leader``."""
    with working_space(input_edges.sparkSession) as materialize_result:
        mappings = []
        edges = _normalize_edges(input_edges)
        while not edges.isEmpty():
            mapping = _choose_representatives(edges, seed=len(mappings))
            mappings.append(mapping)
            edges = _normalize_edges(
                _map_to_representatives(
                    _map_to_representatives(edges, "a", mapping), "b", mapping
                )
            )

        roots = mappings.pop() if mappings else edges.toDF("node", "leader")
        for mapping in reversed(mappings):
            roots = _map_to_representatives(mapping, "leader", roots)
        return materialize_result(roots, "components")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign distinct ``nodes`` (one column) to components based on ``edges`` (two columns).

    Adds ``cluster_id``, the minimum node id in the component, and ``cluster_size``.
    """
    roots = find_component_representatives(edges)
    clusters = roots.groupBy("leader").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )

    (node_col,) = nodes.columns
    assignments = lookup(roots, clusters, ["leader"], "inner").withColumnRenamed(
        "node", node_col
    )
    return nodes.join(assignments, node_col, "left").select(
        node_col,
        F.coalesce("cluster_id", node_col).alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
