"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node merges into the
lowest-ranked node in its neighbourhood, using a new pseudo-random ranking in each iteration. The graph shrinks by a
constant factor each time, so even a long chain needs only O(log n) iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ritornello.operators.joins import lookup_join
from ritornello.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of the undirected edges (`a`, `b`) with its `component`, a member node's id."""
    edges = materialize(_simplify_edges(edges))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_find_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = _relabel(contracted, endpoint, leaders, sample_from=edges)
        edges = materialize(_simplify_edges(contracted))

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for leaders in reversed(leader_mappings):
        components = _relabel(leaders, "component", components, sample_from=leaders)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, so a star graph centred on its lowest id contracts in a single step.
    """
    rank_a, rank_b = (
        xxhash64(lit(seed), endpoint) if seed else col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("offer"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "rank").alias("component"))


def _relabel(
    df: DataFrame, node_col: str, components: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Replace the node ids in `node_col` with their component ids, leaving unmapped nodes unchanged."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labelled = lookup_join(
        df, labels, [node_col], "left", spread_by=df.columns, sample_from=sample_from
    )
    return labelled.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
