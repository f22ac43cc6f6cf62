"""Shared helpers for the two similarity joins: clustering and link counting without materializing pairs.

Exact duplicates are first merged into one *node*, identified by their minimum id. Nodes to be compared are partitioned
into blocks, and each pair of blocks forms a *tile* small enough for one task. A tile's links can be quadratic in its
size, so they are not emitted. Instead, it emits one row per linked node, with the node's link count and the minimum
node of its connected component within the tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from ritornello.operators.graph import connected_components
from ritornello.operators.joins import lookup_join
from ritornello.sources.files import materialize

TILE_LINKS_SCHEMA = "node bigint, links bigint, root bigint"


def reduce_tile_links(
    nodes: np.ndarray, copy_counts: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Reduce a tile's links to `TILE_LINKS_SCHEMA` rows, weighting each link by the neighbor's number of copies.

    The rows of `adjacency` map to the first nodes and its columns to the last. Each link must appear only once.
    """
    column_offset = len(nodes) - adjacency.shape[1]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.argsort(np.argsort(nodes))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbors = column_offset + np.flatnonzero(adjacency[row])
        link_counts[row] += copy_counts[neighbors].sum()
        link_counts[neighbors] += copy_counts[row]
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[roots[neighbors]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table(
        {"node": nodes, "links": link_counts, "root": np.sort(nodes)[roots]}
    ).filter(link_counts > 0)


def with_clusters(df: DataFrame, nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Add `n_links`, the number of directly linked rows, and `class_id`, the minimum id in the connected component.

    `df` has `id` and `digest` columns. `nodes` maps each `digest` to its `node` and number of `copies`, and
    `tile_links` holds the `TILE_LINKS_SCHEMA` rows of all tiles.
    """
    tile_links = materialize(tile_links)
    components = materialize(
        connected_components(
            tile_links.select(col("node").alias("a"), col("root").alias("b"))
        )
    )
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = lookup_join(components, cluster_ids, ["component"], spread_by=["node"])
    node_links = (
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "node")
    )
    n_links = col("copies") - 1 + zeroifnull("links")
    class_id = coalesce("class_id", "node")
    digest_links = nodes.join(node_links, "node", "left").select(
        "digest", n_links.alias("n_links"), class_id.alias("class_id")
    )
    joined = lookup_join(
        df,
        materialize(digest_links.where(col("n_links") > 0)),
        ["digest"],
        "left",
        spread_by=["id"],
    )
    return joined.withColumns(
        {"n_links": zeroifnull("n_links"), "class_id": coalesce("class_id", "id")}
    )
