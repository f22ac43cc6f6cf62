"""Exact search for near-duplicate embeddings using dual-tree traversal of cover trees.

Each label has a tree of nested balls whose radii halve at each level. The upper levels are DataFrames: a *cell* too
large for one task is split around sampled centres, and cell pairs are expanded with joins and pruned by their covering
radii. Below that, each block of vectors has its own `CoverTree`, and tasks traverse the remaining block pairs.
Sampling only affects the tree's shape; every radius is computed over all vectors, so no link is missed.

Pruning relies on clustered data. Uniformly distributed high-dimensional vectors require comparing all block pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ritornello.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    chord_distance,
    find_close_pairs,
)
from ritornello.llm.links import TILE_LINKS_SCHEMA, reduce_tile_links, with_clusters
from ritornello.llm.texts import to_list_array
from ritornello.operators.joins import lookup_join
from ritornello.sources.files import materialize

_FAN_OUT, _SAMPLE_PER_CHILD = 32, 8
_MIN_RADIUS = 1 / 64
_TREE_SCHEMA = (
    "cell bigint, block bigint, place bigint, node bigint, copies bigint, unit array<double>, "
    "parents array<bigint>, radii array<double>"
)


@dataclass(frozen=True)
class CosineRules:
    """Vectors are linked if their cosine similarity, in double precision, is at least `threshold`."""

    threshold: float = 0.98
    block_vectors: int = 4096
    """Approximate number of vectors per block. A task holds two blocks at a time. Does not affect the result."""

    def __post_init__(self) -> None:
        if not (-1 <= self.threshold <= 1 and self.block_vectors >= 1):
            raise ValueError(
                "the threshold must be a cosine, and block_vectors positive"
            )


def cluster_embeddings(
    embeddings_df: DataFrame, rules: CosineRules = CosineRules()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links` (the number of other vectors linked to it), `component_id` (the lowest
    id in its component) and `kept`.

    An `embedding` is only compared with others of the same `label` and dimension. It has no links if it is unlabelled,
    null, empty or all zeros, or contains a null, NaN or infinity. Identical vectors are always linked. Rows with a null
    id are ignored, and duplicate ids resolve to the valid vector with the lowest digest.
    """
    vectors_df = materialize(_prepare_embeddings(embeddings_df))
    nodes_df = materialize(
        vectors_df.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first(struct("cell", "unit")).alias("point"),
        )
        .select("digest", "node", "copies", "point.*")
    )

    def traverse_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(
            tile.sort_by([("is_second", "ascending"), ("place", "ascending")]),
            rules.threshold,
        )

    tiles_df = _build_tiles(*_build_upper_levels(nodes_df.drop("digest"), rules), rules)
    clustered_df = with_clusters(
        vectors_df,
        nodes_df,
        tiles_df.groupBy("first", "second").applyInArrow(
            traverse_tile, TILE_LINKS_SCHEMA
        ),
    )
    return clustered_df.select(
        col("id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        (col("id") == col("class_id")).alias("kept"),
    )


def _prepare_embeddings(embeddings_df: DataFrame) -> DataFrame:
    """Return each `id` with its `unit` vector, `digest` of vector and label, and root `cell` (all null if invalid)."""
    vector = col("embedding").cast("array<double>")
    max_abs = array_max(transform(vector, lambda x: F.abs(x)))
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    scaled_df = embeddings_df.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint").alias("id"),
        "label",
        when(
            col("label").isNotNull() & is_finite & (max_abs > 0),
            _divide_vector(vector, max_abs),
        ).alias("scaled"),
    )
    hashes = (xxhash64(lit(seed), "label", "scaled") for seed in range(2))
    point = struct(
        concat_ws(" ", *hashes).alias("digest"),
        xxhash64("label", size("scaled")).alias("cell"),
        _divide_vector(col("scaled"), _l2_norm(col("scaled"))).alias("unit"),
    )
    valid_point = when(col("scaled").isNotNull(), point)
    return (
        scaled_df.groupBy("id")
        .agg(F.min(valid_point).alias("point"))
        .select("id", "point.*")
    )


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda x, y: x / y)


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(a: Column | str, b: Column | str) -> Column:
    return _l2_norm(zip_with(a, b, lambda x, y: x - y))


def _build_upper_levels(
    points_df: DataFrame, rules: CosineRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the points with their leaf `cell`, those cells with their `size`, and nearby (`cell`, `other`) pairs."""
    max_distance = float(chord_distance(rules.threshold)) + ROUNDING_TOLERANCE
    centre = min_by("unit", "node").alias("centre")
    cells_df = materialize(
        points_df.groupBy("cell").agg(count("*").alias("size"), centre)
    )
    pairs_df = cells_df.select("cell", col("cell").alias("other"))
    radius = 1.0
    while (
        radius >= max(max_distance / 2, _MIN_RADIUS)
        and not cells_df.where(col("size") > rules.block_vectors).isEmpty()
    ):
        points_df, cells_df = _split_cells(points_df, cells_df, radius, rules)
        pairs_df = materialize(_expand_cell_pairs(pairs_df, cells_df, max_distance))
        radius = radius / 2
    return points_df, cells_df, pairs_df


def _split_cells(
    points_df: DataFrame, cells_df: DataFrame, radius: float, rules: CosineRules
) -> tuple[DataFrame, DataFrame]:
    """Build the next tree level. Each cell keeps its centre; oversized cells add centres more than `radius` apart."""
    is_oversized = col("size") > rules.block_vectors
    max_children = least(ceil(2 * col("size") / rules.block_vectors), lit(_FAN_OUT))
    sample_key = pmod(xxhash64("cell", "node"), "size")
    samples_df = (
        lookup_join(
            points_df,
            cells_df.where(is_oversized).select("cell", "size"),
            ["cell"],
            spread_by=["node"],
        )
        .where(sample_key < max_children * _SAMPLE_PER_CHILD)
        .groupBy("cell")
        .agg(
            array_sort(collect_list(struct(sample_key, "unit")))["unit"].alias("sample")
        )
    )

    def maybe_add_centre(acc: Column, candidate: Column) -> Column:
        is_new_centre = (size(acc) < max_children) & forall(
            acc, lambda centre: _euclidean_distance(centre, candidate) > radius
        )
        return when(is_new_centre, array_append(acc, candidate)).otherwise(acc)

    centres = aggregate(coalesce("sample", array()), array("centre"), maybe_add_centre)
    centres_df = materialize(
        cells_df.join(samples_df, "cell", "left").select("cell", centres.alias("net"))
    )
    distances = transform(
        "net",
        lambda c, i: struct(
            _euclidean_distance(c, "unit").alias("distance"), i.alias("child")
        ),
    )
    points_df = materialize(
        lookup_join(points_df, centres_df, ["cell"], spread_by=["node"])
        .withColumn("nearest", array_min(distances))
        .select(
            "node",
            "copies",
            "unit",
            "nearest.distance",
            xxhash64("cell", "nearest.child").alias("cell"),
        )
    )
    children_df = centres_df.select(
        col("cell").alias("parent"), posexplode("net").alias("child", "centre")
    )
    cell_stats_df = points_df.groupBy("cell").agg(
        count("*").alias("size"), F.max("distance").alias("radius")
    )
    return points_df, materialize(
        children_df.withColumn("cell", xxhash64("parent", "child")).join(
            cell_stats_df, "cell"
        )
    )


def _expand_cell_pairs(
    pairs_df: DataFrame, cells_df: DataFrame, max_distance: float
) -> DataFrame:
    """Expand cell pairs into child pairs, keeping those whose balls are within `max_distance` of each other."""
    for side in ("cell", "other"):
        balls_df = cells_df.select(
            col("parent").alias(side),
            struct("cell", "centre", "radius").alias(f"{side}_ball"),
        )
        pairs_df = pairs_df.join(balls_df, side)
    a, b = col("cell_ball"), col("other_ball")
    candidates_df = pairs_df.where(
        _euclidean_distance(a["centre"], b["centre"])
        <= a["radius"] + b["radius"] + max_distance
    )
    return candidates_df.select(a["cell"].alias("cell"), b["cell"].alias("other"))


def _build_tiles(
    points_df: DataFrame, cells_df: DataFrame, pairs_df: DataFrame, rules: CosineRules
) -> DataFrame:
    """Replicate each block's tree to all of its tiles (`first`, `second`). Oversized cells span multiple blocks."""
    block_counts_df = cells_df.select(
        "cell", ceil(col("size") / rules.block_vectors).alias("blocks")
    )
    partitioned_df = lookup_join(
        points_df, block_counts_df, ["cell"], spread_by=["node"]
    ).select(
        "cell",
        pmod(xxhash64("node"), "blocks").alias("block"),
        "node",
        "copies",
        "unit",
    )
    trees_df = partitioned_df.groupBy("cell", "block").applyInArrow(
        _build_block_tree, _TREE_SCHEMA
    )
    other_block = explode(sequence(lit(0), col("blocks") - 1)).alias("other_block")
    neighbours_df = materialize(
        pairs_df.join(
            block_counts_df.select(col("cell").alias("other"), other_block), "other"
        )
    )
    block_key = concat_ws("/", "cell", "block")
    other_key = concat_ws("/", "other", "other_block")
    return lookup_join(
        trees_df, neighbours_df, ["cell"], spread_by=["node"], sample_from=points_df
    ).select(
        least(block_key, other_key).alias("first"),
        greatest(block_key, other_key).alias("second"),
        (block_key > other_key).alias("is_second"),
        *trees_df.drop("cell", "block").columns,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["unit"]).to_numpy().reshape(len(table), -1)


def _build_block_tree(block: pa.Table) -> pa.Table:
    """Build and serialize a block's cover tree. Each row stores its point's position and the nodes centred on it."""
    tree, order = CoverTree.build(_to_matrix(block))
    node_counts = np.bincount(tree.centres)
    tree_columns = {
        "place": np.arange(len(block)),
        "parents": to_list_array(tree.parents, node_counts),
        "radii": to_list_array(tree.radii, node_counts),
    }
    return pa.table(
        {name: block[name].take(order) for name in block.column_names} | tree_columns
    )


def _deserialize_tree(block: pa.Table) -> CoverTree:
    parents, radii = (
        pc.list_flatten(block[name]).to_numpy() for name in ("parents", "radii")
    )
    return CoverTree(
        _to_matrix(block),
        parents,
        radii,
        pc.list_parent_indices(block["radii"]).to_numpy(),
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    first_block_size = len(tile) - int(tile["is_second"].to_numpy().sum())
    first_tree = _deserialize_tree(tile[:first_block_size])
    if first_block_size == len(tile):
        adjacency = np.triu(find_close_pairs(first_tree, first_tree, threshold)[0], 1)
    else:
        adjacency = find_close_pairs(
            first_tree, _deserialize_tree(tile[first_block_size:]), threshold
        )[0]
    return reduce_tile_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), adjacency
    )
