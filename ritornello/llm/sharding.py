"""Assign documents to shards by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

Based on Weil et al., "CRUSH" (2006): at each level, every child is scored by a hash of the key and the child's name,
scaled by its weight, and the key is routed to the highest-scoring child. A child is selected in proportion to its
weight, and its score is independent of its siblings. Changing a weight therefore moves keys only between that node and
its siblings, adding a node moves keys only to that node, and no keys move outside the parent's subtree.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from ritornello.operators.ordering import Timelines
from ritornello.sources.files import materialize


@dataclass(frozen=True)
class Node:
    """A node in the storage hierarchy, weighted relative to its siblings. Leaves are shards, named by shard id.

    Weights are explicit, not summed from children: adding a shard to a rack does not change the rack's share of keys
    unless its own weight is increased. A node with weight 0 is drained and receives no keys.
    """

    name: str | int
    weight: float = 1.0
    children: Sequence["Node"] = ()


def build_balanced_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2
) -> list[Node]:
    """Build equally weighted regions and racks. Shards are assigned round-robin, so adding one changes only one rack."""
    n_racks = n_regions * racks_per_region
    if n_shards < n_racks:
        raise ValueError(f"{n_racks} racks need at least as many shards")

    def build_rack(rack_id: int) -> Node:
        return Node(
            f"rack-{rack_id}",
            children=[Node(shard) for shard in range(rack_id, n_shards, n_racks)],
        )

    return [
        Node(f"region-{n}", children=[*map(build_rack, range(n, n_racks, n_regions))])
        for n in range(n_regions)
    ]


def shard_for_key(key: Column | str, tree: Sequence[Node]) -> Column:
    """Return the shard id for `key`. Equal keys map to the same shard, as do all null keys."""
    key_hash = xxhash64(key)

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (log(uniform) / child["weight"]).alias("straw"),
            child["number"].alias("number"),
        )

    selected = lit(0)
    for level in _levels(tree):
        sibling_groups = from_json(
            lit(json.dumps(level)),
            "array<array<struct<name string, weight double, number int>>>",
        )
        selected = array_max(transform(sibling_groups[selected], score_child))["number"]
    return selected


def assign_shards(
    docs: DataFrame, tree: Sequence[Node], key: str = "doc_id"
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's zero-based position within its shard in key order.

    Null keys sort first, and duplicate keys get consecutive slots. All columns are shuffled, so drop unused ones first.
    """
    packed = docs.drop("shard", "slot").select(
        struct("*").alias("document"), col(key).alias("key")
    )
    sharded = packed.withColumns(
        {"shard": shard_for_key("key", tree), "row": monotonically_increasing_id()}
    )
    numbered = Timelines.in_slices(
        materialize(sharded), ["shard"], ["key", "row"]
    ).numbered("slot")
    return numbered.select("document.*", "shard", "slot")


def write_shards(
    docs: DataFrame, tree: Sequence[Node], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Reading a shard's files by name yields rows in slot order.

    Each shard can be written by multiple tasks, so there is no limit on shard size.
    """
    sharded = docs.withColumn("shard", shard_for_key(key, tree))
    sharded.repartitionByRange("shard", key).sortWithinPartitions(
        "shard", key
    ).write.partitionBy("shard").parquet(path)


def _levels(tree: Sequence[Node]) -> list[list[list[dict]]]:
    """Return each level's nodes grouped by parent. `number` indexes into the next level, or is a leaf's shard id."""
    levels, sibling_groups = [], [tree]
    while True:
        sibling_groups = [
            [node for node in group if node.weight > 0] for group in sibling_groups
        ]
        nodes = [node for group in sibling_groups for node in group]
        if not all(sibling_groups) or len({node.name for node in nodes}) < len(nodes):
            raise ValueError(
                "every branch must reach a shard at the same depth, and names must differ within a level"
            )
        is_leaf_level = not any(node.children for node in nodes)
        ids = iter([int(node.name) for node in nodes]) if is_leaf_level else count()
        levels.append(
            [
                [
                    {"name": str(n.name), "weight": n.weight, "number": next(ids)}
                    for n in group
                ]
                for group in sibling_groups
            ]
        )
        if is_leaf_level:
            return levels
        sibling_groups = [node.children for node in nodes]
