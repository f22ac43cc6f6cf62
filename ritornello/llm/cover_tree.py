"""A cover tree over a block of unit vectors, and a dual-tree traversal that finds close pairs between two trees.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Each node is a ball centred on one
of the points. Its children cover it with balls of half the radius, whose centres are separated by more than that half
radius. The first child shares its parent's centre, so the levels are nested. Levels without a split are skipped.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Distances derived from cosines are imprecise near zero. Pruning adds this tolerance; links use the cosine directly.
ROUNDING_TOLERANCE = 1e-6

# Nodes with at most this many points are split directly into leaves.
_SMALL_NODE_SIZE = 16
_CENTRE_BATCH_SIZE = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed tree storing each node's parent, covering radius and centre point index in depth-first order.

    Points are stored in traversal order. Each leaf is a single point.
    """

    points: np.ndarray
    parents: np.ndarray
    radii: np.ndarray
    centres: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from one or more points. Return the tree and the permutation applied to the points."""
        nodes, order = [], []
        stack = [(-1, np.arange(len(points)))]
        while stack:
            parent, members = stack.pop()
            radius = (
                float(chord_distance(points[members] @ points[members[0]]).max())
                if len(members) > 1
                else 0.0
            )
            nodes.append((parent, radius, len(order)))
            if len(members) == 1:
                order.append(members[0])
            else:
                stack += [
                    (len(nodes) - 1, child)
                    for child in reversed(_split_node(points, members, radius))
                ]
        return cls(points[order], *map(np.array, zip(*nodes))), np.array(order)

    @cached_property
    def children(self) -> list[np.ndarray]:
        by_parent = np.argsort(self.parents, kind="stable")
        return np.split(
            by_parent,
            np.searchsorted(self.parents[by_parent], np.arange(len(by_parent))),
        )[1:]

    @cached_property
    def is_point(self) -> np.ndarray:
        return np.bincount(self.parents[1:], minlength=len(self.parents)) == 0

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Replace internal nodes with their children, keeping leaves as they are."""
        is_leaf = self.is_point[nodes]
        return np.concatenate(
            [nodes[is_leaf], *(self.children[node] for node in nodes[~is_leaf])]
        )


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, int]:
    """Return a left-by-right mask of point pairs with cosine >= `min_cosine`, and the number of node pairs compared.

    A node pair and its descendants are pruned when the distance between their centres exceeds the sum of both covering
    radii and the maximum distance implied by `min_cosine`.
    """
    max_distance = chord_distance(min_cosine) + ROUNDING_TOLERANCE
    adjacency = np.zeros((len(left.points), len(right.points)), bool)
    n_comparisons = 0
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _CENTRE_BATCH_SIZE:
            stack += [(half, right_nodes) for half in np.array_split(left_nodes, 2)]
            continue
        cosines = (
            left.points[left.centres[left_nodes]]
            @ right.points[right.centres[right_nodes]].T
        )
        is_candidate = (
            2 - 2 * cosines
            <= (
                left.radii[left_nodes, None] + (right.radii[right_nodes] + max_distance)
            )
            ** 2
        )
        n_comparisons += cosines.size

        is_left_leaf = left.is_point[left_nodes]
        is_right_leaf = right.is_point[right_nodes]
        rows, columns = np.nonzero(
            (cosines >= min_cosine) & is_left_leaf[:, None] & is_right_leaf
        )
        adjacency[
            left.centres[left_nodes[rows]], right.centres[right_nodes[columns]]
        ] = True
        for row in np.flatnonzero(~is_left_leaf & is_candidate.any(axis=1)):
            stack.append(
                (
                    left.children[left_nodes[row]],
                    right.descend(right_nodes[is_candidate[row]]),
                )
            )
        is_candidate &= is_left_leaf[:, None]
        for column in np.flatnonzero(~is_right_leaf & is_candidate.any(axis=0)):
            stack.append(
                (
                    left_nodes[is_candidate[:, column]],
                    right.children[right_nodes[column]],
                )
            )
    return adjacency, n_comparisons


def _split_node(
    points: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each child's point indices, centre first. Each point not yet covered becomes the next child's centre."""
    if len(members) <= _SMALL_NODE_SIZE or radius < ROUNDING_TOLERANCE:
        return list(members[:, None])
    child_radius = 2.0 ** (math.ceil(math.log2(radius)) - 1)
    children = []
    while len(members):
        coverage = (
            points[members[:_CENTRE_BATCH_SIZE]] @ points[members].T
            >= 1 - child_radius * child_radius / 2
        )
        is_unassigned = np.ones(len(members), bool)
        for candidate, is_covered in enumerate(coverage):
            if is_unassigned[candidate]:
                children.append(members[is_unassigned & is_covered])
                is_unassigned &= ~is_covered
        members = members[is_unassigned]
    return children
