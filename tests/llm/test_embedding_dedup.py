import math

import numpy as np
import pytest

from ritornello.llm import folders, queries, queries_sql
from ritornello.llm.cover_tree import CoverTree, find_close_pairs
from ritornello.llm.embedding_dedup import (
    CosineRules,
    _build_upper_levels,
    cluster_embeddings,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import find_connected_components, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_unit_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate random unit vectors, a third of them in one tight cluster."""
    points = np.random.default_rng(seed).normal(size=(count, dimensions))
    points[::3] = 1 + points[::3] * 0.14
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    valid_vectors = [
        (n, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for n, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    ]
    neighbors = {n: set() for n, *_ in rows}
    for n, unit, group_key in valid_vectors:
        neighbors[n] = {
            m
            for m, other, other_key in valid_vectors
            if m != n and group_key == other_key and unit @ other >= 0.98
        }
    return [
        (n, degree, min_id, n == min_id)
        for n, (min_id, degree) in find_connected_components(neighbors).items()
    ]


@pytest.mark.parametrize("dimensions", [2, 4, 64])
@pytest.mark.parametrize("threshold", [0.0, 0.98, 0.9999])
def test_find_close_pairs_matches_brute_force(dimensions, threshold):
    left, right = (
        CoverTree.build(
            generate_unit_vectors(seed, 700, dimensions)[np.arange(700) % 650]
        )[0]
        for seed in range(2)
    )
    for other in (left, right):
        assert (
            find_close_pairs(left, other, threshold)[0]
            == (left.points @ other.points.T >= threshold)
        ).all()


def test_cover_tree_levels_are_nested_with_halving_radii():
    points = generate_unit_vectors(0, 2000, 3)
    tree, order = CoverTree.build(points)
    assert sorted(order) == list(range(2000)) and (tree.points == points[order]).all()
    for node in np.flatnonzero(~tree.is_point):
        children = tree.children[node]
        assert tree.centres[children[0]] == tree.centres[node]
        assert (
            tree.radii[children].max()
            <= 2 ** math.ceil(math.log2(tree.radii[node])) / 2 + 1e-9
        )
    assert find_close_pairs(tree, tree, 0.9999)[1] < 0.1 * 2000**2


def test_components_and_degrees_match_brute_force(spark, as_if_large):
    ones = [1.0, 1.0, 1.0]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf] * 3,
        [1e300] * 3,
        [1e-300] * 3,
    ]
    edge_cases += [[1.0, 1.0], [-1.0] * 3]
    vectors = [
        *generate_unit_vectors(0, 500, 3).tolist(),
        *generate_unit_vectors(1, 60, 64).tolist(),
        *[ones] * 100,
        *edge_cases,
    ]
    rows = [
        (2**40 - 7 * n, vector, int(n % 10 == 0)) for n, vector in enumerate(vectors)
    ]
    rows += [(1, ones, None), (2, ones, None), (3, ones, 5)]
    embeddings = with_conflicting_columns(
        table(
            spark, [*rows, *rows[:20], (None, ones, 0), (3, None, 5)], EMBEDDINGS_SCHEMA
        )
    )
    assert_same_rows(
        cluster_embeddings(embeddings, CosineRules(block_vectors=40)).collect(),
        brute_force_dedup(rows),
    )


def test_distant_cells_are_never_paired(spark):
    axes = np.eye(6).repeat(30, axis=0) + np.random.default_rng(0).normal(
        0, 0.01, (180, 6)
    )
    rows = [
        (n, 1, 0, (axis / np.linalg.norm(axis)).tolist()) for n, axis in enumerate(axes)
    ]
    points = table(
        spark, rows, "node bigint, copies bigint, cell bigint, unit array<double>"
    )
    _, cells, pairs = _build_upper_levels(points, CosineRules(block_vectors=30))
    assert cells.count() == pairs.count() == 6


def test_empty_input_returns_no_components(spark):
    assert cluster_embeddings(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_sample_with_near_duplicates_matches_reference_sql(spark, sample_dir, tmp_path):
    sample = folders.read_table(spark, sample_dir, "embeddings")
    perturb_expr = "transform(embedding, x -> float(x + vec_id % 5 / 100)) AS embedding"
    sample.union(sample.selectExpr("-1 - vec_id", perturb_expr, "label")).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_EMBEDDINGS, tmp_path)
    assert 0 < result_df.where("NOT kept").count() < sample.count()
