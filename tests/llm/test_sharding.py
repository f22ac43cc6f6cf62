import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from ritornello.llm import queries
from ritornello.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

NUM_KEYS = 100_000


def moves(spark, old_tree: list[Node], new_tree: list[Node]) -> Counter:
    pairs = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", old_tree), shard_for_key("id", new_tree))
        .count()
    )
    return Counter({(old, new): count for old, new, count in pairs.collect()})


def test_key_distribution_is_proportional_to_path_weights(spark):
    east = Node(
        "east",
        3,
        [Node("a", 1, [Node(0), Node(1, 2)]), Node("b", 1, [Node(2), Node(9, 0)])],
    )
    tree = [east, Node("west", 1, [Node("c", 5, [Node(3)])])]
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in moves(spark, tree, tree).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 3 / 8, 3: 2 / 8}, abs=0.005)


def test_adding_shard_only_moves_keys_to_it_from_same_rack(spark):
    moved = Counter(
        {
            pair: n
            for pair, n in moves(
                spark, build_balanced_tree(40), build_balanced_tree(41)
            ).items()
            if pair[0] != pair[1]
        }
    )
    assert set(moved) == {(shard, 40) for shard in range(0, 40, 4)}
    assert moved.total() / NUM_KEYS == pytest.approx(1 / 44, rel=0.1)


def test_increasing_rack_weight_only_moves_keys_within_its_region(spark):
    first_region, second_region = build_balanced_tree(8)
    reweighted_region = replace(
        first_region,
        children=[
            replace(first_region.children[0], weight=2),
            first_region.children[1],
        ],
    )
    moved = {
        pair
        for pair in moves(
            spark, [first_region, second_region], [reweighted_region, second_region]
        )
        if pair[0] != pair[1]
    }
    assert moved == {(old, new) for old in (2, 6) for new in (0, 4)}


@pytest.mark.parametrize(
    "tree",
    [[], [Node(0), Node(0)], [Node("a", 1, [Node(0)]), Node(1)], [Node(0, weight=0)]],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError, match="every branch"):
        shard_for_key("doc_id", tree)


def test_slots_are_contiguous_and_match_written_row_order(spark, tmp_path, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30),
        *[(7, "hot")] * 120,
        (None, "no id"),
        (None, None),
        (-(2**63), "lowest"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    tree = build_balanced_tree(4)
    shards = defaultdict(list)
    sharded_df = assign_shards(docs, tree)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_same_rows(collect_rows(sharded_df, "doc_id", "text"), rows)
    for shard, slot, doc_id in sorted(
        collect_rows(sharded_df, "shard", "slot", "doc_id")
    ):
        assert slot == len(shards[shard])
        shards[shard].append(doc_id)

    write_shards(docs, tree, str(tmp_path / "out"))
    for shard, ids in shards.items():
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ] == ids


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(table(spark, []), build_balanced_tree(4)).collect() == []


def test_manifest_has_sizes_and_checksums(spark, tmp_path):
    table(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest = queries.shard_manifest(spark, str(tmp_path)).collect()
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (n, len(data) + 16, zlib.crc32(data), "key")
        for n, data in enumerate(encoded_texts)
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert all(
        row.shard in range(40) and row.grown_shard in (row.shard, 40)
        for row in manifest
    )
