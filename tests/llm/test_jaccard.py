from random import Random

import pytest

from ritornello.llm import jaccard, queries, queries_sql
from ritornello.llm.jaccard import (
    JaccardRules,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_words,
    table,
    with_conflicting_columns,
    tokenize_words,
)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    words = {n: tokenize_words(text) for n, text in rows}
    ngrams = {
        n: {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, 1))}
        for n, w in words.items()
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        return 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))

    neighbors = {
        n: {m for m in ngrams if m != n and is_near_duplicate(ngrams[n], ngrams[m])}
        for n in ngrams
    }
    return [
        (n, min_id, degree, n == min_id)
        for n, (min_id, degree) in find_connected_components(neighbors).items()
    ]


def generate_duplicate_corpus() -> list[tuple]:
    """Generate large near- and exact-duplicate clusters, a chain of overlapping texts, and texts sharing a passage."""
    rng = Random(0)
    original, chain_words, passage, long_doc = (
        generate_words(rng, num_words) for num_words in (120, 500, 60, 60_000)
    )
    near_duplicates = [
        [f"x{n}" if rng.random() < 0.012 else word for word in original]
        for n in range(200)
    ]
    chain = [chain_words[pos : pos + 100] for pos in range(0, 400, 8)]
    unrelated = [passage + generate_words(rng, 30) for _ in range(80)]
    at_threshold = [[*"abcdefgh"], [*"ABCDEFGHI"], [*"klmnopq"], [*"klmnopqr"]]
    word_lists = [
        *near_duplicates,
        *[passage] * 100,
        *chain,
        *unrelated,
        *at_threshold,
        long_doc,
        long_doc[:55_000],
        long_doc[:30_000],
        ["ONE"],
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_clusters_and_degrees_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 30_000)
    rows = generate_duplicate_corpus()
    assert_same_rows(
        cluster_by_jaccard(with_conflicting_columns(table(spark, rows))).collect(),
        brute_force_dedup(rows),
    )


def test_dedup_keeps_min_id_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 30_000)
    rows = generate_duplicate_corpus()
    expected_ids = [(n,) for n, _, _, is_kept in brute_force_dedup(rows) if is_kept]
    assert_same_rows(
        collect_rows(drop_near_duplicates(table(spark, rows)), "doc_id"), expected_ids
    )


def generate_near_duplicates(copies: int, edits: int) -> list[tuple]:
    """Generate a 120-word text and `copies` near duplicates, each with `edits` words replaced."""
    rng = Random(edits)
    original = generate_words(rng, 120)
    edit_positions = [(), *(rng.sample(range(120), edits) for _ in range(copies))]
    texts = (
        [f"x{n}" if pos in edited else word for pos, word in enumerate(original)]
        for n, edited in enumerate(edit_positions)
    )
    return [(-n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.fixture
def no_tiles(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(jaccard, "_verify", fail_if_called)


def test_tight_cluster_degrees_are_computed_without_pairwise_comparison(
    spark, no_tiles
):
    rows = generate_near_duplicates(400, edits=1)
    rows += [(1000 - n, text) for n, text in rows[:7]]
    assert_same_rows(
        cluster_by_jaccard(table(spark, rows)).collect(), brute_force_dedup(rows)
    )


def test_loose_cluster_is_deduplicated_without_pairwise_comparison(spark, no_tiles):
    assert collect_rows(
        drop_near_duplicates(table(spark, generate_near_duplicates(3000, edits=2))),
        "doc_id",
    ) == [(-3000,)]


def generate_shared_prefix_texts(suffix_lengths: list[int]) -> list[str]:
    """Generate texts that share their first 80 n-grams, each followed by the given number of unique words."""
    boilerplate = [f"b{pos}" for pos in range(84)]
    return [
        " ".join(boilerplate + [f"p{n}w{pos}" for pos in range(count)])
        for n, count in enumerate(suffix_lengths)
    ]


def test_pages_sharing_only_boilerplate_are_kept_without_pairwise_comparison(
    spark, no_tiles
):
    rows = list(enumerate(generate_shared_prefix_texts([11, 20, 40] * 700)))
    assert_same_rows(
        cluster_by_jaccard(table(spark, rows)).collect(),
        [(n, n, 0, True) for n, _ in rows],
    )


def test_shared_boilerplate_causes_no_false_negatives(spark, as_if_large, monkeypatch):
    """Two pages are exactly at the threshold if their unique words total 20. Some pages have a near duplicate."""
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 30_000)
    pages = generate_shared_prefix_texts([*range(10), *[10, 11, 12, 20, 21, 40] * 50])
    rows = list(enumerate([*pages, *(f"{page} more" for page in pages[::13])]))
    assert_same_rows(
        cluster_by_jaccard(table(spark, rows)).collect(), brute_force_dedup(rows)
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text, other = (" ".join(generate_words(Random(seed), 100)) for seed in range(2))
    rows = [
        (5, text, "a"),
        (3, text + " more", "c"),
        (3, text + " more", "b"),
        (9, other, None),
        (8, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*rows, (None, text, "d"), (20, "one id", "e"), (20, "two texts", "e")],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "source"),
        [(3, "b"), (8, None), (9, None), (20, "e"), (None, "d")],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_maximizes_rows_per_band_at_target_recall(threshold):
    def recall(bands: int, rows: int) -> float:
        return 1 - (1 - threshold**rows) ** bands

    bands, rows = JaccardRules(
        threshold=threshold, recall=0.99, max_hashes=128
    ).banding()
    assert bands * rows <= 128 and recall(bands, rows) >= 0.99 > recall(bands - 1, rows)
    assert recall(128 // (rows + 1), rows + 1) < 0.99


def test_banding_rejects_too_few_hashes_for_target_recall():
    with pytest.raises(ValueError, match="too few"):
        JaccardRules(threshold=0.1, max_hashes=4).banding()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_texts(spark, sample_dir),
        queries_sql.NEAR_DUPLICATE_TEXTS,
        sample_dir,
    )
