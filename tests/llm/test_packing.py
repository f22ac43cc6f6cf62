from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from ritornello.llm import queries
from ritornello.llm.packing import PackingRules, find_optimal_boundaries, pack_sequences
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=12),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    def padded_size(boundaries) -> int:
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    actual = find_optimal_boundaries(histogram, buckets)
    candidates = combinations(histogram, min(buckets, len(histogram)) - 1)
    assert len(actual) <= buckets and actual == sorted(set(actual))
    assert padded_size(actual) == min(
        padded_size([*candidate, max(histogram)]) for candidate in candidates
    )


def test_packs_each_token_exactly_once_within_batch_budget(spark, as_if_large):
    rng = Random(0)
    rules = PackingRules(max_length=100, buckets=5, token_budget=450)
    rows = [(n, 37 if n % 3 == 0 else int(rng.expovariate(1 / 50))) for n in range(600)]
    rows += [(7, 250)] * 40 + [
        (None, 5),
        (None, 5),
        (700, None),
        (701, -3),
        (702, 100),
        (703, 20_001),
    ]
    docs = with_conflicting_columns(table(spark, rows, LENGTHS_SCHEMA))
    sequences = pack_sequences(docs, rules).collect()

    packed_tokens = Counter()
    batches = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.first_token):
        assert row.first_token == packed_tokens[row.doc_id, row.copy] and (
            row.batch_id is None
        ) == (row.n_tokens == 0)
        packed_tokens[row.doc_id, row.copy] += row.n_tokens
        batches[row.batch_id].append(row)
    assert Counter((n, total) for (n, _), total in packed_tokens.items()) == Counter(
        (n, max(t or 0, 0)) for n, t in rows
    )

    del batches[None]
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in sequences if row.n_tokens), rules.buckets
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert {min(b for b in boundaries if b >= row.n_tokens) for row in batch} == {
            batch[0].bucket_length
        }
        assert sum(row.n_tokens + row.padding for row in batch) <= rules.token_budget
    assert (
        sum(
            (len(batch) + 1) * batch[0].bucket_length <= 450
            for batch in batches.values()
        )
        <= rules.buckets
    )
    assert_same_rows(pack_sequences(docs.repartition(3), rules).collect(), sequences)


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, sample_dir):
    per_document = (
        queries.packed_batches(spark, sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens", "padding")
        .collect()
    )
    counts = collect_rows(queries.token_counts(spark, sample_dir), "doc_id", "n_tokens")
    assert_same_rows([row[:2] for row in per_document], counts)
    assert sum(row[2] for row in per_document) < 0.05 * sum(
        row[1] for row in per_document
    )
