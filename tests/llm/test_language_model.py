import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ritornello.llm import folders, queries
from ritornello.llm.language_model import (
    MaxEntSettings,
    _Tokens,
    score_documents,
    train_language_model,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
    tokenize_words,
)

SMALL_MODEL_SETTINGS = MaxEntSettings(
    width=6, rows=1024, steps=2, epochs=2, cached_words=16
)


def tokenize_with_eos(text: str | None) -> list[str]:
    return [*tokenize_words(text), " end "]


def compute_reference_scores(
    training_rows: list[tuple], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for _, text in training_rows for token in tokenize_with_eos(text)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple:
        frequencies = [counts[token] for token in tokenize_with_eos(text)]
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            math.fsum(math.log10((count + 0.5) / total) for count in frequencies),
        )

    return [(n, *score_text(text)) for n, text in rows]


def generate_skip_gram_text(seed: int) -> str:
    """Generate word triples in which the first word determines the third and the middle word is random."""
    rng = Random(seed)
    return " ".join(
        f"open{n} {generate_words(rng, 1)[0]} close{n}"
        for n in rng.choices(range(8), k=20)
    )


TRAINING_ROWS = [
    *((n, generate_skip_gram_text(n)) for n in range(200)),
    (0, generate_skip_gram_text(0)),
    (None, "no id"),
    *((500, text) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(table(spark, TRAINING_ROWS)), SMALL_MODEL_SETTINGS
    )


def test_counts_are_exact_for_edge_cases_and_uncached_words(spark, model, as_if_large):
    rows = [
        *TRAINING_ROWS,
        (600, "unseen " * 500),
        (601, " ".join(generate_words(Random(1), 400_000))),
    ]
    scored = score_documents(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    assert_same_rows(
        [row[:4] for row in scored], compute_reference_scores(TRAINING_ROWS, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_next_token_probabilities_sum_to_one(model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in tokenize_with_eos(text)
    )
    oov_tokens = [f"new{n}" for n in range(3000)]
    candidates = [*counts, *oov_tokens]
    texts = pa.array(
        ["open3 ri " + ("" if token == " end " else token) for token in candidates]
    )
    tokens = _Tokens.of(texts, SMALL_MODEL_SETTINGS.width)
    is_third = tokens.place == 2
    factors = 10 ** model.softmax.log_factors(tokens)[is_third]
    outputs = tokens.outputs[is_third]
    oov_factor_by_output = dict(zip(outputs[len(counts) :], factors[len(counts) :]))
    in_vocab_mass = factors[: len(counts)] @ (np.array(list(counts.values())) + 0.5)
    assert len(oov_factor_by_output) == SMALL_MODEL_SETTINGS.width**2
    assert in_vocab_mass + 0.5 * sum(oov_factor_by_output.values()) == pytest.approx(
        1, abs=1e-5
    )


def test_skip_gram_feature_captures_non_adjacent_dependency(spark, model):
    texts = [
        " ".join(f"open{n} never{n} close{(n + shift) % 8}" for n in range(8))
        for shift in (0, 1)
    ]
    matched, mismatched = sorted(
        score_documents(table(spark, enumerate(texts)), model).collect()
    )
    assert (
        matched.base_score == pytest.approx(mismatched.base_score)
        and matched.score > mismatched.score + 4
    )


def test_training_does_not_depend_on_partitioning(spark, model):
    retrained = train_language_model(
        table(spark, TRAINING_ROWS).repartition(3), SMALL_MODEL_SETTINGS
    )
    assert np.array_equal(retrained.softmax.factors, model.softmax.factors)


def test_empty_training_set_yields_empty_vocabulary(spark):
    empty_model = train_language_model(table(spark, []), SMALL_MODEL_SETTINGS)
    assert score_documents(table(spark, []), empty_model).collect() == []
    (row,) = score_documents(table(spark, [(1, "two words")]), empty_model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.perplexity == pytest.approx(
        SMALL_MODEL_SETTINGS.width**2
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = collect_rows(folders.read_documents(spark, sample_dir), "doc_id", "text")
    training_rows = [
        (n, text) for n, text in rows if zlib.crc32(str(n).encode()) % 5 != 1
    ]
    scored = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored],
        compute_reference_scores(training_rows, rows),
    )
    assert {row.doc_id for row in scored if not row.held_out} == {
        n for n, _ in training_rows
    }
    assert {row.train_tokens for row in scored} == {
        sum(len(tokenize_with_eos(text)) for _, text in training_rows)
    }
    assert (
        np.median(
            [
                (row.score - row.base_score) / row.n_tokens
                for row in scored
                if row.held_out
            ]
        )
        > 0.05
    )
