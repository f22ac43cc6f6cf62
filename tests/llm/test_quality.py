import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ritornello.llm import folders, queries
from ritornello.llm.network import fit_temperature, fit_network
from ritornello.llm.quality import (
    QualitySettings,
    filter_by_quality_score,
    train_quality_classifier,
)
from ritornello.llm.word_vectors import learn_word_vectors
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def made_up_document(doc_id: int) -> tuple:
    """Generate a synthetic document. Every fourth is deliberately corrupted with repeated words or symbols."""
    words = generate_words(Random(doc_id), 80)
    if doc_id % 8 == 0:
        words = [word for word in words[:8] for _ in range(10)]
    return doc_id, (" ## " if doc_id % 8 == 4 else " ").join(words)


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels = dict(
        collect_rows(
            folders.read_table(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert len(scores) == folders.read_documents(spark, sample_dir).count()
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_scores_depend_only_on_text_regardless_of_partitioning(spark):
    edge_cases = [
        (500 + n, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(Random(0), 400_000))]
        )
    ]
    rows = [
        *map(made_up_document, range(400)),
        made_up_document(1),
        (None, made_up_document(399)[1]),
        *edge_cases,
    ]
    docs = with_conflicting_columns(table(spark, rows))
    valid_labels = [(n, int(n % 4 > 0)) for n in range(200)]
    labels = table(
        spark,
        [
            *valid_labels,
            *valid_labels[:9],
            (0, 1),
            (7, None),
            (9, 5),
            (None, 1),
            (9999, 0),
        ],
        LABELS_SCHEMA,
    )
    settings = QualitySettings(max_examples=150)

    classifier = train_quality_classifier(docs, labels, settings)
    scores = dict(collect_rows(docs.select("doc_id", classifier.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[399] and scores[500] == scores[501] == scores[502]
    retrained = train_quality_classifier(
        docs.repartition(3), labels.repartition(5), settings
    )
    assert (
        dict(
            collect_rows(docs.repartition(2).select("doc_id", retrained.score("text")))
        )
        == scores
    )

    filtered_df = filter_by_quality_score(docs, classifier)
    assert filtered_df.dtypes == docs.dtypes
    unlabelled_df = filtered_df.where("doc_id BETWEEN 200 AND 399")
    assert sorted(collect_rows(unlabelled_df, "doc_id")) == [
        (n,) for n in range(200, 400) if n % 4
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, map(made_up_document, range(4)))
    classifier = train_quality_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    assert collect_rows(docs.select(classifier.score("text"))) == [(score,)] * 4


def test_words_with_identical_contexts_get_identical_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we drive home",
    ]
    vectors = learn_word_vectors(table(spark, enumerate(texts)))
    cat, dog, drive = vectors.pool(pa.array(["cat", "dog", "drive"]))
    assert (cat == dog).all() and np.abs(cat - drive).sum() > 1


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(
        features[:2000], labels[:2000], hidden_units=16, updates=1500, seed=0
    )
    assert (
        np.mean((network.probabilities(features[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
