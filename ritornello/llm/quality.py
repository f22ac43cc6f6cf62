"""A document quality classifier for filtering training data.

Word vectors are trained unsupervised on all texts and pooled per document. A small neural network is then trained on a
bounded sample of the labelled documents. A document's score depends only on its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from ritornello.llm.network import Network, fit_network
from ritornello.llm.texts import to_list_array, make_text_udf
from ritornello.llm.word_vectors import WordVectors, learn_word_vectors

DEFAULT_QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters for the quality classifier."""

    max_examples: int = 20_000
    """Maximum size of the seeded sample of labelled documents used to train the network on the driver."""
    dimensions: int = 32
    hidden_units: int = 32
    updates: int = 2000
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier. If a class has no examples, `network` is None and scores are the smoothed positive rate."""

    vectors: WordVectors
    network: Network | None
    good_share: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text has label 1. Empty and null texts get the same score."""
        return (
            make_text_udf(self._quality_scores, "double")(text)
            if self.network
            else lit(self.good_share)
        )

    def _quality_scores(self, texts: pa.Array) -> pa.Array:
        # Round off floating-point noise from the matrix product, which can vary with a row's position in its batch.
        return pa.array(self.network.probabilities(self.vectors.pool(texts)).round(10))


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityClassifier:
    """Train on `labels` (`doc_id`, `label`), where 1 is good and 0 is bad. The result is independent of partitioning.

    Other label values, null ids and labels with no matching document are ignored. Conflicting labels resolve to 0, and
    rows with duplicate ids contribute one example per distinct text.
    """
    vectors = learn_word_vectors(docs, settings.dimensions)
    examples = _sample_training_examples(docs, labels, vectors, settings)
    targets = examples["label"].to_numpy()
    network = None
    if 0 < targets.sum() < len(targets):
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(targets), -1)
        )
        network = fit_network(
            features.astype(float),
            targets,
            settings.hidden_units,
            settings.updates,
            settings.seed,
        )
    return QualityClassifier(
        vectors, network, float((targets.sum() + 1) / (len(targets) + 2))
    )


def filter_by_quality_score(
    docs: DataFrame,
    classifier: QualityClassifier,
    min_score: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, preserving all columns. Does not shuffle."""
    return docs.where(classifier.score("text") >= min_score)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, settings: QualitySettings
) -> pa.Table:
    """Collect the `label` and `features` of the sampled documents, ordered by a seeded hash."""

    def pooled_vectors(texts: pa.Array) -> pa.Array:
        pooled = vectors.pool(texts).astype(np.float32)
        return to_list_array(pooled.ravel(), np.full(len(pooled), pooled.shape[1]))

    sampling_hash = xxhash64(lit(settings.seed), "doc_id")
    sample = (
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sampling_hash, "doc_id")
        .limit(settings.max_examples)
    )
    features = make_text_udf(pooled_vectors, "array<float>")("text").alias("features")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", features)
    )
    return (
        examples.distinct()
        .orderBy(sampling_hash, "doc_id", "features")
        .limit(settings.max_examples)
        .toArrow()
    )
