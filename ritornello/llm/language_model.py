"""A hashed maximum-entropy language model for ranking documents by likelihood.

Texts are split on whitespace, A-Z is lowercased and an end token is appended. The softmax over the vocabulary is
factored as P(class | history) * P(word | class, history), where a word's class is determined by its suffix. Both
factors are initialized from smoothed word counts and are log-linear in hashed n-gram and skip-gram features.

Words are hashed too: words of a class that hash to the same *output* share weights. The softmax therefore covers the
whole vocabulary exactly with only two short sums per token. Each output also reserves mass for one unseen word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from ritornello.llm.tallies import aggregate_counts
from ritornello.llm.texts import (
    GOLDEN,
    Spans,
    iter_batch_chunks,
    expand_counts,
    to_list_array,
    mix64,
    to_struct_array,
    make_text_udf,
)
from ritornello.operators.joins import lookup_join
from ritornello.sources.files import materialize

PSEUDO_COUNT = 0.5

_START, _END = np.uint64(1), np.uint64(2)
_TOKENS_PER_BATCH = 2048
_SCORE_PARTS_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_factors double, rare array<bigint>"


@dataclass(frozen=True)
class MaxEntSettings:
    """Model and training hyperparameters. The model has `2 * len(contexts) * rows * width` weights."""

    contexts: Sequence[Sequence[int]] = ((1,), (1, 2), (2,), (3,))
    """Lookback distances for each feature. The defaults are a bigram, a trigram and two skip-grams."""
    width: int = 24
    """Number of classes, and of outputs per class."""
    rows: int = 1 << 14
    """Number of hash buckets per feature."""
    steps: int = 4
    """Gradient updates per epoch, each computed on a separate mini-batch of documents."""
    epochs: int = 1
    rate: float = 0.45
    penalty: float = 4.0
    """L2 regularization strength (a Gaussian prior on the weights)."""
    cached_words: int = 1 << 20
    """Maximum number of word counts sent to every task. The rest are looked up with a join; the result is the same."""


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch of texts: each token's hash, output index, text index and position within its text."""

    words: np.ndarray
    outputs: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "_Tokens":
        spans = Spans.of(texts, fold_case=True)
        penultimate_bytes = spans.data[np.maximum(spans.ends - 2, spans.starts)].astype(
            np.uint64
        )
        suffixes = penultimate_bytes << 8 | spans.data[spans.ends - 1]
        words, suffixes = (
            np.insert(values, spans.bounds[1:], _END)
            for values in (spans.hashes(), suffixes)
        )
        return cls(
            words,
            _hash_to_range(width, suffixes) * width + _hash_to_range(width, words),
            *expand_counts(spans.counts + 1)
        )

    def history(self, distances: Sequence[int]) -> np.ndarray:
        """Return, for each token, a combined hash of the words at the given lookback distances."""
        combined = np.zeros_like(self.words)
        for distance in distances:
            combined = combined * GOLDEN + np.where(
                self.place < distance, _START, np.roll(self.words, distance)
            )
        return combined


@dataclass(frozen=True)
class Softmax:
    """A two-level softmax. `factors[level, feature, row]` holds the exponentiated weights of one hashed feature."""

    contexts: Sequence[Sequence[int]]
    mass: np.ndarray
    """Total smoothed word count for each class and output."""
    factors: np.ndarray

    def log_factors(self, tokens: _Tokens) -> np.ndarray:
        """Return, for each token, the log10 of the ratio of its probability to its smoothed count."""
        ratios = 1 / self.mass.ravel()[tokens.outputs]
        for level, parents, targets, rows in self._levels(tokens):
            for batch, scores in self._odds(level, parents, rows):
                ratios[batch] *= scores[
                    np.arange(len(scores)), targets[batch]
                ] / np.einsum("ij->i", scores)
        return np.log10(ratios)

    def add_errors(self, errors: np.ndarray, texts: pa.Array, seeds: pa.Array) -> None:
        """Sample predictions and, for each wrong one, increment `errors` for the target and the sampled weights.

        The difference of the two counts is an unbiased estimate of the log-likelihood's gradient, and their mean of its
        curvature. Sampling uses hashes of the document's seed, so it is independent of batching and partitioning.
        """
        tokens = _Tokens.of(texts, len(self.mass))
        width = len(self.mass)
        random_bits = mix64(
            seeds.to_numpy().view(np.uint64)[tokens.text]
            + tokens.place.view(np.uint64) * GOLDEN
        )
        uniforms = (random_bits.view(np.uint32).reshape(-1, 2) >> 9).astype(
            np.float32
        ) / np.float32(1 << 23)
        cumsum_matrix = np.triu(np.ones((width, width), np.float32))
        for level, parents, targets, rows in self._levels(tokens):
            sampled = np.empty_like(targets)
            for batch, scores in self._odds(level, parents, rows):
                cumulative = scores @ cumsum_matrix
                sampled[batch] = (
                    cumulative > (uniforms[batch, level] * cumulative[:, -1])[:, None]
                ).argmax(axis=1)
            is_error = (sampled != targets).astype(np.int64)
            for tables, labels in zip(errors[:, level], (targets, sampled)):
                for table, feature_rows in zip(tables, rows):
                    np.add.at(
                        table.reshape(-1), feature_rows * width + labels, is_error
                    )

    def _levels(
        self, tokens: _Tokens
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Yield (level, parent classes, targets, feature rows) for the class level and then the output level."""
        histories = [tokens.history(distances) for distances in self.contexts]
        classes, class_outputs = np.divmod(tokens.outputs, len(self.mass))
        for level, (parents, targets) in enumerate(
            [(np.zeros_like(classes), classes), (classes, class_outputs)]
        ):
            rows = [
                _hash_to_range(self.factors.shape[2], history + parents.view(np.uint64))
                for history in histories
            ]
            yield level, parents, targets, rows

    def _odds(
        self, level: int, parents: np.ndarray, rows: list[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield unnormalized probabilities in token batches small enough to fit in the CPU cache."""
        mass = self.mass if level else self.mass.sum(axis=1)[None]
        prior = (mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
        for start in range(0, len(parents), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            scores = prior.take(parents[batch], axis=0)
            for table, feature_rows in zip(self.factors[level], rows):
                scores *= table.take(feature_rows[batch], axis=0)
            yield batch, scores


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its vocabulary grows with the corpus, so `counts` (`word`, `output`, `count`) is a DataFrame."""

    settings: MaxEntSettings
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    softmax: Softmax


def train_language_model(
    docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()
) -> LanguageModel:
    """Train a model on all rows, including duplicates. Empty input gives a uniform model.

    Each step aggregates its mini-batch's gradient across the cluster and scales it by the curvature of each weight.
    """
    counts = materialize(_count_words(docs, settings.width))
    width = settings.width
    output_stats = (
        counts.groupBy("output")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    mass = np.full((width, width), PSEUDO_COUNT)
    for output, token_count, word_count in output_stats:
        mass.flat[output] += token_count + PSEUDO_COUNT * word_count

    weights = np.zeros((2, len(settings.contexts), settings.rows, width), np.float32)
    for step in range(settings.epochs * settings.steps):
        minibatch = docs.where(
            pmod(xxhash64("doc_id"), settings.steps) == step % settings.steps
        )
        examples = minibatch.select(
            "text", xxhash64(lit(step), "doc_id", octet_length("text")).alias("seed")
        )
        softmax = Softmax(settings.contexts, mass, np.exp(weights))
        _update_weights(
            weights,
            aggregate_counts(examples, (2, *weights.shape), softmax.add_errors),
            settings,
        )

    totals = (sum(row[name] for row in output_stats) for name in ("tokens", "words"))
    return LanguageModel(
        settings, counts, *totals, Softmax(settings.contexts, mass, np.exp(weights))
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row, even if its `doc_id` is null or duplicated. Input columns other than `doc_id` are dropped.

    `n_known` is how many of the `n_tokens` were seen in training. An empty text has only the end token. `score` is the
    log10 probability of the text under the model, `perplexity` is its per-token perplexity, and `base_score` is the
    log10 probability under the smoothed unigram counts alone.
    """
    softmax, (cached_words, cached_counts) = model.softmax, _build_count_cache(model)

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.text, values, len(texts))

        tokens = _Tokens.of(texts, len(softmax.mass))
        words = tokens.words.view(np.int64)
        slots = words % len(cached_words)
        counts = np.where(cached_words[slots] == words, cached_counts[slots], 0)
        n_tokens = sum_per_text(None)
        n_known = sum_per_text(counts > 0).astype(np.int64)
        return to_struct_array(
            n_tokens=n_tokens,
            n_known=n_known,
            log_counts=sum_per_text(np.log10(np.maximum(counts + PSEUDO_COUNT, 1))),
            log_factors=sum_per_text(softmax.log_factors(tokens)),
            rare=to_list_array(words[counts == 0], n_tokens - n_known),
        )

    partials = docs.select(
        "doc_id",
        make_text_udf(compute_partial_scores, _SCORE_PARTS_SCHEMA)("text").alias(
            "parts"
        ),
    )
    partials = materialize(
        partials.select(monotonically_increasing_id().alias("row"), "doc_id", "parts.*")
    )
    uncached_words = partials.select("row", explode("rare").alias("word"))
    uncached_scores = (
        lookup_join(
            uncached_words,
            model.counts.select("word", "count"),
            ["word"],
            "left",
            spread_by=["row"],
        )
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + PSEUDO_COUNT)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    score = log_counts + col("log_factors")
    smoothed_total = model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    return partials.join(uncached_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log10(lit(smoothed_total))).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _hash_to_range(num_buckets: int, hashes: np.ndarray) -> np.ndarray:
    """Map hashes uniformly to integers in [0, num_buckets)."""
    return ((hashes * GOLDEN >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def _count_words(docs: DataFrame, width: int) -> DataFrame:
    def count_chunk_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (texts,) in iter_batch_chunks(batches):
            tokens = _Tokens.of(texts, width)
            words = pa.array(tokens.words.view(np.int64)).dictionary_encode()
            word_indices = words.indices.to_numpy()
            outputs = np.zeros(len(words.dictionary), np.int32)
            outputs[word_indices] = tokens.outputs
            yield pa.record_batch(
                {
                    "word": words.dictionary,
                    "output": outputs,
                    "count": np.bincount(word_indices),
                }
            )

    partial_counts = docs.select("text").mapInArrow(
        count_chunk_words, "word bigint, output int, count bigint"
    )
    return partial_counts.groupBy("word", "output").agg(F.sum("count").alias("count"))


def _update_weights(
    weights: np.ndarray, errors: np.ndarray, settings: MaxEntSettings
) -> None:
    for index in np.ndindex(weights.shape[:2]):
        target_counts = errors[0][index]
        sampled_counts = errors[1][index]
        gradient = target_counts - sampled_counts - settings.penalty * weights[index]
        weights[index] += (
            settings.rate
            * gradient
            / ((target_counts + sampled_counts) / 2 + settings.penalty)
        )


def _build_count_cache(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Build a fixed-size hash table of words and their counts, keeping the most frequent word on collision."""
    size = model.settings.cached_words
    by_slot = model.counts.groupBy(pmod("word", size))
    top_per_slot = by_slot.agg(
        max_by("word", "count").alias("word"), F.max("count").alias("count")
    )
    top_words, top_counts = (
        column.to_numpy() for column in top_per_slot.select("word", "count").toArrow()
    )
    words = np.zeros(size, np.int64)
    counts = np.zeros(size, np.int64)
    words[top_words % size], counts[top_words % size] = top_words, top_counts
    return words, counts
