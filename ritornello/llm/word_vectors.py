"""Random-indexing word vectors and pooled document embeddings.

Based on Sahlgren, "An introduction to random indexing" (2005): each word has a sparse random *index vector* with a few
+1 and -1 entries derived from its hash. A word's vector is the sum of its neighbours' index vectors over the corpus, so
words used in similar contexts get similar vectors. This takes a single pass over the corpus and no model fitting.

Each word is looked up twice, by its hashed spelling and by its word shape (its length and the classes of its leading
and trailing characters). The shape provides a meaningful vector for words too rare to have one of their own.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ritornello.llm.tallies import aggregate_counts
from ritornello.llm.texts import Spans, mix64

_INDEX_ENTRIES = 4
_MAX_SHAPE_LENGTH = 12

# Word shapes map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0". Punctuation is unchanged.
_SHAPE_TRANSLATION = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class WordVectors:
    """Unit vectors indexed as `table[view, bucket]`, where view 0 is the spelling and view 1 is the word shape."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: log word count, mean word vector and mean absolute delta between adjacent vectors.

        The deltas distinguish prose from repetitive text. A text with no words gets all zeros.
        """
        spans = Spans.of(texts)
        has_words = spans.counts > 0
        text_starts = spans.bounds[:-1][has_words]
        word_counts = spans.counts[has_words]
        features = [np.log1p(word_counts)]
        for vectors, term_hashes in zip(self.table, _hash_terms(spans)):
            bucket_ids = _hash_to_bucket(term_hashes, len(vectors))
            for component in vectors.T:
                values = component.take(bucket_ids)
                deltas = np.abs(np.diff(values, prepend=values[:1]))
                deltas[text_starts] = np.abs(values[text_starts])
                features += [
                    np.add.reduceat(series, text_starts) / word_counts
                    for series in (values, deltas)
                ]
        pooled = np.zeros((len(texts), len(features)))
        pooled[has_words] = np.column_stack(features)
        return pooled


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 32, buckets: int = 1 << 14, window: int = 1
) -> WordVectors:
    """Build word vectors using `window` context words on either side of every word. Unseen buckets stay zero."""

    def accumulate_contexts(totals: np.ndarray, texts: pa.Array) -> None:
        spans = Spans.of(texts)
        text_ids = np.repeat(np.arange(len(texts)), spans.counts)
        for view_totals, term_hashes in zip(totals.reshape(2, -1), _hash_terms(spans)):
            row_offsets = _hash_to_bucket(term_hashes, buckets) * dimensions
            for hash_bits in (
                mix64(term_hashes)
                .view(np.uint16)
                .reshape(-1, _INDEX_ENTRIES)
                .T.astype(np.int64)
            ):
                indices = (hash_bits >> 1) * dimensions >> 15
                signs = (hash_bits & 1) * 2 - 1
                for distance in range(1, window + 1):
                    same_text = text_ids[distance:] == text_ids[:-distance]
                    np.add.at(
                        view_totals,
                        row_offsets[distance:] + indices[:-distance],
                        signs[:-distance] * same_text,
                    )
                    np.add.at(
                        view_totals,
                        row_offsets[:-distance] + indices[distance:],
                        signs[distance:] * same_text,
                    )

    contexts = aggregate_counts(
        docs.select("text"), (2, buckets, dimensions), accumulate_contexts
    )
    return WordVectors(
        (
            contexts / np.maximum(np.linalg.norm(contexts, axis=2, keepdims=True), 1)
        ).astype(np.float32)
    )


def _hash_terms(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling hashes and shape hashes of the words."""
    shape_table = np.frombuffer(_SHAPE_TRANSLATION, np.uint8)
    last = words.ends - 1
    shapes = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).view(np.uint64)
    for offsets in (
        words.starts,
        np.minimum(words.starts + 1, last),
        np.maximum(last - 1, words.starts),
        last,
    ):
        shapes = shapes << 8 | shape_table[words.data[offsets]]
    return words.hashes(), mix64(shapes)


def _hash_to_bucket(term_hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (term_hashes % np.uint64(buckets)).view(np.int64)
