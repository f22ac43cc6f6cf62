"""Prune candidate pairs of texts that only share boilerplate, without pairwise comparison.

Such texts collide in the same buckets even though they are not duplicates. Each has p *exclusive* n-grams, found in
none of the others, and s remaining ones. Two of them share at most min(s1, s2) n-grams and differ in at least p1 + p2.
Their Jaccard similarity is therefore below the threshold t if p / s exceeds (1 - t) / 2t for both. Texts that meet this
bound are *isolated* and are flagged with `is_stranger`.

The bound does not apply to pairs in which only one text is isolated, so those pairs are still verified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ritornello.llm.cores import ROUNDING_MARGIN
from ritornello.llm.texts import iter_batch_chunks, expand_counts, ngram_sets
from ritornello.operators.joins import selective_join
from ritornello.sources.files import materialize


def with_isolated_flag(
    texts: DataFrame, ngram_size: int, threshold: float
) -> DataFrame:
    """Flag isolated texts in the output of `with_cores`. Only rows with a `crowd` and no `core` are candidates."""
    candidates = texts.where(col("crowd").isNotNull() & col("core").isNull())
    if candidates.isEmpty():
        return texts.withColumn("is_stranger", lit(False))
    n_exclusive = col("private")
    n_shared = col("size") - col("private")
    is_isolated = (
        ROUNDING_MARGIN * 2 * threshold * n_exclusive > (1 - threshold) * n_shared
    )
    isolated = (
        _count_exclusive_ngrams(candidates, ngram_size)
        .where(is_isolated)
        .select("id", lit(True).alias("is_stranger"))
    )
    return selective_join(
        texts, materialize(isolated), ["id"], "left", spread_by=["id"]
    ).fillna(False, "is_stranger")


def _count_exclusive_ngrams(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Return `id`, exclusive n-gram count (`private`) and n-gram set `size` for each text with exclusive n-grams."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate by n-gram, keeping one text that contains it, so boilerplate is emitted once per chunk."""
        for ids, chunk in iter_batch_chunks(batches):
            doc_ngrams = ngram_sets(chunk, ngram_size)
            sizes = np.array([*map(len, doc_ngrams)])
            ngrams, first_idx, doc_freqs = np.unique(
                np.concatenate(doc_ngrams), return_index=True, return_counts=True
            )
            text_idx = expand_counts(sizes)[0][first_idx]
            yield pa.record_batch(
                {
                    "gram": ngrams.view(np.int64),
                    "holders": doc_freqs,
                    "id": ids.take(text_idx),
                    "size": sizes[text_idx],
                }
            )

    return (
        texts.select("id", "text")
        .mapInArrow(
            count_doc_frequencies, "gram bigint, holders bigint, id bigint, size bigint"
        )
        .groupBy("gram")
        .agg(
            F.sum("holders").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .where(col("holders") == 1)
        .groupBy("id", "size")
        .agg(count("*").alias("private"))
    )
