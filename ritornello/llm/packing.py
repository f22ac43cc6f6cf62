"""Build batches with a fixed token budget, using length buckets chosen to minimize padding.

Documents are split into sequences of at most `max_length` tokens. The sequence lengths are aggregated into a histogram
whose size is bounded by `max_length`, regardless of corpus size. Dynamic programming then finds the bucket boundaries
that minimize padding. Within each bucket, sequences are sorted by a seeded hash and assigned to batches.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from ritornello.llm.texts import counts_to_offsets
from ritornello.operators.ordering import Timelines
from ritornello.operators.sizing import create_literal_df
from ritornello.sources.files import materialize


@dataclass(frozen=True)
class PackingRules:
    """Sequence packing configuration. `token_budget` is the batch size in tokens, including padding."""

    max_length: int = 4096
    buckets: int = 32
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.max_length <= self.token_budget and self.buckets >= 1):
            raise ValueError(
                "there must be a bucket, and a batch must hold a sequence of max_length tokens"
            )


def pack_sequences(docs: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign every token of `docs` (`doc_id`, `n_tokens`) to a batch, returning one row per sequence.

    A sequence is the `n_tokens` tokens of a document starting at `first_token`. It is padded to `bucket_length` and
    assigned a `slot` in a batch. `batch_id` and `slot` are zero-based and contiguous, and only the last batch of a
    bucket may be partial. Other input columns are dropped.

    Rows with duplicate or null ids are all packed and are distinguished by `copy`. A row with a zero, null or negative
    token count produces one sequence of length 0 that is not assigned to a batch.
    """
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
    doc_lengths = materialize(
        docs.select(
            "doc_id",
            n_tokens.alias("total"),
            monotonically_increasing_id().alias("row"),
        )
    )
    histogram = dict(
        _split_into_sequences(doc_lengths, rules)
        .where(col("n_tokens") > 0)
        .groupBy("n_tokens")
        .count()
        .collect()
    )
    shapes = create_literal_df(
        docs.sparkSession,
        _compute_batch_shapes(histogram, rules),
        "n_tokens bigint, bucket_length bigint, batch_rows bigint, first_batch bigint",
    )

    numbered_docs = Timelines.of(doc_lengths, ["doc_id"], ["total", "row"]).numbered(
        "copy"
    )
    key_cols = ["doc_id", "copy", "first_token"]
    # There is one row per distinct sequence length, so max_length bounds the broadcast size.
    bucketed = (
        _split_into_sequences(numbered_docs, rules)
        .select(*key_cols, "n_tokens")
        .join(broadcast(shapes), "n_tokens")
    )
    hashed = bucketed.withColumn("draw", xxhash64(lit(rules.seed), *key_cols))
    return (
        Timelines.in_slices(hashed, ["bucket_length"], ["draw", *key_cols])
        .numbered("place")
        .select(
            *key_cols,
            "n_tokens",
            "bucket_length",
            (col("bucket_length") - col("n_tokens")).alias("padding"),
            expr("first_batch + place div batch_rows").alias("batch_id"),
            (col("place") % col("batch_rows")).alias("slot"),
        )
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` ascending bucket lengths that minimize total padding.

    Each sequence is padded to the smallest bucket length that fits it. The optimal start of the last bucket is
    monotonic in the number of lengths covered, so each additional bucket is solved by divide and conquer instead of
    evaluating every pair of lengths.
    """
    lengths = sorted(histogram)
    prefix_counts = counts_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    min_costs = prefix_counts * np.array([0, *lengths])
    best_starts = []
    for _ in range(min(max_buckets, len(lengths)) - 1):
        next_costs = np.zeros_like(min_costs)
        starts = np.zeros_like(min_costs)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                costs = (
                    min_costs[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                starts[end], next_costs[end] = min_start + costs.argmin(), costs.min()
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        min_costs = next_costs
        best_starts.append(starts)

    ends = [len(lengths)]
    for starts in reversed(best_starts):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _split_into_sequences(docs: DataFrame, rules: PackingRules) -> DataFrame:
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(rules.max_length))
    length = least(col("total") - col("first_token"), lit(rules.max_length))
    return docs.withColumn("first_token", explode(starts)).withColumn(
        "n_tokens", length
    )


def _compute_batch_shapes(
    histogram: Mapping[int, int], rules: PackingRules
) -> list[tuple]:
    """Return (length, bucket length, sequences per batch, the bucket's first batch id) for each sequence length."""
    shapes, first_batch, prev_boundary = [(0, 0, None, None)], 0, 0
    for boundary in find_optimal_boundaries(histogram, rules.buckets):
        lengths_in_bucket = [
            length for length in histogram if prev_boundary < length <= boundary
        ]
        batch_rows = rules.token_budget // boundary
        shapes += [
            (length, boundary, batch_rows, first_batch) for length in lengths_in_bucket
        ]
        first_batch += (
            sum(map(histogram.get, lengths_in_bucket)) + batch_rows - 1
        ) // batch_rows
        prev_boundary = boundary
    return shapes
