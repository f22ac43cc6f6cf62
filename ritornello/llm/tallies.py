"""Sum a fixed-shape integer array, such as a gradient or a count matrix, over an entire DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ritornello.llm.texts import iter_batch_chunks

_BLOCK_CELLS = 1 << 15
_BLOCK_SCHEMA = "block bigint, width bigint, cells binary"


def aggregate_counts(
    df: DataFrame, shape: tuple[int, ...], accumulate: Callable[..., None]
) -> np.ndarray:
    """Call `accumulate(totals, *columns)` on every chunk of rows and return the summed array.

    Each task computes partial sums and shuffles them in compressed blocks, so no single machine receives every task's
    array. Integer sums are exact, so the result is deterministic regardless of partitioning or task retries.
    """
    n_cells = math.prod(shape)
    blocked_shape = (math.ceil(n_cells / _BLOCK_CELLS), _BLOCK_CELLS)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(blocked_shape, np.int64)
        for columns in iter_batch_chunks(batches):
            accumulate(totals.ravel()[:n_cells].reshape(shape), *columns)
        yield from (
            _serialize_block(block_id, block)
            for block_id, block in enumerate(totals)
            if block.any()
        )

    def merge_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(
            key[0].as_py(),
            sum(
                _deserialize_block(row)
                for batch in batches
                for row in batch.to_pylist()
            ),
        )

    totals = np.zeros(blocked_shape, np.int64)
    for row in (
        df.mapInArrow(sum_partition, _BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge_blocks, _BLOCK_SCHEMA)
        .collect()
    ):
        totals[row["block"]] = _deserialize_block(row)
    return totals.ravel()[:n_cells].reshape(shape)


def _serialize_block(block_id: int, block: np.ndarray) -> pa.RecordBatch:
    downcast = block.astype(np.min_scalar_type(-np.abs(block).max() - 1))
    compressed = pa.compress(downcast.tobytes(), "zstd", asbytes=True)
    return pa.record_batch(
        {"block": [block_id], "width": [downcast.itemsize], "cells": [compressed]}
    )


def _deserialize_block(row: dict) -> np.ndarray:
    buffer = pa.decompress(row["cells"], _BLOCK_CELLS * row["width"], "zstd")
    return np.frombuffer(buffer, f"i{row['width']}").astype(np.int64)
