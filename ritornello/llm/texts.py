"""Batches of texts inside a task: cutting them into words or lines and hashing those, straight from Arrow's bytes.

Words, lines and n-grams are compared by 64-bit hashes, which are the same in every process and run.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = b"\t\n\v\f\r "

# The arrays made from this much text stay within a few dozen megabytes.
_CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function of one or more text columns, from a function that takes them in bounded chunks."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(*chunk) for chunk in iter_chunks(*columns)])

    in_chunks.__name__ = function.__name__
    return arrow_udf(in_chunks, return_type)


def iter_chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """The columns in runs of rows that hold a bounded amount of text, or one longer text. Null texts become empty."""
    columns = [
        column.fill_null("") if _is_text(column) else column for column in columns
    ]
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64)
        for column in columns
        if _is_text(column)
    )
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *cuts, len(sizes)]):
        yield [column[start:stop] for column in columns]
    # Arrow would keep what it has freed for itself, while NumPy and the worker's next task allocate beside it.
    pa.default_memory_pool().release_unused()


def iter_batch_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    for batch in batches:
        yield from iter_chunks(*batch.columns)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the bounds between them from 0 to the total."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


@dataclass(frozen=True)
class Spans:
    """The non-empty runs between separators in a batch of texts. Text `i` has the spans `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ) -> "Spans":
        """Split at ASCII `separators`. `fold_case` puts A-Z in lower case."""
        data, text_bounds = to_byte_buffer(
            pc.ascii_lower(texts) if fold_case else texts
        )
        inside = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[:-1] & inside[1:]
        continues[text_bounds] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A hash of each span: the sum of its mixed eight-byte pieces, each keyed by its distance from the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def piece(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = ends - starts
            return mix64(
                (eight_bytes_at[starts] & _BYTE_MASKS[np.minimum(left, 8)])
                + left.view(np.uint64) * GOLDEN
            )

        hashes = piece(self.starts, self.ends)
        longer = np.flatnonzero(self.ends - self.starts > 8)
        owner, number = expand_counts(
            (self.ends[longer] - self.starts[longer] - 1) // 8
        )
        owner = longer[owner]
        np.add.at(
            hashes,
            owner,
            piece(self.starts[owner] + 8 * (number + 1), self.ends[owner]),
        )
        return hashes


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the texts' n-grams end to end, repeats included, and how many each text has."""
    words = Spans.of(texts, fold_case=True)
    lacking = np.maximum(n - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], lacking), 0)
    runs = np.ones(max(len(padded) - n + 1, 0), np.uint64)
    for offset in range(n):
        runs = runs * GOLDEN + padded[offset : offset + len(runs)]
    counts = words.counts + lacking - n + 1
    owners = np.repeat(np.arange(len(texts)), counts)
    return mix64(runs[np.arange(len(owners)) + owners * (n - 1)]), counts


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes. Every text has at least one."""
    hashed = (hash_ngrams(chunk, n) for (chunk,) in iter_chunks(texts))
    return [
        _deduplicate_sorted(grams[start:end])
        for grams, counts in hashed
        for start, end in pairwise(counts_to_offsets(counts))
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end, each item's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two bounds."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """The values as lists of these lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _is_text(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
