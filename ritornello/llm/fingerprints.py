"""Document fingerprints for computing paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT), based on Eppstein et al., "What's the difference?" (2011).
Each paragraph digest is added to three cells. Subtracting one version's table from another's cancels all shared
paragraphs. A pure cell (one holding a single digest) can be decoded, and peeling that digest from its other cells
exposes more pure cells. If decoding fails, the table was too small for the diff and a larger one is tried.

A paragraph is a non-empty line. Paragraphs are compared as a multiset: order is ignored and duplicates are counted.
"""

import base64
import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ritornello.llm.texts import (
    GOLDEN,
    Spans,
    expand_counts,
    to_list_array,
    mix64,
    to_struct_array,
    make_text_udf,
)

DEFAULT_CELLS = 24

COMPARISON_SCHEMA = (
    "struct<removed array<bigint>, added array<bigint>, likeness double, cells bigint>"
)
"""The sorted digests unique to the old and to the new version, the Jaccard similarity of their paragraphs, and the size
of the table that was decoded. Two texts without paragraphs have a `likeness` of 1."""

_NUM_HASHES = 3
_COUNT, _DIGESTS, _CHECKSUMS = _FIELDS = range(3)
_MINUS_ONE = np.uint64(2**64 - 1)


def fingerprint(text: Column | str, n_cells: int = DEFAULT_CELLS) -> Column:
    """Return the full text's IBLT in Base64, at 32 characters per cell. Identical texts have identical fingerprints."""
    width = _subtable_width(n_cells)

    def encode_fingerprints(texts: pa.Array) -> pa.Array:
        tables = _build_tables(_Digests.of(texts), len(texts), width).astype("<u8")
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return make_text_udf(encode_fingerprints, "string")(text)


def paragraph_digests(text: Column | str) -> Column:
    """Return paragraph digests in document order, for mapping a comparison's digests back to paragraphs."""

    def hash_paragraphs(texts: pa.Array) -> pa.Array:
        digests = _Digests.of(texts)
        return to_list_array(digests.values.view(np.int64), digests.counts(len(texts)))

    return make_text_udf(hash_paragraphs, "array<bigint>")(text)


def compare_versions(
    old: Column | str, new: Column | str, n_cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts into a `COMPARISON_SCHEMA` struct, doubling the fingerprint size until decoding succeeds."""
    initial_width = _subtable_width(n_cells)

    def diff_versions(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        old_digests = _Digests.of(old_texts)
        new_digests = _Digests.of(new_texts)
        n_pairs = len(old_texts)
        decoded, widths = [], np.zeros(n_pairs, np.int64)
        pending, width = np.arange(n_pairs), initial_width
        while len(pending):
            tables = [
                _build_tables(version.among(pending), len(pending), width)
                for version in (old_digests, new_digests)
            ]
            digests, decode_failed = _peel(tables[0] - tables[1])
            decoded.append(
                _Digests(pending[digests.owners], digests.values, digests.signs)
            )
            widths[pending] = width
            pending, width = pending[decode_failed], 2 * width
        return _build_comparisons(
            _Digests.joined(decoded), old_digests.counts(n_pairs), widths
        )

    return make_text_udf(diff_versions, COMPARISON_SCHEMA)(old, new)


def compare_fingerprints(
    old: Column | str, new: Column | str, n_cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints into a `COMPARISON_SCHEMA` struct without reading the original texts.

    Returns null if the diff is too large to decode or either input is not a valid fingerprint with `n_cells` cells.
    Only those rows need to fall back to `compare_versions`.
    """
    width = _subtable_width(n_cells)
    shape = (_NUM_HASHES * width, len(_FIELDS))
    empty_fingerprint = base64.b64encode(np.zeros(shape, "<u8").tobytes()).decode()

    def diff_fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = [value for column in columns for value in column.to_pylist()]
        valid_mask = np.array(
            [
                bool(re.fullmatch(f"[A-Za-z0-9+/]{{{len(empty_fingerprint)}}}", value))
                for value in encoded
            ],
            bool,
        )
        table_bytes = base64.b64decode(
            "".join(
                value if is_valid else empty_fingerprint
                for value, is_valid in zip(encoded, valid_mask)
            )
        )
        old_tables, new_tables = np.frombuffer(table_bytes, "<u8").reshape(
            2, len(columns[0]), *shape
        )
        digests, decode_failed = _peel(old_tables - new_tables)
        old_counts = old_tables[:, :width, _COUNT].sum(axis=1).view(np.int64)
        comparisons = _build_comparisons(
            digests, old_counts, np.full(len(old_tables), width)
        )
        return comparisons.take(
            pa.array(
                np.arange(len(old_tables)),
                mask=decode_failed | ~valid_mask.reshape(2, -1).all(axis=0),
            )
        )

    return make_text_udf(diff_fingerprints, COMPARISON_SCHEMA)(old, new)


@dataclass(frozen=True)
class _Digests:
    """Paragraph digests, each with the index of its text and a sign of 1 or -1. All arithmetic wraps at 64 bits."""

    owners: np.ndarray
    values: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Digests":
        lines = Spans.of(texts, b"\r\n")
        hashes = lines.hashes()
        text_indices = expand_counts(lines.counts)[0]
        paragraph_keys = hashes + mix64(text_indices.view(np.uint64))
        occurrence_indices = np.empty(len(hashes), np.uint64)
        occurrence_indices[np.argsort(paragraph_keys, kind="stable")] = expand_counts(
            np.unique(paragraph_keys, return_counts=True)[1]
        )[1]
        return cls(
            text_indices,
            mix64(hashes + occurrence_indices * GOLDEN),
            np.ones_like(hashes),
        )

    @classmethod
    def joined(cls, parts: list["_Digests"]) -> "_Digests":
        parts = [cls(np.zeros(0, np.int64), *repeat(np.zeros(0, np.uint64), 2)), *parts]
        return cls(
            *map(
                np.concatenate,
                zip(*((part.owners, part.values, part.signs) for part in parts)),
            )
        )

    def among(self, text_indices: np.ndarray) -> "_Digests":
        """Select the digests for `text_indices`, which must be in ascending order, and reindex the texts from 0."""
        selected = self.where(np.isin(self.owners, text_indices))
        return _Digests(
            np.searchsorted(text_indices, selected.owners),
            selected.values,
            selected.signs,
        )

    def where(self, indexer: np.ndarray) -> "_Digests":
        return _Digests(self.owners[indexer], self.values[indexer], self.signs[indexer])

    def counts(self, n_texts: int) -> np.ndarray:
        return np.bincount(self.owners, minlength=n_texts)


def _subtable_width(n_cells: int) -> int:
    if n_cells < _NUM_HASHES or n_cells % _NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_HASHES}")
    return n_cells // _NUM_HASHES


def _build_tables(digests: _Digests, n_texts: int, width: int) -> np.ndarray:
    tables = np.zeros((n_texts, _NUM_HASHES * width, len(_FIELDS)), np.uint64)
    _insert_digests(tables, digests)
    return tables


def _insert_digests(tables: np.ndarray, digests: _Digests) -> None:
    """Add each digest, multiplied by its sign, to one cell in each subtable of its IBLT."""
    width = tables.shape[1] // _NUM_HASHES
    entries = np.column_stack(
        [np.ones_like(digests.values), digests.values, mix64(digests.values)]
    )
    for hash_index in range(_NUM_HASHES):
        cells = hash_index * width + (
            mix64(digests.values + np.uint64(hash_index + width)) % np.uint64(width)
        ).view(np.int64)
        np.add.at(tables, (digests.owners, cells), entries * digests.signs[:, None])


def _peel(tables: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Decode the IBLTs in place. Return the digests of fully decoded tables and a mask of the tables that failed."""
    width = tables.shape[1] // _NUM_HASHES
    decoded = []
    hash_index = idle_passes = 0
    # A digest maps to one cell per subtable, so scanning one subtable at a time never decodes it twice.
    while idle_passes < _NUM_HASHES:
        subtable = tables[:, hash_index * width : (hash_index + 1) * width]
        text_indices, cells = np.nonzero(
            (subtable[..., _COUNT] == 1) | (subtable[..., _COUNT] == _MINUS_ONE)
        )
        signs, values, checksums = subtable[text_indices, cells].T
        pure = _Digests(text_indices, values * signs, signs).where(
            mix64(values * signs) == checksums * signs
        )
        _insert_digests(tables, _Digests(pure.owners, pure.values, -pure.signs))
        decoded.append(pure)
        hash_index = (hash_index + 1) % _NUM_HASHES
        idle_passes = 0 if len(pure.owners) else idle_passes + 1
    digests = _Digests.joined(decoded)
    decode_failed = tables.any(axis=(1, 2))
    return digests.where(~decode_failed[digests.owners]), decode_failed


def _build_comparisons(
    diff: _Digests, old_counts: np.ndarray, widths: np.ndarray
) -> pa.Array:
    sorted_diff = diff.where(np.lexsort([diff.values.view(np.int64), diff.owners]))
    removed = sorted_diff.where(sorted_diff.signs == 1)
    added = sorted_diff.where(sorted_diff.signs != 1)
    n_removed = removed.counts(len(widths))
    n_added = added.counts(len(widths))
    intersection_size = old_counts - n_removed
    union_size = old_counts + n_added
    return to_struct_array(
        removed=to_list_array(removed.values.view(np.int64), n_removed),
        added=to_list_array(added.values.view(np.int64), n_added),
        likeness=np.divide(
            intersection_size,
            union_size,
            out=np.ones(len(widths)),
            where=union_size > 0,
        ),
        cells=widths * _NUM_HASHES,
    )
