"""License notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a threshold fraction of the template's distinct words, in any order.
The join follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Words are ranked by
corpus frequency, rarest first. A block and a template are compared only if the block has enough words (length filter),
they share a prefix word (prefix filter), and enough words follow it in both (positional filter). None of the filters
causes false negatives.

Blocks are sliding windows of 16, 32, 64, ... words with 50% overlap. A template is compared with the smallest blocks of
at least twice its length, so a notice always fits within one block regardless of its position or line breaks.
Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from ritornello.llm.license_notices import PHRASES, TEMPLATES
from ritornello.llm.tallies import aggregate_counts
from ritornello.llm.texts import Spans, to_list_array, to_struct_array, make_text_udf
from ritornello.operators.sizing import create_literal_df
from ritornello.sources.files import materialize

LabelledTexts = Sequence[tuple[str, str]]

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MIN_BLOCK_WORDS = 16
_MAX_TEMPLATE_WORDS = 200_000

_SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<first_word bigint, label string>>, "
    "blocks array<struct<first_word bigint, width bigint, ranks array<int>>>"
)
_BLOCK_TYPE = pa.struct(
    {"first_word": pa.int64(), "width": pa.int64(), "ranks": pa.list_(pa.int32())}
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan every row for license phrases and notices, even if its `doc_id` is null or duplicated.

    Returns one row per input row, with only `doc_id`, `n_words`, `phrases` and `notices`. `phrases` lists every exact
    phrase match (`first_word`, `label`), and `notices` every matching block (`first_word`, `width`, `label`,
    `containment`). Word positions are zero-based. A null text has no words and no matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scanner = _Scanner.for_corpus(docs, templates, phrases, threshold)
    scanned = docs.select(
        "doc_id", make_text_udf(scanner.scan_texts, _SCAN_SCHEMA)("text").alias("found")
    )
    scanned = materialize(
        scanned.select(monotonically_increasing_id().alias("row"), "doc_id", "found.*")
    )
    matches = _match_templates(
        scanned.select("row", inline("blocks")), scanner.templates
    )
    notice = struct("first_word", "width", "label", "containment")
    notices = matches.groupBy("row").agg(
        array_sort(collect_set(notice)).alias("notices")
    )
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


@dataclass(frozen=True)
class _Template:
    """A template's sorted distinct word ranks, its block width, and the minimum overlap (`needed`) for a match."""

    label: str
    width: int
    ranks: list[int]
    needed: int

    @classmethod
    def of(cls, label: str, word_ranks: np.ndarray, threshold: float) -> "_Template":
        ranks = np.unique(word_ranks).tolist()
        min_overlap = next(
            count
            for count in range(1, len(ranks) + 1)
            if count / len(ranks) >= threshold
        )
        return cls(
            label,
            max(_MIN_BLOCK_WORDS, 2 << (len(word_ranks) - 1).bit_length()),
            ranks,
            min_overlap,
        )

    @property
    def prefix(self) -> list[int]:
        """Ranks used by the prefix filter. A block that contains none of them cannot reach the minimum overlap."""
        return self.ranks[: len(self.ranks) - self.needed + 1]


@dataclass(frozen=True)
class _Scanner:
    """Finds phrase matches and candidate blocks in texts.

    `vocabulary` holds the hashes of all template and phrase words. A word's index in it is its rank.
    """

    vocabulary: pa.Array
    templates: list[_Template]
    phrases: list[tuple[str, np.ndarray]]

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        templates: LabelledTexts,
        phrases: LabelledTexts,
        threshold: float,
    ) -> "_Scanner":
        pattern_spans = Spans.of(
            pa.array([text for _, text in (*templates, *phrases)], pa.string()),
            _SEPARATORS,
            True,
        )
        if (
            not pattern_spans.counts.all()
            or len(pattern_spans.starts) > _MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"each template and phrase needs a word, and all together {_MAX_TEMPLATE_WORDS} at most"
            )
        hashes = pa.array(np.unique(pattern_spans.hashes()))

        def count_words(totals: np.ndarray, texts: pa.Array) -> None:
            indices = _lookup_ranks(Spans.of(texts, _SEPARATORS, True), hashes)
            totals += np.bincount(indices[indices >= 0], minlength=len(hashes))

        vocabulary = hashes.take(
            np.argsort(
                aggregate_counts(docs.select("text"), (len(hashes),), count_words),
                kind="stable",
            )
        )
        pattern_ranks = iter(
            np.split(_lookup_ranks(pattern_spans, vocabulary), pattern_spans.bounds[1:])
        )
        return cls(
            vocabulary,
            [
                _Template.of(label, next(pattern_ranks), threshold)
                for label, _ in templates
            ],
            [(label, next(pattern_ranks)) for label, _ in phrases],
        )

    def scan_texts(self, texts: pa.Array) -> pa.Array:
        words = Spans.of(texts, _SEPARATORS, True)
        ranks = _lookup_ranks(words, self.vocabulary)
        return to_struct_array(
            n_words=words.counts,
            phrases=self._phrases(ranks, words.bounds),
            blocks=self._blocks(ranks, words.bounds),
        )

    def _phrases(self, ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
        matches = []
        for label, phrase in self.phrases:
            starts = np.flatnonzero(ranks == phrase[0])
            starts = starts[
                starts + len(phrase) <= offsets[_find_text_indices(starts, offsets) + 1]
            ]
            for position, rank in enumerate(phrase):
                starts = starts[ranks[starts + position] == rank]
            matches += [(start, label) for start in starts.tolist()]
        matches.sort()
        starts = np.array([start for start, _ in matches], np.int64)
        text_indices = _find_text_indices(starts, offsets)
        labels = pa.array([label for _, label in matches], pa.string())
        match_structs = to_struct_array(
            first_word=starts - offsets[text_indices], label=labels
        )
        return to_list_array(
            match_structs, np.bincount(text_indices, minlength=len(offsets) - 1)
        )

    def _blocks(self, ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each text's blocks that contain a prefix word of a same-width template. No other block can match."""
        blocks = [[] for _ in offsets[1:]]
        for width in sorted({template.width for template in self.templates}):
            templates = [
                template for template in self.templates if template.width == width
            ]
            min_overlap = min(template.needed for template in templates)
            stride = width // 2
            hits = np.flatnonzero(
                np.isin(
                    ranks, [rank for template in templates for rank in template.prefix]
                )
            )
            text_indices = _find_text_indices(hits, offsets)
            hit_blocks = set(
                zip(
                    text_indices.tolist(),
                    ((hits - offsets[text_indices]) // stride).tolist(),
                )
            )
            for text_idx, block_idx in sorted(
                hit_blocks
                | {
                    (text_idx, block_idx - 1)
                    for text_idx, block_idx in hit_blocks
                    if block_idx
                }
            ):
                block_ranks = ranks[offsets[text_idx] : offsets[text_idx + 1]][
                    block_idx * stride :
                ][:width]
                if (
                    len(distinct_ranks := sorted(set(block_ranks.tolist()) - {-1}))
                    >= min_overlap
                ):
                    blocks[text_idx].append((block_idx * stride, width, distinct_ranks))
        return pa.array(blocks, pa.list_(_BLOCK_TYPE))


def _lookup_ranks(words: Spans, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(words.hashes(), vocabulary).fill_null(-1).to_numpy()


def _find_text_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def _match_templates(blocks: DataFrame, templates: Sequence[_Template]) -> DataFrame:
    """Join blocks to matching templates, adding `label` and `containment`. A match repeats per shared prefix word."""
    spark = blocks.sparkSession
    min_overlap = col("needed")
    prefixes_df = create_literal_df(
        spark,
        [
            (
                template_id,
                template.width,
                rank,
                len(template.ranks) - position,
                template.needed,
            )
            for template_id, template in enumerate(templates)
            for position, rank in enumerate(template.prefix)
        ],
        "template int, width bigint, rank int, template_rest int, needed int",
    )
    templates_df = create_literal_df(
        spark,
        [
            (template_id, template.label, template.ranks)
            for template_id, template in enumerate(templates)
        ],
        "template int, label string, template_ranks array<int>",
    )
    length_filter = size("ranks") >= min_overlap
    positional_filter = (
        least(size("ranks") - col("place"), "template_rest") >= min_overlap
    )
    overlap = size(array_intersect("ranks", "template_ranks"))
    # _MAX_TEMPLATE_WORDS bounds the size of both broadcast tables.
    return (
        blocks.select("*", posexplode("ranks").alias("place", "rank"))
        .join(broadcast(prefixes_df), ["width", "rank"])
        .where(length_filter & positional_filter)
        .join(broadcast(templates_df), "template")
        .where(overlap >= min_overlap)
        .withColumn("containment", overlap / size("template_ranks"))
    )
