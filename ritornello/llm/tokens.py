"""Exact token counts for a byte-level BPE tokenizer, with a fast path for single-token words.

A tokenizer splits text into pre-tokens, roughly words, and applies BPE merges to each independently. Most pre-tokens in
real text are vocabulary entries. The merges are not guaranteed to reproduce an entry, so each one is verified by
encoding it before the job. Pre-tokens that match a verified entry count as one token, and only the rest go through BPE.
"""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length
from tokenizers import Tokenizer, models, pre_tokenizers

from ritornello.llm.texts import to_byte_buffer, segment_sums, make_text_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}

# English contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _SYMBOL, _SPACE = range(4)
_REMEMBERED_PRE_TOKENS = 500_000
_REMEMBERED_BYTES = 32


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the `n_bytes` and `n_tokens` columns. Both are 0 for null text."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", tokenizer_path)}
    )


def token_count(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Return the token count of the full text. No special tokens are added; any already in the text count as one each.

    `tokenizer_path` is a `tokenizers` JSON file on the submitting machine and defaults to `DEFAULT_TOKENIZER` in
    `$TOKENIZER_DIR`. Anything other than plain byte-level BPE raises `ValueError`. Invalid UTF-8 bytes are counted
    as replacement characters.
    """
    counter = _load_token_counter(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return make_text_udf(counter.count_tokens, "bigint")(make_valid_utf8(text))


def find_standalone_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Return the vocabulary entries that encode to a single token on their own."""
    codepoint_to_byte = {
        codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()
    }
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    standalone_tokens = [
        token for token in vocab if len(tokenizer.model.tokenize(token)) == 1
    ]
    return [
        token.translate(codepoint_to_byte).encode("latin-1")
        for token in standalone_tokens
    ]


@dataclass(frozen=True)
class _TokenCounter:
    """Per-task token counter that caches character classes and the token counts of pre-tokens."""

    model_settings: Mapping
    whole: pa.Array
    special_pattern: str
    merged: dict[bytes, int] = field(default_factory=dict)
    kinds: dict[int, int] = field(default_factory=dict)

    def count_tokens(self, texts: pa.Array) -> pa.Array:
        if not self.special_pattern:
            return pa.array(self._count_ordinary(texts))
        parts = pc.split_pattern_regex(texts, self.special_pattern)
        return pa.array(
            segment_sums(
                self._count_ordinary(parts.flatten()) + 1, parts.offsets.to_numpy()
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = to_byte_buffer(texts)
        pre_token_offsets = _pre_token_bounds(
            data, text_offsets, self._kind_of_bytes(data)
        )
        buffers = [None, pa.py_buffer(pre_token_offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(pre_token_offsets) - 1, buffers
        )
        needs_bpe = ~pc.is_in(pre_tokens, self.whole).to_numpy(zero_copy_only=False)
        bpe_inputs = pre_tokens.filter(needs_bpe).dictionary_encode()
        bpe_counts = [
            self.merged.get(piece) or self._merge(piece)
            for piece in bpe_inputs.dictionary.to_numpy(False)
        ]
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_bpe] = np.array(bpe_counts, np.int64)[
            bpe_inputs.indices.to_numpy()
        ]
        return segment_sums(counts, np.searchsorted(pre_token_offsets, text_offsets))

    @cached_property
    def _model(self) -> models.BPE:
        """The BPE model. The library's cache is disabled: it outlives the model and would grow with every task."""
        return models.BPE(**self.model_settings, cache_capacity=0)

    def _merge(self, pre_token: bytes) -> int:
        count = len(
            self._model.tokenize(
                pre_token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
        )
        if (
            len(pre_token) <= _REMEMBERED_BYTES
            and len(self.merged) < _REMEMBERED_PRE_TOKENS
        ):
            self.merged[pre_token] = count
        return count

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(bytes(self._kinds_of(range(256)))), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_codepoints, inverse = np.unique(codepoints, return_inverse=True)
        utf8_widths = 2 + (codepoints >= 0x800) + (codepoints >= 0x10000).astype(int)
        classes[non_ascii] = np.array(
            self._kinds_of(unique_codepoints.tolist()), np.uint8
        )[inverse].repeat(utf8_widths)
        return classes

    def _kinds_of(self, codepoints: range | list[int]) -> list[int]:
        self.kinds.update(
            {
                cp: _classify_character(chr(cp))
                for cp in codepoints
                if cp not in self.kinds
            }
        )
        return [self.kinds[cp] for cp in codepoints]


def _classify_character(character: str) -> int:
    """Classify a character by probing the library's pre-tokenizer, whose Unicode tables are the source of truth."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
    return next(
        (
            char_class
            for char_class, probe in probes.items()
            if len(pre_tokenize(probe + character)) == 1
        ),
        _SPACE,
    )


def _pre_token_bounds(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the start offset of each byte-level pre-token, followed by the end offset of the data.

    A pre-token is a run of one character class. The last whitespace character before other text is split from its run,
    and attached to that text if it is a plain space. An apostrophe that starts a pre-token is grouped with a following
    contraction suffix.
    """
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_space = np.flatnonzero(
        (char_classes == _SPACE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := (data[last_space] & 0xC0) == 0x80).any():
        last_space -= is_continuation_byte
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary)


@cache
def _load_token_counter(path: str) -> _TokenCounter:
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    settings = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(settings):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer with the standard split and no normalizer"
        )
    special_tokens = sorted(
        (token["content"] for token in settings["added_tokens"]), key=len, reverse=True
    )
    pattern = "|".join(map(re.escape, special_tokens))
    model_settings = {
        name: value
        for name, value in settings["model"].items()
        if name != "type" and value is not None
    }
    model_settings["merges"] = [*map(tuple, model_settings["merges"])]
    return _TokenCounter(
        model_settings,
        pa.array(find_standalone_tokens(tokenizer), pa.large_binary()),
        pattern,
    )


def _is_plain_byte_level(settings: Mapping) -> bool:
    pre_tok = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and (
            pre_tok.get("type"),
            pre_tok.get("add_prefix_space"),
            pre_tok.get("use_regex"),
        )
        == ("ByteLevel", False, True)
        and model["type"] == "BPE"
        and not model["dropout"]
        and not any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
