import os
from random import Random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ritornello.llm import folders, queries
from ritornello.llm.tokens import (
    DEFAULT_TOKENIZER,
    count_tokens,
    token_count,
    find_standalone_tokens,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def count_bytes_and_tokens(tokenizer: Tokenizer, rows) -> list[tuple]:
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, encoded)
    ]


def test_counts_match_reference_tokenizer_on_edge_cases_and_random_texts(
    spark, library
):
    pieces = [
        *"'stmdveZ1²!é漢😀́\0\x1c\x85 　\n\t",
        " ",
        "  ",
        "re",
        "ll",
        "'s",
        "<|endoftext|>",
        "<|end",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(20_000)]
    unicode_texts = [
        f"a{chr(code_point)}1{chr(code_point)} "
        for code_point in range(0, 0x33000, 7)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    long_text = " ".join(generate_words(rng, 400_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, *unicode_texts, long_text]),
        (None, "no id"),
        (3, "one"),
    ]
    counts = count_tokens(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(
        collect_rows(counts, "doc_id", "n_bytes", "n_tokens"),
        count_bytes_and_tokens(library, rows),
    )
    assert "Exchange" not in get_executed_plan(counts)


def test_vocab_entry_unreachable_by_merges_is_not_a_standalone_token(spark, tmp_path):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert {token for token in find_standalone_tokens(tokenizer) if len(token) > 1} == {
        b"ab",
        b"bc",
    }
    counts = count_tokens(
        table(spark, enumerate(["abc", "bc", ""])), str(tmp_path / "tiny.json")
    )
    assert sorted(collect_rows(counts, "doc_id", "n_tokens")) == [
        (0, 2),
        (1, 1),
        (2, 0),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        token_count(
            "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_invalid_bytes_count_as_replacement_characters(spark, library):
    # The text is deliberately invalid UTF-8.
    counts = count_tokens(spark.sql("SELECT CAST(X'61FF20C3' AS STRING) AS text"))
    assert collect_rows(counts, "n_bytes", "n_tokens") == [
        (4, len(library.encode("a\ufffd \ufffd")))
    ]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(table(spark, [])).collect() == []


def test_counts_sample_tokens_and_flags_documents_over_limit(
    spark, sample_dir, library
):
    expected = count_bytes_and_tokens(
        library,
        collect_rows(folders.read_documents(spark, sample_dir), "doc_id", "text"),
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir).collect(),
        [(*row, row[2] > 512) for row in expected],
    )
