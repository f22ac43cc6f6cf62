import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ritornello.llm.tallies import aggregate_counts
from ritornello.llm.texts import Spans, iter_chunks
from tests.llm.corpus import table, tokenize_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb\0é \n", max_size=40), max_size=8), st.integers(0, 3))
def test_hashes_are_equal_iff_words_are_equal(texts, offset):
    spans = Spans.of(pa.array(texts, pa.string())[offset:], fold_case=True)
    words = [word for text in texts[offset:] for word in tokenize_words(text)]
    assert spans.counts.tolist() == [
        len(tokenize_words(text)) for text in texts[offset:]
    ]
    assert (
        len(set(zip(words, spans.hashes())))
        == len(set(words))
        == len(set(spans.hashes()))
    )


def test_chunks_preserve_all_rows_and_have_bounded_size():
    texts = ["a" * 900_000, None, "b" * 5_000_000, *["c" * 100_000] * 50]
    chunks = [chunk.to_pylist() for (chunk,) in iter_chunks(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    assert all(sum(map(len, chunk[1:])) <= 2 << 20 for chunk in chunks)


def test_aggregate_counts_is_exact_for_large_and_negative_totals(spark):
    def accumulate(totals, ids, texts):
        np.add.at(
            totals,
            (ids.to_numpy() % 2, ids.to_numpy() * 1000),
            (ids.to_numpy() - 20) ** 9,
        )

    rows = [(n % 50, "") for n in range(200)]
    expected = np.zeros((2, 50_000), np.int64)
    accumulate(expected, pa.array([n for n, _ in rows]), None)
    assert (
        aggregate_counts(
            table(spark, rows).select("doc_id", "text").repartition(3),
            expected.shape,
            accumulate,
        )
        == expected
    ).all()
