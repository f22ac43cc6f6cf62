import re
from collections import Counter
from random import Random

import pytest

from ritornello.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table

VERSIONS_SCHEMA = "old string, new string"


def split_paragraphs(text: str | None) -> list[str]:
    return re.findall(r"[^\r\n]+", text or "")


def generate_edited_pair(
    seed: int, num_paragraphs: int, num_edits: int
) -> tuple[str, str]:
    rng = Random(seed)
    old = [
        f"paragraph {rng.randrange(2 * num_paragraphs)}" for _ in range(num_paragraphs)
    ]
    new = list(old)
    for _ in range(num_edits):
        pos = rng.randrange(len(new) + 1)
        new[pos : pos + rng.randrange(2)] = [f"edit {rng.random()}"] * rng.randrange(3)
    return "\n".join(old), "\n".join(new)


@pytest.fixture(scope="module")
def compared(spark):
    pairs = [generate_edited_pair(seed, 40, seed % 50) for seed in range(300)] + [
        generate_edited_pair(0, 200_000, 2),
        generate_edited_pair(1, 5000, 4000),
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    columns = {
        "found": compare_versions("old", "new"),
        "from_prints": compare_fingerprints(fingerprint("old"), fingerprint("new")),
        **{f"{side}_digests": paragraph_digests(side) for side in ("old", "new")},
        **{f"{side}_print": fingerprint(side) for side in ("old", "new")},
    }
    return table(spark, pairs, VERSIONS_SCHEMA).withColumns(columns).collect()


def test_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = split_paragraphs(row.old)
        new = split_paragraphs(row.new)
        paragraph_by_digest = dict(
            zip(row.old_digests + row.new_digests, old + new, strict=True)
        )
        before, after = Counter(old), Counter(new)
        assert (
            Counter(map(paragraph_by_digest.get, row.found.removed)) == before - after
        )
        assert Counter(map(paragraph_by_digest.get, row.found.added)) == after - before
        assert row.found.likeness == (
            (before & after).total() / (before | after).total() if old or new else 1
        )
        assert (row.old_print == row.new_print) == (before == after)


def test_cell_count_scales_with_diff_size_not_text_size(compared):
    cells = {len(row.old_digests): row.found.cells for row in compared}
    assert cells[200_000] == DEFAULT_CELLS and cells[5000] > 4000


def test_fingerprint_diff_matches_text_diff_or_is_null(compared):
    assert all(
        row.from_prints == (row.found if row.found.cells == DEFAULT_CELLS else None)
        for row in compared
    )


def test_missing_or_incompatible_fingerprint_returns_null(spark):
    comparisons = [
        compare_fingerprints(fingerprint("old"), other)
        for other in ("old", "new", fingerprint("old", 48))
    ]
    assert tuple(
        table(spark, [("é", None)], VERSIONS_SCHEMA).select(*comparisons).first()
    ) == (None, None, None)


def test_empty_input_returns_no_comparisons(spark):
    assert (
        table(spark, [], VERSIONS_SCHEMA)
        .select(fingerprint("old"), compare_versions("old", "new"))
        .collect()
        == []
    )
