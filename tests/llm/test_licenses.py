from random import Random

import pytest

from ritornello.llm import folders, queries
from ritornello.llm.license_notices import PHRASES, TEMPLATES
from ritornello.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_license_phrases(words: list[str]) -> list[tuple]:
    tokenized_phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    return [
        (pos, label)
        for pos in range(len(words))
        for label, tokens in tokenized_phrases
        if words[pos : pos + len(tokens)] == tokens
    ]


def match_license_templates(words: list[str], threshold: float) -> list[tuple]:
    """Find template matches by brute force, comparing every block of words with every template."""
    matches = set()
    for label, text in TEMPLATES:
        template = tokenize_words(text, WORD_PATTERN)
        width = next(width for width in (16, 32, 64, 128) if width >= 2 * len(template))
        for pos in range(0, len(words), width // 2):
            containment = len(set(template) & set(words[pos : pos + width])) / len(
                set(template)
            )
            if containment >= threshold:
                matches.add((pos, width, label, containment))
    return sorted(matches)


def with_damaged_notice(seed: int) -> str:
    """Generate synthetic text containing a license notice with randomly dropped words and added line breaks."""
    rng = Random(seed)
    notice = [
        word
        for word in rng.choice(TEMPLATES)[1].split()
        if rng.random() > seed % 4 / 10
    ]
    words = [
        *generate_words(rng, rng.randrange(60)),
        *notice,
        *generate_words(rng, rng.randrange(20)),
    ]
    return "".join(word + rng.choice("  \n") for word in words)


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_candidate_filters_cause_no_false_negatives(spark, threshold):
    edge_cases = [
        "ends in cc",
        "by nothing. general public",
        "license",
        "CC-BY cc_by ccby cc by",
    ]
    edge_cases += [
        "all rights reserved " * 50,
        "far " * 20_000 + "Released under the MIT License",
    ]
    texts = [*map(with_damaged_notice, range(200)), *EDGE_CASE_TEXTS, *edge_cases]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[4])]
    scanned = scan_licenses(
        with_conflicting_columns(table(spark, rows)).coalesce(2), threshold=threshold
    ).collect()
    tokenized_rows = [(n, tokenize_words(text, WORD_PATTERN)) for n, text in rows]
    expected = [
        (
            n,
            len(words),
            find_license_phrases(words),
            match_license_templates(words, threshold),
        )
        for n, words in tokenized_rows
    ]
    assert sum(bool(row[3]) for row in expected) > 50
    assert_same_rows(
        [
            (*row[:2], [*map(tuple, row.phrases)], [*map(tuple, row.notices)])
            for row in scanned
        ],
        expected,
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(table(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(table(spark, []), templates=[("blank", "...")])


def test_labels_only_sample_documents_that_mention_licenses(spark, sample_dir):
    texts = dict(
        collect_rows(folders.read_documents(spark, sample_dir), "doc_id", "text")
    )
    findings = queries.license_findings(spark, sample_dir).collect()
    assert len(findings) == len(texts)
    for row in findings:
        words = tokenize_words(texts[row.doc_id], WORD_PATTERN)
        positions = [pos for pos, _ in find_license_phrases(words)]
        base_labels = sorted({label for _, label in find_license_phrases(words)})
        assert row[1:5] == (
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        license_names = {
            "apache": "Apache License",
            "mit": "MIT License",
            "cc-by-nc": "CC BY-NC",
        }
        mentioned = {
            label for label, name in license_names.items() if name in texts[row.doc_id]
        }
        assert row.base_labels == ",".join(base_labels)
        assert (
            set(base_labels)
            <= set(row.labels.split(",")) - {""}
            <= {*base_labels, *mentioned}
        )
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
    assert {"apache", "mit", "cc-by,cc-by-nc", "gpl", "reserved"} <= {
        row.labels for row in findings
    }
