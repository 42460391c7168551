"""Tests for exact and fuzzy matching of license notices."""

from random import Random

import pytest

from lapsewatch.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import index_rows_by


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_returns_expected_spans_and_labels(spark):
    texts = [
        "Café 😀 -- MIT\n  License; cc by CC-BY",
        "see the GNU Genral Publc License.",
        "permit licenses for the apache",
        "license to occ by",
    ]
    rows = index_rows_by(scan_licenses(corpus(spark, texts)), "doc_id")
    matches = {
        doc_id: [
            (texts[doc_id][n.start : n.end], n.first_word, n.edits) for n in row.notices
        ]
        for doc_id, row in rows.items()
    }
    assert matches == {
        0: [("MIT\n  License", 2, 0), ("cc by", 4, 0), ("CC-BY", 6, 0)],
        1: [("GNU Genral Publc License", 2, 2)],
        2: [],
        3: [],
    }
    assert [rows[doc_id].labels for doc_id in range(3)] == ["cc-by,mit", "gpl", ""]
    assert [rows[doc_id].score for doc_id in range(3)] == pytest.approx(
        [1, 1 - 2 / 26, 0]
    )


def test_seed_based_search_matches_brute_force(spark):
    rng = Random(1)
    notice = LicenseNotice("demo", "open demo license", 3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(text))
            suffix = text[pos + rng.randrange(2) :]
            text = text[:pos] + rng.choice(["", " ", "x", "é"]) + suffix
        return text

    texts = [
        f"{generate_random_text(rng, n % 2)} {add_typos(notice.phrase)} {'a' * (n % 3)}"
        for n in range(600)
    ]
    for row in scan_licenses(corpus(spark, texts), [notice]).collect():
        tokens = row.text.split()
        spans = [
            " ".join(tokens[start:end])
            for end in range(len(tokens) + 1)
            for start in range(end)
        ]
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        assert min([n.edits for n in row.notices], default=4) == min(
            min_distance, 4
        ), row.text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_random_text(Random(2), 300_000) + " Apache License"
    docs = corpus(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text],
        [None] * len(EDGE_CASE_TEXTS) + [7, 7],
    )
    rows = scan_licenses(
        with_conflicting_columns(docs, "notices score other")
    ).collect()
    assert [(r.doc_id, r.n_words, r.labels, r.other) for r in rows if r.score] == [
        (7, 300_002, "apache", "extra")
    ] * 2
    assert scan_licenses(corpus(spark, [])).count() == 0
    assert scan_licenses(corpus(spark, [None])).first().notices == []
    with pytest.raises(ValueError, match="lower-case"):
        scan_licenses(docs, [LicenseNotice("mit", "MIT License", 1)])
