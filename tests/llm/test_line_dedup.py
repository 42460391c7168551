"""Tests for line-level deduplication, checked against a brute-force reference."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from lapsewatch.llm.line_dedup import (
    RunLengthThreshold,
    dedup_lines,
    drop_repeated_lines,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import index_rows_by


def find_repeated_spans(
    texts: list[str], threshold: RunLengthThreshold
) -> list[list[int]]:
    seen, removed_by_doc = set(), []
    for text in texts:
        lines = [
            (line_no, line)
            for line_no, line in enumerate(text.split("\n"))
            if words(line)
        ]
        removed_lines = set()
        bounds = [*(line_no for line_no, _ in lines), text.count("\n") + 1]
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                span = tuple(line for _, line in lines[start : end + 1])
                meets_threshold = (
                    len(span) >= threshold.min_lines
                    or sum(map(len, span)) >= threshold.min_chars
                )
                if meets_threshold and span in seen:
                    removed_lines.update(range(bounds[start], bounds[end + 1]))
                seen.add(span)
        removed_by_doc.append(sorted(removed_lines))
    return removed_by_doc


@pytest.mark.parametrize(
    "length",
    [RunLengthThreshold(), RunLengthThreshold(1), RunLengthThreshold(5, 10_000)],
)
def test_matches_brute_force(spark, many_tasks, length):
    rng = Random(1)
    lines = [
        "",
        " ",
        "home",
        "home",
        "menu",
        "end",
        "é" * 100,
        "b" * 100,
        "c" * 199,
        "d" * 200,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    rows = index_rows_by(dedup_lines(corpus(spark, texts), length), "doc_id")
    for doc_id, removed_lines in enumerate(find_repeated_spans(texts, length)):
        remaining_lines = [
            line
            for n, line in enumerate(texts[doc_id].split("\n"))
            if n not in removed_lines
        ]
        assert (rows[doc_id].removed_lines, rows[doc_id].text) == (
            removed_lines,
            "\n".join(remaining_lines),
        )


def test_removes_duplicates_and_preserves_other_columns(spark):
    long_text = "\n".join(f"line {line_no}" for line_no in range(30_000))
    passage = generate_random_text(Random(2), 60)
    texts = [f"{long_text}\n{passage}", long_text, f"new\n{passage}\nend", None, ""]
    docs = with_conflicting_columns(
        corpus(spark, texts), "row removed lines document n_lines"
    )
    rows = index_rows_by(
        drop_repeated_lines(docs.withColumn("n_chars", lit(0))), "doc_id"
    )
    expected = {0: texts[0], 2: "new\nend", 3: None, 4: ""}
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected
    assert tuple(rows[2]) == (2, "new\nend", *["extra"] * 5, 7)


def test_handles_edge_case_rows(spark):
    passage = "one\ntwo\nthree"
    docs = corpus(
        spark,
        [passage, passage, passage, passage, *EDGE_CASE_TEXTS],
        [None, 5, 5, 6] + [9] * len(EDGE_CASE_TEXTS),
    )
    rows = dedup_lines(docs).collect()
    assert len(rows) == 4 + len(EDGE_CASE_TEXTS)
    assert {(row.doc_id, row.text) for row in rows if row.removed_lines} == {
        (None, ""),
        (6, ""),
    }
    assert {row.text for row in rows if row.doc_id == 9} == set(EDGE_CASE_TEXTS)
    assert dedup_lines(corpus(spark, [])).count() == 0
