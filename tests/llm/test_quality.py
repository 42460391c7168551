"""Tests for the quality rules, and for suffix arrays against a naive search."""

from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.quality import drop_low_quality, evaluate_quality
from lapsewatch.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import index_rows_by


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_and_repeats_match_naive_search(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(*_suffixes_to_texts(suffixes))
    ]

    text = "".join(map(str, symbols))
    spans = [(a, b) for b in range(len(text) + 1) for a in range(b)]
    repeated = {
        (a, b) for a, b in spans if text.find(text[a:b]) != text.rfind(text[a:b])
    }
    maximal = {(a, b) for a, b in repeated if not {(a - 1, b), (a, b + 1)} & repeated}
    assert list(zip(*find_maximal_repeats(np.array(symbols, np.int64)))) == sorted(
        maximal
    )


def _suffixes_to_texts(suffixes):
    texts = ["".join(map(str, suffix)) for suffix in suffixes]
    return texts, texts[1:]


def test_metrics_match_hand_computed_values(spark):
    texts = ["a b c x a b c\n#é|\n \n \n#é|", "z z z z", "a b c", "a b c"]
    rows = index_rows_by(evaluate_quality(corpus(spark, texts)), "doc_id")
    metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "longest_repeat",
    )
    assert [[rows[doc_id][metric] for metric in metrics] for doc_id in range(4)] == [
        [9, 13, 4, 1, 6, 3],
        [4, 4, 0, 0, 4, 3],
        [3, 3, 0, 0, 0, 0],
        [3, 3, 0, 0, 0, 0],
    ]


def test_each_rule_rejects_violating_documents(spark):
    rng = Random(1)
    short_passage = generate_random_text(rng, 30)
    long_passage = generate_random_text(rng, 201)
    expected_reasons = {
        generate_random_text(rng, 50): "",
        generate_random_text(rng, 300_000): "",
        generate_random_text(rng, 49): "too_short",
        " ".join(f"buy it now {n}" for n in range(20)): "short_repeats",
        f"{short_passage} {generate_random_text(rng, 100)} {short_passage}": "covered_fraction",
        f"{long_passage} {generate_random_text(rng, 5000)} {long_passage}": "longest_repeat",
        generate_random_text(rng, 60).replace(" ", " | "): "symbols",
        "la " * 100_000: "short_repeats,covered_fraction,longest_repeat",
    }
    results = evaluate_quality(corpus(spark, list(expected_reasons))).collect()
    assert [row.reasons for row in results] == [
        expected_reasons[row.text] for row in results
    ]
    assert sorted(row.doc_id for row in results if row.kept) == [0, 1]
    assert sorted(row.doc_id for row in results if row.base_failed) == [2, 3, 7]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    clean_text = generate_random_text(Random(2), 80)
    docs = corpus(
        spark,
        [*EDGE_CASE_TEXTS, clean_text, clean_text],
        [None] * len(EDGE_CASE_TEXTS) + [7, 7],
    )
    docs = with_conflicting_columns(docs, "kept n_words row")
    assert all(
        row.n_words == len(words(row.text)) for row in evaluate_quality(docs).collect()
    )
    assert (
        drop_low_quality(docs).collect()
        == [(7, clean_text, "extra", "extra", "extra")] * 2
    )
    assert evaluate_quality(corpus(spark, [])).count() == 0
    assert not evaluate_quality(corpus(spark, [None])).first().kept
