"""Tests for source mixing: per-source targets, exact word budgets and epochs."""

from collections import Counter
from random import Random

import pytest

from lapsewatch.llm.mixing import (
    Mixture,
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from lapsewatch.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, index_rows_by

SCHEMA = "doc_id long, text string, source string"
CYCLING_MIXTURE = Mixture(cycling_weights([1, 2, 3]))


@pytest.fixture
def docs(spark):
    """Four sources with 900, 55, 5 and 40 words, whose cycling weights are 1, 2, 3 and 1."""
    rng = Random(1)
    doc_counts = {"B": 180, "a": 11, "é": 1, None: 8}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, f" {generate_random_text(rng, 5)}\n", source)
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, SCHEMA)


def total_by_source(rows, value_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(docs, many_tasks):
    plan = plan_mix(docs, CYCLING_MIXTURE).collect()
    targets = {"B": 700, "a": 165, "é": 15, None: 120}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert total_by_source(plan, lambda row: row.taken) == targets


def test_documents_are_truncated_to_exact_word_budget(docs, many_tasks):
    mixture = Mixture(named_weights({"B": 1, "a": 1}), share=0.254)
    plan = index_rows_by(plan_mix(docs, mixture), "doc_id")
    assert Counter((row.source, row.taken) for row in plan.values() if row.taken) == {
        ("B", 5): 25,
        ("B", 2): 1,
        ("a", 15): 3,
        ("a", 12): 1,
        ("a", 10): 7,
    }
    originals = index_rows_by(docs, "doc_id")
    mixed_rows = mix_sources(docs, mixture).collect()
    assert all(originals[row.doc_id].text.startswith(row.text) for row in mixed_rows)
    for doc_id, row in plan.items():
        assert (
            sum(len(words(copy.text)) for copy in mixed_rows if copy.doc_id == doc_id)
            == row.taken
        )


def test_partitioning_does_not_change_the_mix(docs, many_tasks):
    assert_same_rows(
        plan_mix(docs.repartition(7), CYCLING_MIXTURE),
        plan_mix(docs.coalesce(1), CYCLING_MIXTURE),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [(1, None, "silent")]
    rows += [(2, "same three words", None)] * 40 + [(3, "w " * 200_000, "long")]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "size taken row order name"
    )
    plan = plan_mix(docs, CYCLING_MIXTURE).collect()
    mixed_df = mix_sources(docs, CYCLING_MIXTURE)
    targets = Counter({row.source: round(row.target) for row in plan})
    assert len(plan) == len(rows) and mixed_df.columns == docs.columns
    assert total_by_source(plan, lambda row: row.taken) == targets
    assert (
        total_by_source(mixed_df.collect(), lambda row: len(words(row.text))) == targets
    )
    assert mix_sources(docs.limit(0), CYCLING_MIXTURE).count() == 0
