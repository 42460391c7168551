"""Tests that token counts from the compiled transducer match the tokenizer library."""

from functools import cache
from random import Random

import pyarrow as pa
import pytest

from lapsewatch.llm import token_counts, transducer
from lapsewatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_fuzz_strings,
    reference_token_ids,
    generate_random_text,
    with_conflicting_columns,
)


def assert_counts_match_reference(docs):
    rows = count_tokens(docs, WORD_TOKENIZER).collect()
    assert len(rows) == docs.count()
    for row, ids in zip(
        rows,
        reference_token_ids(WORD_TOKENIZER, [row.text for row in rows]),
        strict=True,
    ):
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(ids),
        ), row.text


def test_handles_edge_case_characters(spark):
    assert_counts_match_reference(
        corpus(spark, EDGE_CASE_TEXTS + generate_fuzz_strings(1500)).coalesce(1)
    )


def test_handles_words_longer_than_a_chunk(spark):
    long_word = generate_random_text(Random(1), 3000).replace(" ", "")
    texts = [
        "x" + "a" * 50_001,
        "ha" * 9000,
        "=" * 7777,
        "7" * 999,
        "日本" * 900,
        long_word,
    ]
    assert_counts_match_reference(
        corpus(spark, [*texts, "so it goes " * 100_000]).coalesce(1)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus(spark, ["twice", "twice", None], [1, 1, None])
    assert_counts_match_reference(with_conflicting_columns(docs, "n_tokens n_bytes"))
    assert_counts_match_reference(corpus(spark, []))


def test_counts_are_correct_with_small_table_and_state_eviction(monkeypatch):
    monkeypatch.setattr(transducer, "TABLE_BITS", 6)
    monkeypatch.setattr(transducer, "MOST_STATES", 100)
    monkeypatch.setattr(
        token_counts, "_transducer", cache(transducer.CountingTransducer)
    )
    for texts in (generate_fuzz_strings(200), generate_fuzz_strings(200, seed=2)):
        counts = token_counts._count(read_tokenizer(WORD_TOKENIZER), pa.array(texts))
        expected = list(map(len, reference_token_ids(WORD_TOKENIZER, texts)))
        assert counts.field("n_tokens").to_pylist() == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="lower-cased words"):
        count_tokens(corpus(spark, []), BYTE_TOKENIZER)
