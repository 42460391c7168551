"""Round-trip tests for the fragment cache, Simple-8b encoding and token shard files."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import tokenizing
from lapsewatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lapsewatch.llm.simple8b import EncodedIds
from lapsewatch.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_fuzz_strings,
    reference_token_ids,
    with_conflicting_columns,
)

id_runs_strategy = st.lists(
    st.tuples(st.integers(0, 32), st.integers(0, 2), st.integers(1, 700))
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_fragment_cache_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_FRAGMENTS", 500)
    definition = tokenizing.read_tokenizer(name)
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [""],
        ["a"],
        generate_fuzz_strings(500),
        generate_fuzz_strings(500, seed=2),
        generate_fuzz_strings(50),
    ):
        flat_ids, offsets = tokenizing.encode_documents(definition, pa.array(texts), 2)
        encoded = [ids.tolist() for ids in np.split(flat_ids, offsets[1:-1])]
        assert encoded == [[*ids, 2] for ids in reference_token_ids(name, texts)]


@settings(deadline=None)
@given(id_runs_strategy, st.data())
def test_simple8b_round_trips_any_slice(runs, data):
    ids = np.array(
        [max(0, 2**bits - 1 - delta) for bits, delta, n in runs for _ in range(n)],
        "<u4",
    )
    split, start, stop = (data.draw(st.integers(0, len(ids))) for _ in range(3))
    encoded = EncodedIds.concatenate(
        [EncodedIds.encode(ids[:split]), EncodedIds.encode(ids[split:])]
    )
    assert np.array_equal(encoded.decode(0, len(encoded)), ids)
    start, stop = sorted((start, stop))
    assert np.array_equal(encoded.decode(start, stop), ids[start:stop])


def test_simple8b_words_match_hand_computed_values():
    encoded = EncodedIds.encode(np.array([0] * 60 + [4, 50_000, 0, 30_000], "<u4"))
    sixty_slot_word = (2 << 60) + 2**60 - 1
    four_slot_word = (12 << 60) + 5 + (1 << 30) + (30_001 << 45)
    assert encoded.words.tolist() == [sixty_slot_word, four_slot_word]
    assert encoded.escapes.tolist() == [50_000]
    assert encoded.offsets.tolist() == [[0, 0, 0], [64, 2, 1]]


def test_token_files_contain_every_document_in_order(spark, many_tasks, output):
    texts = [
        "no id",
        "twice",
        "twice",
        *EDGE_CASE_TEXTS,
        "a long one " * 120_000,
        *generate_fuzz_strings(60),
    ]
    doc_ids = [None, -3, -3, *range(len(texts) - 3)]
    docs = with_conflicting_columns(
        corpus(spark, texts[::-1], doc_ids[::-1]), "ids start"
    )
    write_token_files(docs, output, WORD_TOKENIZER, end_id=2, shard_ids=1000)
    # Simulate an orphaned shard left by a failed task attempt.
    Path(output, "shards", "000000-0000-lost.s8b").write_bytes(b"cut off")

    rows = read_token_files(spark, output).orderBy("start").collect()
    expected = [[*ids, 2] for ids in reference_token_ids(WORD_TOKENIZER, texts)]
    assert [row.doc_id for row in rows] == doc_ids
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output, WORD_TOKENIZER, end_id=2)


def test_empty_corpus(spark, output):
    write_token_files(corpus(spark, []), output, WORD_TOKENIZER, end_id=2)
    assert read_token_files(spark, output).count() == 0
