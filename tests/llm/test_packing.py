"""Tests for packing plans and for reconstructing documents from packed sequences."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lapsewatch.llm.packing_plan import plan_packing
from lapsewatch.llm.queries import BYTE_TOKENIZER
from lapsewatch.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_fuzz_strings,
    reference_token_ids,
    with_conflicting_columns,
)


def count_sequences(plan) -> int:
    return sum(pattern.sequences for pattern in plan)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_packs_every_piece_exactly_once(length_counts):
    packed_counts = Counter()
    for contents, num_sequences in plan_packing(length_counts, 30):
        assert (
            num_sequences > 0
            and 0 < sum(length * count for length, count in contents) <= 30
        )
        for length, count in contents:
            packed_counts[length] += count * num_sequences
    assert packed_counts == length_counts


def test_exact_fit_outperforms_best_fit_decreasing():
    # Best-fit decreasing pairs 51 with 27 and ends up needing eleven sequences instead of nine.
    assert count_sequences(plan_packing({51: 6, 27: 6, 26: 6, 23: 12}, 100)) == 9


def test_padding_overhead_is_low():
    rng = Random(1)
    lengths = [min(1024, int(rng.lognormvariate(5.5, 0.7)) + 1) for _ in range(20_000)]
    assert (
        count_sequences(plan_packing(Counter(lengths), 1024))
        < 1.002 * sum(lengths) / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark, many_tasks):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_strings(80),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "a long one " * 20_000,
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts), "pieces length offset"
    ).coalesce(2)
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, BYTE_TOKENIZER, 64, end_id=2), 64
    )
    sequence_rows = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    sequences = [np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows]
    assert max(map(len, sequences)) == 64

    restored = [[] for _ in texts]
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == [[*ids, 2] for ids in reference_token_ids(BYTE_TOKENIZER, texts)]


def test_handles_edge_case_rows_and_conflicting_columns(spark, many_tasks):
    pieces = create_small_df(spark, [(None, 5)] * 40, "doc_id long, length long")
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces, "rank salt row serial offset"), 10
    ).collect()
    assert {(p.sequence_id, p.offset) for p in packed_rows} == {
        (n // 2, n % 2 * 5) for n in range(40)
    }
    assert {piece.rank for piece in packed_rows} == {"extra"}
    assert (
        pack_pieces(
            tokenize_into_pieces(corpus(spark, []), BYTE_TOKENIZER, 8, 2), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_pieces(pieces, 4)
