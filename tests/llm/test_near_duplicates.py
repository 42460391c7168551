"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import frames, inverted_join
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from lapsewatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lapsewatch.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_random_text,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lower_words = [word.encode().lower() for word in words(text)]
        starts = range(max(len(lower_words) - shingle_size + 1, bool(lower_words)))
        shingle_sets.append(
            {tuple(lower_words[start : start + shingle_size]) for start in starts}
        )
    labels = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            labels[np.isin(labels, labels[[i, j]])] = labels[[i, j]].min()
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_random_text(rng, 1)
    return " ".join(tokens)


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, many_tasks, monkeypatch, width):
    # Lower the limits so this small input exercises the code paths for very large groups.
    monkeypatch.setattr(inverted_join, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(inverted_join, "LIST_PART", 16)
    monkeypatch.setattr(frames, "MOST_BROADCAST_IDS", 0)
    rng = Random(width)
    template = generate_random_text(rng, 100)
    footer = generate_random_text(rng, 40)
    tokens = generate_random_text(rng, 700).split()
    texts = [
        apply_random_edits(rng, template, rng.randrange(20 // width))
        for _ in range(120)
    ]
    texts += [
        f"{generate_random_text(rng, rng.randrange(30))} {footer}" for _ in range(60)
    ]
    # Two chains: adjacent texts are exactly at the Jaccard threshold in one, just below in the other.
    texts += [
        " ".join(tokens[start : start + 89 + width]) for start in range(0, 300, 10)
    ]
    texts += [
        " ".join(tokens[start : start + 88 + width]) for start in range(400, 600, 10)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "É", "é", "a b", "A\n B"]
    rng.shuffle(texts)
    clusters_df = find_near_duplicates(corpus(spark, texts), SimilarityConfig(width))
    assert clusters_df.orderBy("doc_id").collect() == brute_force_clusters(texts, width)


def test_minhash_collisions_follow_binomial_distribution():
    rng = Random(1)
    token_lists = [generate_random_text(rng, 50).split() for _ in range(3000)]
    left, right = (
        compute_signatures(
            compute_shingle_sets(
                pa.array([" ".join(tokens[window]) for tokens in token_lists]), 1
            )
        )
        for window in (slice(0, 45), slice(5, 50))
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() >= SimilarityConfig().min_collisions


def test_connected_components_of_shuffled_chain(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (901, 900)
    ] * 2
    components_df = connected_components(
        create_small_df(spark, edges, "node long, parent long")
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 200)),
        (901, 900),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = Random(1)
    long_text = generate_random_text(rng, 200_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 500),
        "same",
        "same",
        "same",
        "same",
        None,
        None,
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts, [1, 2, 3, 3, 4, None, 5, 6]), "kept digest cell"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        5,
        6,
    ]
    assert find_near_duplicates(corpus(spark, [])).count() == 0
