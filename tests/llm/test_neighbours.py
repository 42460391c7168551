"""Tests for nearest-neighbour graph construction and search against brute force."""

import numpy as np
import pytest

from lapsewatch.llm.graph_search import search_graph
from lapsewatch.llm.nn_descent import build_graph
from lapsewatch.session import create_small_df
from tests.llm.support import with_conflicting_columns

ROWS = "vec_id long, embedding array<double>"
QUERIES = "query_id long, embedding array<double>"


def test_recall_for_unseen_queries_with_clusters_and_duplicates(spark):
    rng = np.random.default_rng(1)
    centroids = 4 * rng.normal(size=(6, 16))
    vectors, query_vectors = (
        centroids[np.arange(n) % 6] + rng.normal(size=(n, 16)) for n in (3000, 60)
    )
    vectors[::3] = vectors[0]
    graph = build_graph(
        create_small_df(spark, enumerate(vectors.tolist()), ROWS), degree=12
    )
    queries = create_small_df(spark, enumerate(query_vectors.tolist()), QUERIES)
    results = search_graph(graph, queries, beam_width=32, skip_own_id=False).collect()

    distances = np.linalg.norm(query_vectors[:, None] - vectors, axis=2)
    nearest = np.argsort(distances, stable=True)[:, :10]
    assert len(results) == 600 and graph.rows.count() == 3000
    assert np.mean([row.vec_id in nearest[row.query_id] for row in results]) >= 0.95
    assert all(
        row.score == pytest.approx(distances[row.query_id, row.vec_id])
        for row in results
    )


def test_beam_width_increases_until_min_recall_is_reached(spark, caplog):
    vectors = np.random.default_rng(2).normal(size=(600, 24))
    graph = build_graph(
        create_small_df(spark, enumerate(vectors.tolist()), ROWS), degree=6
    )
    queries = create_small_df(spark, enumerate(vectors[:30].tolist()), QUERIES)
    with caplog.at_level("INFO", "lapsewatch.llm.graph_search"):
        results = search_graph(graph, queries, beam_width=16, min_recall=0.98).collect()
    nearest = np.argsort(np.linalg.norm(vectors[:30, None] - vectors, axis=2))[:, 1:11]
    assert np.mean([row.vec_id in nearest[row.query_id] for row in results]) >= 0.98
    assert "Beams of 32" in caplog.text


def test_handles_ties_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 1]),
        (9, [1.0, 1]),
        (4, [1.0, 4]),
        (3, [4.0, 1]),
        (3, [4.0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0],
        [None, 1],
        [np.nan, 1],
        [np.inf, 1],
        [1.0, 1, 1],
    ]
    rows = [*valid_rows, (None, [1.0, 2]), *enumerate(invalid_vectors, 10)]
    graph = build_graph(
        with_conflicting_columns(create_small_df(spark, rows, ROWS), "node vector")
    )
    results_df = search_graph(
        graph, create_small_df(spark, [row for row in rows if row[0] != 1], QUERIES)
    )
    assert results_df.orderBy("query_id", "rank").collect() == [
        *[(3, 1, 1, 3.0), (3, 2, 9, 3.0), (3, 3, 4, 18**0.5)],
        *[(4, 1, 1, 3.0), (4, 2, 9, 3.0), (4, 3, 3, 18**0.5)],
        *[(9, 1, 1, 0.0), (9, 2, 3, 3.0), (9, 3, 4, 3.0)],
    ]


@pytest.mark.parametrize("size", [0, 1])
def test_empty_or_single_node_graph_returns_no_neighbours(spark, size):
    rows = [(0, [1.0, 2.0])] * size
    graph = build_graph(create_small_df(spark, rows, ROWS))
    assert search_graph(graph, create_small_df(spark, rows, QUERIES)).count() == 0
