"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the nearest nodes visited so far. Each step expands the unexpanded
nodes and routes the query to the shards that store their neighbours' vectors. The search stops
when no beam improves. Neither the graph nor the queries need to fit on one machine.

The required beam width depends on the data, so recall is measured against brute-force search on
a sample of the queries, and the width of all beams is doubled until recall is high enough.
"""

import logging
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from lapsewatch.llm.arrays import positions_in_runs, run_offsets, slice_by_size
from lapsewatch.llm.frames import hash_bucket, checkpoint_and_release
from lapsewatch.llm.nn_descent import (
    NeighbourGraph,
    as_matrix,
    is_valid_vector,
    vector_node_id,
)

logger = logging.getLogger(__name__)

# Start from the nearest of this many nodes, so that the search begins in the right cluster.
ENTRY_POINTS = 256
# Number of queries sampled to estimate recall, accurate to about 0.01.
RECALL_SAMPLE = 100

_COMPONENTS_PER_BATCH = 1 << 20
_VISITED_SCHEMA = "query long, node long, first_id long, distance double"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 128,
    min_recall: float = 0.93,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
    Euclidean distance in double precision, with ties broken by the smaller ``vec_id``.
    ``skip_own_id`` excludes the row whose id equals the query's.

    ``queries`` must have ``query_id`` and ``embedding``; other columns are ignored. Queries with
    a null id or a vector that could not have been indexed produce no rows. Queries that share an
    id are deduplicated by keeping the minimum vector.
    """
    vector = col("embedding")
    valid_queries_df = checkpoint_and_release(
        queries.filter(isnotnull("query_id") & is_valid_vector(vector))
        .filter(size(vector) == graph.dimension)
        .groupBy(col("query_id").cast("long").alias("query_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("query", vector_node_id(col("vector")))
    )
    # Deduplicate query vectors, since identical ones would all hit the same shards and cause skew.
    distinct_vectors_df = checkpoint_and_release(
        valid_queries_df.select("query", "vector").dropDuplicates(["query"])
    )
    beams_df = _search_until_recall(
        graph, distinct_vectors_df, k + 1, max(beam_width, k + 1), min_recall
    )

    rank_in_node = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    top_rows_df = (
        graph.rows.distinct()
        .withColumn("copy", rank_in_node)
        .filter(col("copy") <= k + 1)
    )
    neighbours_df = (
        beams_df.filter(col("place") <= k + 1)
        .join(top_rows_df, "node")
        .join(valid_queries_df.select("query", "query_id"), "query")
    )
    if skip_own_id:
        neighbours_df = neighbours_df.filter(col("vec_id") != col("query_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    score = col("distance").alias("score")
    return neighbours_df.select("query_id", rank.alias("rank"), "vec_id", score).filter(
        col("rank") <= k
    )


def _search_until_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    num_neighbours: int,
    beam_width: int,
    min_recall: float,
) -> DataFrame:
    ground_truth_df = (
        _BeamSearch(graph, queries, num_neighbours)
        .exhaustive(RECALL_SAMPLE)
        .filter("node != query")
    )
    beams_df = _BeamSearch(graph, queries, beam_width).start()
    while True:
        search = _BeamSearch(graph, queries, beam_width)
        while beams_df.filter("open").count():
            beams_df = search.step(beams_df)
        recall_df = ground_truth_df.select("query", "node").join(
            beams_df, ["query", "node"], "left"
        )
        num_expected, num_found = recall_df.agg(count("*"), count("place")).first()
        logger.info(
            "Beams of %s found %s of %s sampled neighbours",
            beam_width,
            num_found,
            num_expected,
        )
        # If no beam is full, each already contains every reachable node.
        if (
            num_found >= min_recall * num_expected
            or beams_df.filter(col("place") == beam_width).isEmpty()
        ):
            return beams_df
        beam_width *= 2
        beams_df = beams_df.withColumns({"open": lit(True), "bound": lit(float("inf"))})


class _BeamSearch:
    """Beam search operations for a fixed beam width.

    A beam has one row per retained node, with an ``open`` flag for nodes not yet expanded and
    the beam's distance ``bound``.
    """

    def __init__(self, graph: NeighbourGraph, queries: DataFrame, beam_width: int):
        self._graph = graph
        self._queries = queries
        self._width = beam_width
        self._shard = hash_bucket(graph.shards, "node").alias("shard")

    def start(self) -> DataFrame:
        """Initialize each beam from one shard's entry points and the query's own node, if any."""
        query_nodes_df = self._queries.select(
            "query", vector_node_id(col("vector")).alias("node")
        )
        requests_df = query_nodes_df.select(
            "query",
            self._shard,
            array("node").alias("nodes"),
            lit(float("inf")).alias("bound"),
        )
        return self._narrow(self._measure(requests_df, ENTRY_POINTS))

    def exhaustive(self, sample_size: int) -> DataFrame:
        """Compute exact beams by brute force for ``sample_size`` queries, sampled by hash."""
        shard_ids = sequence(lit(0).cast("long"), lit(self._graph.shards - 1))
        requests_df = (
            self._queries.orderBy("query")
            .limit(sample_size)
            .select(
                "query",
                explode(shard_ids).alias("shard"),
                array().cast("array<long>").alias("nodes"),
                lit(float("inf")).alias("bound"),
            )
        )
        return self._narrow(self._measure(requests_df, entry_points=sys.maxsize))

    def step(self, beams_df: DataFrame) -> DataFrame:
        """Expand the open nodes and merge their neighbours into the beams."""
        requests_df = (
            beams_df.filter("open")
            .join(self._graph.nodes.select("node", "links"), "node")
            .repartition("query")
            .select("query", "bound", explode("links").alias("node"))
            .groupBy("query", self._shard)
            .agg(collect_set("node").alias("nodes"), F.max("bound").alias("bound"))
        )
        expanded_df = beams_df.drop("place", "bound").withColumn("open", lit(False))
        return self._narrow(expanded_df.unionByName(self._measure(requests_df)))

    def _measure(self, requests_df: DataFrame, entry_points: int = 0) -> DataFrame:
        beam_width = self._width
        nodes_df = self._graph.nodes.select(self._shard, "node", "first_id", "vector")
        return (
            requests_df.join(self._queries, "query")
            .groupBy("shard")
            .cogroup(nodes_df.groupBy("shard"))
            .applyInArrow(
                lambda requests, nodes: _search_shard(
                    requests, nodes, beam_width, entry_points
                ),
                _VISITED_SCHEMA,
            )
            .withColumn("open", lit(True))
        )

    def _narrow(self, candidates_df: DataFrame) -> DataFrame:
        query_window = Window.partitionBy("query")
        cutoff_distance = F.max(when(col("place") == self._width, col("distance")))
        return checkpoint_and_release(
            candidates_df.repartition("query")
            .groupBy("query", "node", "first_id")
            .agg(F.min("distance").alias("distance"), bool_and("open").alias("open"))
            .withColumn(
                "place", row_number().over(query_window.orderBy("distance", "first_id"))
            )
            .filter(col("place") <= self._width)
            .withColumn(
                "bound", coalesce(cutoff_distance.over(query_window), lit(float("inf")))
            )
        )


def _search_shard(
    requests: pa.Table, nodes: pa.Table, beam_width: int, entry_points: int
) -> pa.Table:
    """Return each request's nearest candidate nodes within its query's distance bound."""
    nodes = nodes.sort_by("node")
    node_idx = (
        pc.index_in(pc.list_flatten(requests["nodes"]), nodes["node"])
        .fill_null(-1)
        .to_numpy()
    )
    request_idx = pc.list_parent_indices(requests["nodes"]).to_numpy()
    entry_pairs = np.indices((len(requests), min(entry_points, len(nodes)))).reshape(
        2, -1
    )
    request_idx, node_idx = np.concatenate(
        [[request_idx[node_idx >= 0], node_idx[node_idx >= 0]], entry_pairs], axis=1
    )

    distances = np.empty(len(node_idx))
    if len(node_idx):
        query_vectors = as_matrix(requests["vector"])
        node_vectors = as_matrix(nodes["vector"])
        for batch in slice_by_size(
            np.full(len(node_idx), node_vectors.shape[1]), _COMPONENTS_PER_BATCH
        ):
            diffs = np.subtract(
                query_vectors[request_idx[batch]],
                node_vectors[node_idx[batch]],
                dtype=np.float64,
            )
            distances[batch] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))

    first_ids = nodes["first_id"].to_numpy()[node_idx]
    selected = np.flatnonzero(distances <= requests["bound"].to_numpy()[request_idx])
    selected = selected[
        np.lexsort((first_ids[selected], distances[selected], request_idx[selected]))
    ]
    selected = selected[
        positions_in_runs(run_offsets(request_idx[selected])) < beam_width
    ]
    return pa.table(
        {
            "query": requests["query"].to_numpy()[request_idx[selected]],
            "node": nodes["node"].to_numpy()[node_idx[selected]],
            "first_id": first_ids[selected],
            "distance": distances[selected],
        }
    )
