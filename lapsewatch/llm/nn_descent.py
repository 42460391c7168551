"""Build an approximate k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each iteration joins every node's
*neighbourhood* (its neighbours plus a sample of its reverse neighbours) to their vectors, compares
the members pairwise, and keeps each node's nearest candidates so far. Nodes are hash-partitioned
into task-sized shards, and each vector is shuffled once to every shard that needs it.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    first,
    forall,
    get,
    isnotnull,
    lit,
    mode,
    row_number,
    size,
    xxhash64,
)

from lapsewatch.llm.arrays import (
    positions_in_runs,
    run_indices,
    run_offsets,
    slice_by_size,
)
from lapsewatch.llm.frames import hash_bucket, checkpoint_and_release
from lapsewatch.session import configure_worker_pythonpath

# Target number of vector components (nodes x dimension) owned by each shard.
SHARD_COMPONENTS = 1 << 18
# Edges per node retained from the random initial graph, so a search can move between clusters.
SHORTCUTS = 4

_MIN_SHARD_NODES = 256
_MAX_CANDIDATES_PER_NEIGHBOURHOOD = 8
_DISTANCES_PER_BATCH = 1 << 19
_CANDIDATES_SCHEMA = "node long, neighbours array<long>, distances array<double>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index in which identical vectors share a node.

    ``nodes`` has columns ``node``, ``vector``, ``first_id`` and ``links``; ``rows`` maps each
    indexed ``vec_id`` to its ``node``. ``dimension`` is 0 if the index is empty.
    """

    nodes: DataFrame
    rows: DataFrame
    dimension: int
    shards: int


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty, non-zero and has no null or non-finite values."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & all_finite & exists(vector, lambda x: x != 0)


def vector_node_id(vector: Column) -> Column:
    """Return the 64-bit hash used as a vector's node id."""
    return xxhash64(vector.cast("array<double>"))


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def build_graph(
    embeddings: DataFrame, degree: int = 32, tolerance: float = 0.05
) -> NeighbourGraph:
    """Index each ``embedding`` by ``vec_id``, using Euclidean distance.

    Iteration stops once the fraction of new neighbours is at most ``tolerance``. Rows are skipped
    if the id is null, the vector fails :func:`is_valid_vector`, or its dimension is not the most
    common one. Duplicate rows count once. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    configure_worker_pythonpath(spark)
    vector = col("embedding")
    valid_embeddings = embeddings.filter(isnotnull("vec_id") & is_valid_vector(vector))
    dimension = (
        valid_embeddings.agg(mode(size(vector), deterministic=True)).first()[0] or 0
    )
    rows = checkpoint_and_release(
        valid_embeddings.filter(size(vector) == dimension).select(
            vector_node_id(vector).alias("node"),
            col("vec_id").cast("long"),
            vector.alias("vector"),
        )
    )
    node_aggs = first("vector").alias("vector"), F.min("vec_id").alias("first_id")
    vectors = checkpoint_and_release(rows.groupBy("node").agg(*node_aggs))
    num_nodes = vectors.count()
    # Shards are hashed to tasks, so only one per core would leave a third of the cores idle.
    shards_for_parallelism = min(
        2 * spark.sparkContext.defaultParallelism, num_nodes // _MIN_SHARD_NODES
    )
    num_shards = max(
        1, shards_for_parallelism, ceil(num_nodes * dimension / SHARD_COMPONENTS)
    )
    descent = _NNDescent(vectors, degree, num_shards)

    graph = initial_graph = descent.random_start(num_nodes)
    for iteration in count():
        if (graph.agg(F.sum("new")).first()[0] or 0) <= tolerance * num_nodes * degree:
            break
        graph = descent.improve(graph, descent.circles(graph, iteration))

    shortcuts = explode(F.slice("neighbours", -SHORTCUTS, SHORTCUTS))
    links = (
        descent.circles(graph, iteration)
        .union(initial_graph.select("node", shortcuts))
        .groupBy(col("pivot").alias("node"))
        .agg(collect_set("node").alias("links"))
    )
    nodes = checkpoint_and_release(vectors.join(links, "node", "left"))
    return NeighbourGraph(nodes, rows.drop("vector"), dimension, num_shards)


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent steps on a graph of ``node``, ``neighbours``, squared ``distances`` and ``new``."""

    vectors: DataFrame
    degree: int
    shards: int

    def random_start(self, num_nodes: int) -> DataFrame:
        """Initialize the graph from random neighbourhoods, assigned twice so that they overlap."""
        num_buckets = max(1, num_nodes // (2 * self.degree))
        pivots = [
            seed * num_buckets + hash_bucket(num_buckets, "node", lit(seed))
            for seed in range(2)
        ]
        neighbourhoods = self.vectors.select(
            explode(array(*pivots)).alias("pivot"), "node"
        )
        empty_graph = self.vectors.select(
            "node",
            array().cast("array<long>").alias("neighbours"),
            array().cast("array<double>").alias("distances"),
        )
        return self.improve(empty_graph, neighbourhoods)

    def circles(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Return each node's neighbourhood as ``(pivot, node)`` rows.

        A hub's reverse neighbours are sampled before the shuffle and resampled every iteration.
        """
        forward_edges = graph.select(
            col("node").alias("pivot"), explode("neighbours").alias("node")
        )
        sample_window = Window.partitionBy("pivot").orderBy(
            F.hash("pivot", "node", lit(iteration))
        )
        reverse_edges = (
            forward_edges.toDF("node", "pivot")
            .withColumn("draw", row_number().over(sample_window))
            .filter(col("draw") <= self.degree)
        )
        return forward_edges.unionByName(reverse_edges.drop("draw"))

    def improve(self, graph: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        """Return the graph updated by a local join within each neighbourhood."""
        degree = self.degree
        radius = coalesce(get("distances", degree - 1), lit(float("inf")))
        candidates = (
            neighbourhoods.repartition("node")
            .groupBy("node", hash_bucket(self.shards, "pivot").alias("shard"))
            .agg(collect_set("pivot").alias("pivots"))
            .join(self.vectors.select("node", "vector"), "node")
            .join(graph.select("node", radius.alias("radius")), "node")
            .groupBy("shard")
            .applyInArrow(
                lambda members: _local_join(degree, members), _CANDIDATES_SCHEMA
            )
        )
        return checkpoint_and_release(
            graph.select("node", "neighbours", "distances", lit(False).alias("offered"))
            .unionByName(candidates.withColumn("offered", lit(True)))
            .withColumn("shard", hash_bucket(self.shards, "node"))
            .groupBy("shard")
            .applyInArrow(
                lambda neighbour_lists: _merge_neighbours(degree, neighbour_lists),
                f"{_CANDIDATES_SCHEMA}, new long",
            )
        )


def _local_join(degree: int, members: pa.Table) -> pa.Table:
    """Return each member's nearest candidates from its neighbourhoods, within its radius."""
    nodes = members["node"].to_numpy()
    radii = members["radius"].to_numpy()
    vectors = as_matrix(members["vector"])
    neighbourhoods = _neighbourhood_row_indices(members["pivots"])
    costs = np.full(
        len(neighbourhoods),
        neighbourhoods.shape[1] * max(neighbourhoods.shape[1], vectors.shape[1]),
    )
    pairs = [
        _find_close_pairs(neighbourhoods[batch], vectors, radii)
        for batch in slice_by_size(costs, _DISTANCES_PER_BATCH)
    ]
    sources, targets, distances = map(np.concatenate, zip(*pairs, strict=True))
    selected, offsets = _select_nearest(degree, sources, targets, distances)
    return _build_neighbour_table(
        nodes[sources[selected]], nodes[targets[selected]], distances[selected], offsets
    )


def _neighbourhood_row_indices(pivots: pa.ChunkedArray) -> np.ndarray:
    """Return the row indices of each neighbourhood's members, padded with -1."""
    flat_pivots = pc.list_flatten(pivots).to_numpy()
    pivot_order = np.argsort(flat_pivots)
    offsets = run_offsets(flat_pivots[pivot_order])
    neighbourhoods = np.full((len(offsets) - 1, np.diff(offsets).max()), -1)
    row_indices = pc.list_parent_indices(pivots).to_numpy()
    neighbourhoods[run_indices(offsets), positions_in_runs(offsets)] = row_indices[
        pivot_order
    ]
    return neighbourhoods


def _find_close_pairs(
    neighbourhoods: np.ndarray, vectors: np.ndarray, radii: np.ndarray
):
    # Centre each neighbourhood on one member to keep small distances precise far from the origin.
    points = np.subtract(
        vectors[neighbourhoods], vectors[neighbourhoods[:, :1]], dtype=np.float64
    )
    squared_norms = np.where(
        neighbourhoods < 0, np.inf, np.einsum("cij,cij->ci", points, points)
    )
    distances = -2 * points @ points.transpose(0, 2, 1)
    distances += squared_norms[:, :, None]
    distances += squared_norms[:, None, :]
    np.einsum("cii->ci", distances)[:] = np.inf

    cutoff_rank = min(_MAX_CANDIDATES_PER_NEIGHBOURHOOD, neighbourhoods.shape[1] - 1)
    cutoffs = np.minimum(
        radii[neighbourhoods], np.partition(distances, cutoff_rank)[:, :, cutoff_rank]
    )
    # A node whose neighbour list is not yet full takes every other member as a candidate.
    cutoffs[np.isinf(radii[neighbourhoods])] = np.inf
    group, source, target = np.nonzero(distances < cutoffs[:, :, None])
    return (
        neighbourhoods[group, source],
        neighbourhoods[group, target],
        distances[group, source, target],
    )


def _merge_neighbours(degree: int, neighbour_lists: pa.Table) -> pa.Table:
    """Merge each node's current neighbours with its candidates, and count the new neighbours."""
    neighbour_lists = neighbour_lists.sort_by("offered")
    parent_indices = pc.list_parent_indices(neighbour_lists["neighbours"]).to_numpy()
    nodes, node_indices = np.unique(
        neighbour_lists["node"].to_numpy(), return_inverse=True
    )
    targets = pc.list_flatten(neighbour_lists["neighbours"]).combine_chunks()
    distances = pc.list_flatten(neighbour_lists["distances"]).to_numpy()
    sources = node_indices[parent_indices]
    selected, offsets = _select_nearest(
        degree, sources, targets.dictionary_encode().indices.to_numpy(), distances
    )
    merged = _build_neighbour_table(
        nodes[sources[selected]],
        targets.to_numpy()[selected],
        distances[selected],
        offsets,
    )
    new_counts = np.bincount(
        run_indices(offsets),
        neighbour_lists["offered"].to_numpy()[parent_indices[selected]],
    )
    return merged.append_column("new", pa.array(new_counts.astype(np.int64)))


def _select_nearest(
    degree: int, sources: np.ndarray, targets: np.ndarray, distances: np.ndarray
):
    """Return the indices of each source's ``degree`` nearest pairs, and the per-source offsets.

    Duplicate pairs resolve to their first occurrence.
    """
    _, first_indices = np.unique(sources << 32 | targets, return_index=True)
    by_distance = first_indices[np.argsort(distances[first_indices])]
    order = by_distance[
        np.sort(sources[by_distance] << 32 | np.arange(len(first_indices))) & 0xFFFFFFFF
    ]
    selected = order[positions_in_runs(run_offsets(sources[order])) < degree]
    return selected, run_offsets(sources[selected])


def _build_neighbour_table(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    distances: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    to_list_array = partial(pa.ListArray.from_arrays, offsets)
    columns = [nodes[offsets[:-1]], to_list_array(neighbours), to_list_array(distances)]
    return pa.table(columns, names=["node", "neighbours", "distances"])
