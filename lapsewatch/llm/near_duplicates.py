"""Cluster near-duplicate documents and keep one document per cluster.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. An inverted join on MinHash coordinates generates candidates (see ``inverted_join``).
3. Each document is first verified against its most likely match. This merges most of every large
   cluster in linear time, so the full join can skip pairs that are already in the same component.
4. Verification compares full shingle sets and keeps only edges that merge two components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, min_by, struct
from xxhash import xxh3_128_digest

from lapsewatch.llm import inverted_join
from lapsewatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    records,
    reduce_runs,
    run_offsets,
)
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.frames import (
    find_duplicate_key_rows,
    checkpoint_and_release,
    rebatch_by_group,
    filter_by_ids,
)
from lapsewatch.llm.minhash import (
    NUM_PERMUTATIONS,
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
    compute_sketches,
)
from lapsewatch.llm.texts import map_texts, sanitized_text

_SIGNATURE_SCHEMA = (
    "n_bytes long, n_shingles long, digest binary, signature array<long>, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Null or blank texts have no shingles and no edges. Rows with a null id
    have no edges or component and are kept. Rows that share an id count as one document; if their
    texts differ, only one of them is checked for near-duplicates. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    signatures = checkpoint_and_release(
        map_texts(
            texts, partial(_compute_signature_columns, rule), _SIGNATURE_SCHEMA
        ).drop("text")
    )
    eligible_docs = signatures.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    duplicate_edges = (
        find_duplicate_key_rows(
            eligible_docs.select("doc_id", "digest"), "digest", "doc_id"
        )
        .filter(col("doc_id") > col("first"))
        .select(col("doc_id").alias("node"), col("first").alias("parent"))
    )
    unique_docs = checkpoint_and_release(
        _deduplicate_by_key(
            _deduplicate_by_key(eligible_docs, "digest", "doc_id"), "doc_id", "digest"
        )
    )
    components = connected_components(
        _build_similarity_edges(texts, unique_docs, rule).unionByName(duplicate_edges)
    )
    return _with_component(
        signatures.select("doc_id", "n_shingles"), components
    ).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows kept by :func:`find_near_duplicates`, one per non-null id."""
    duplicate_ids = (
        find_near_duplicates(docs, rule).filter(~col("kept")).select("doc_id")
    )
    docs_with_id = docs.filter(isnotnull("doc_id")).dropDuplicates(["doc_id"])
    docs_without_id = docs.filter(isnull("doc_id"))
    return docs_without_id.unionByName(
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
    )


def _build_similarity_edges(
    texts: DataFrame, unique_docs: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(node, parent)`` edges that span each connected component of similar documents."""
    postings = inverted_join.build_prefix_postings(unique_docs, rule)
    block_members = inverted_join.assign_blocks(postings, unique_docs)
    leader_cells = inverted_join.build_leader_cells(block_members).withColumn(
        "component", col("doc_id")
    )
    initial_components = connected_components(
        _verify_candidates(leader_cells, texts, rule)
    )
    candidate_cells = inverted_join.build_candidate_cells(
        postings, _with_component(block_members, initial_components), rule
    )
    return initial_components.unionByName(
        _verify_candidates(
            _with_component(candidate_cells, initial_components), texts, rule
        )
    )


def _deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    return (
        df.groupBy(key).agg(min_by(struct("*"), order_by).alias("row")).select("row.*")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _compute_signature_columns(
    rule: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    shingle_sets = compute_shingle_sets(texts, rule.shingle_words)
    signatures = compute_signatures(shingle_sets)
    offsets = np.arange(len(shingle_sets) + 1) * NUM_PERMUTATIONS
    return records(
        n_bytes=pc.binary_length(texts).cast(pa.int64()),
        n_shingles=np.array(list(map(len, shingle_sets))),
        digest=pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
        signature=pa.ListArray.from_arrays(offsets, signatures.ravel()),
        sketch=to_binary_array(compute_sketches(signatures).ravel(), offsets).cast(
            pa.binary()
        ),
    )


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return edges between each cell's components. Texts are shuffled per cell, not per pair."""
    cells = checkpoint_and_release(cells)
    return (
        filter_by_ids(texts, cells.select("doc_id"))
        .distinct()
        .join(cells, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_verify_cell_batches, rule), "node long, parent long")
    )


def _verify_cell_batches(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_group(batches, ["cell"]):
        old_labels = cells["component"].to_numpy()
        new_labels = old_labels.copy()
        shingle_sets = compute_shingle_sets(
            cells["text"].combine_chunks(), rule.shingle_words
        )
        for start, end in pairwise(run_offsets(cells["cell"].to_numpy())):
            _union_similar_sets(rule, shingle_sets[start:end], new_labels[start:end])
        yield pa.record_batch({"node": old_labels, "parent": new_labels}).filter(
            new_labels < old_labels
        )


def _union_similar_sets(
    rule: SimilarityConfig, shingle_sets: list[np.ndarray], labels: np.ndarray
) -> None:
    """Merge the components of similar sets under their smallest label, updating in place."""
    sizes = np.array(list(map(len, shingle_sets)))
    sketches = compute_sketches(compute_signatures(shingle_sets))
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    in_current = np.zeros(len(vocabulary), bool)

    for current in np.flatnonzero(sizes):
        unmerged = np.flatnonzero(labels[:current] != labels[current])
        pending = unmerged[rule.is_candidate(sketches, sizes, current, unmerged)]
        in_current[encoded_sets[current]], batch_size = True, 4
        # One match merges a whole component, so start with a small batch of candidates.
        while len(pending):
            batch, pending = pending[:batch_size], pending[batch_size:]
            is_shared = in_current[
                np.concatenate([encoded_sets[other] for other in batch.tolist()])
            ]
            intersection_sizes = reduce_runs(
                np.add, is_shared, lengths_to_offsets(sizes[batch])
            )
            matches = batch[
                rule.links(
                    intersection_sizes,
                    sizes[current] + sizes[batch] - intersection_sizes,
                )
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, current)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            pending = pending[labels[pending] != labels[current]]
            batch_size = 8 * batch_size
        in_current[encoded_sets[current]] = False
