"""Inverted-index self-join to find documents whose MinHash signatures collide in many coordinates.

Each document is indexed by its coordinate-value pairs. To reach T collisions, two documents must
share a posting list other than the T - 1 longest of each, so only those *prefix* lists are
merged. The long lists, which come from common phrases, are *skipped*: their collisions are only
counted for pairs that already share a prefix list (Li, Lu and Lu, 2008).

Pairs are never materialized, since thousands of near-duplicates produce millions of them.
Documents are partitioned into task-sized *blocks* that co-locate likely duplicates. Both
documents of a candidate pair are assigned to the *cell* for their two blocks, where the pair is
verified.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import (
    distinct,
    get_string_buffers,
    ranges,
    run_offsets,
    slice_by_size,
)
from lapsewatch.llm.frames import (
    hash_bucket,
    join_skewed_lookup,
    checkpoint_and_release,
    rebatch_by_group,
)
from lapsewatch.llm.minhash import NUM_PERMUTATIONS, SimilarityConfig

# Target block size in bytes of text, or in documents if they are short.
BLOCK_BYTES = 4 << 20
BLOCK_DOCUMENTS = 1024
# Longer posting lists are split into parts of about this length and merged in two-part tiles.
LIST_PART = 1024

_PAIRS_AT_ONCE = 1 << 16
# Unrelated documents share one or two posting lists; near-duplicates share twenty or more.
_LISTS_TO_FOLLOW = 6


def build_prefix_postings(
    signatures_df: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(token, doc_id, head)`` for the prefix posting lists with multiple documents.

    ``head`` is the list's most representative document: the one with the fewest coordinates
    rarer than the list's token.
    """
    postings_df = signatures_df.select("doc_id", explode("signature").alias("token"))
    token_counts_df = postings_df.groupBy("token").count().filter(col("count") > 1)
    num_shared_tokens = size("lists")
    prefix = F.slice("lists.token", 1, num_shared_tokens - (rule.min_collisions - 1))
    prefixes_df = checkpoint_and_release(
        join_skewed_lookup(postings_df, token_counts_df, "token")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("lists"))
        .filter(num_shared_tokens >= rule.min_collisions)
        .select(
            "doc_id",
            num_shared_tokens.alias("shared"),
            posexplode(prefix).alias("place", "token"),
        )
        .select(
            "token",
            "doc_id",
            (NUM_PERMUTATIONS - col("shared") + col("place")).alias("rarer"),
        )
    )
    heads_df = (
        prefixes_df.groupBy("token")
        .agg(F.min(struct("rarer", "doc_id")).alias("best"), count("*").alias("length"))
        .filter(col("length") > 1)
        .select("token", col("best.doc_id").alias("head"))
    )
    return checkpoint_and_release(
        join_skewed_lookup(prefixes_df.drop("rarer"), heads_df, "token")
    )


def assign_blocks(postings_df: DataFrame, signatures_df: DataFrame) -> DataFrame:
    """Assign each indexed document a ``leader`` (its most frequent ``head``) and a ``block``.

    Documents with the same leader share a block, or several if their size requires it.
    """
    dominant_head = when(col("best.count") >= _LISTS_TO_FOLLOW, col("best.head"))
    members = checkpoint_and_release(
        postings_df.groupBy("doc_id", "head")
        .count()
        .groupBy("doc_id")
        .agg(F.max(struct("count", "head")).alias("best"))
        .select("doc_id", coalesce(dominant_head, "doc_id").alias("leader"))
        .join(
            signatures_df.select("doc_id", "n_bytes", "n_shingles", "sketch"), "doc_id"
        )
    )
    block_fraction = greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / BLOCK_DOCUMENTS))
    block_counts_df = members.groupBy("leader").agg(
        ceil(F.sum(block_fraction)).alias("blocks")
    )
    salt = hash_bucket(coalesce("blocks", lit(1)), "doc_id")
    joined_df = join_skewed_lookup(
        members, block_counts_df.filter(col("blocks") > 1), "leader", "left"
    )
    return checkpoint_and_release(
        joined_df.withColumn("block", xxhash64("leader", salt)).drop(
            "blocks", "n_bytes"
        )
    )


def build_leader_cells(members: DataFrame) -> DataFrame:
    """Return ``(cell, doc_id)`` rows that group each block's documents with their leader."""
    followers_df = members.filter(col("doc_id") != col("leader"))
    doc_and_leader_ids = explode(array("doc_id", "leader")).alias("doc_id")
    return followers_df.select(
        col("block").alias("cell"), doc_and_leader_ids
    ).distinct()


def build_candidate_cells(
    postings_df: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(cell, doc_id)`` rows so that every cross-component candidate pair shares a cell."""
    doc_features_df = members.select("doc_id", "block", "n_shingles", "sketch")
    return (
        _tile_postings(
            checkpoint_and_release(
                postings_df.drop("head").join(
                    members.select("doc_id", "component"), "doc_id"
                )
            )
        )
        .join(doc_features_df, "doc_id")
        .repartition("token", "tile")
        .sortWithinPartitions("token", "tile", "component")
        .mapInArrow(
            partial(_merge_posting_lists, rule), "cell long, doc_ids array<long>"
        )
        .groupBy("cell")
        .agg(array_distinct(flatten(collect_list("doc_ids"))).alias("doc_ids"))
        .select("cell", explode("doc_ids").alias("doc_id"))
    )


def _tile_postings(postings_df: DataFrame) -> DataFrame:
    """Split posting lists into bounded tiles, skipping pairs within a list's largest component.

    Documents outside that component fill the list's first parts, and the component fills the
    rest. A tile pairs one of the first parts with itself or any later part. A list with a single
    component produces no tiles.
    """
    list_stats_df = (
        postings_df.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            max_by("component", "count").alias("largest"),
            ceil(F.max("count") / LIST_PART).alias("largest_parts"),
            ceil((F.sum("count") - F.max("count")) / LIST_PART).alias("first_parts"),
            (F.sum("count") <= LIST_PART).alias("short"),
        )
        .filter(col("first_parts") > 0)
    )
    first_parts = col("first_parts")
    largest_parts = col("largest_parts")
    part = col("part")
    in_largest = col("component") == col("largest")
    total_parts = first_parts + largest_parts
    assigned_part = (
        when(col("short"), 0)
        .when(in_largest, first_parts + hash_bucket(largest_parts, "doc_id"))
        .otherwise(hash_bucket(first_parts, "doc_id"))
    )
    num_partners = (
        when(col("short"), 1).when(in_largest, first_parts).otherwise(total_parts)
    )
    tile = least(part, "partner") * total_parts + greatest(part, "partner")
    return (
        join_skewed_lookup(postings_df, list_stats_df, "token")
        .withColumn("part", assigned_part)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select("token", tile.alias("tile"), "doc_id", "component")
    )


def _merge_posting_lists(
    rule: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, ["token", "tile"]):
        blocks, block_indices = np.unique(
            tiles["block"].to_numpy(), return_inverse=True
        )
        # Each key packs a row index with the index of a block that holds one of its candidates.
        packed_keys = [np.empty(0, np.int64)]
        for left, right in _generate_candidate_pairs(rule, tiles):
            rows = np.append(left, right)
            partners = np.append(right, left)
            packed_keys.append(distinct(rows * len(blocks) + block_indices[partners]))
        rows, partner_blocks = np.divmod(
            distinct(np.concatenate(packed_keys)), len(blocks)
        )
        cells = blocks[block_indices[rows]] + blocks[partner_blocks]
        assignments = pa.table({"cell": cells, "doc_id": tiles["doc_id"].take(rows)})
        docs_by_cell = assignments.group_by("cell", use_threads=False).aggregate(
            [("doc_id", "distinct")]
        )
        yield from docs_by_cell.rename_columns(["cell", "doc_ids"]).to_batches()


def _generate_candidate_pairs(
    rule: SimilarityConfig, tiles: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs within each tile, skipping same-component pairs."""
    token, tile, component, sizes = (
        tiles[name].to_numpy() for name in ("token", "tile", "component", "n_shingles")
    )
    sketches = get_string_buffers(tiles["sketch"].combine_chunks())[0].reshape(
        -1, NUM_PERMUTATIONS
    )
    tile_offsets = run_offsets(token, tile)
    component_offsets = run_offsets(token, tile, component)
    first_partner = np.repeat(component_offsets[1:], np.diff(component_offsets))
    partner_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - first_partner
    for batch in slice_by_size(partner_counts, _PAIRS_AT_ONCE):
        left = np.repeat(np.arange(batch.start, batch.stop), partner_counts[batch])
        right = ranges(first_partner[batch], partner_counts[batch])
        candidate_mask = rule.is_candidate(sketches, sizes, left, right)
        yield left[candidate_mask], right[candidate_mask]
