"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

The packing plan is computed from the histogram of piece lengths, which has at most ``capacity``
rows, so the result is as good as packing the whole corpus on one machine. Each piece is then
assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    positions_in_runs,
    records,
)
from lapsewatch.llm.frames import (
    hash_bucket,
    checkpoint_and_release,
    get_shuffle_partitions,
)
from lapsewatch.llm.packing_plan import PackingPattern, plan_packing
from lapsewatch.llm.texts import map_texts
from lapsewatch.llm.tokenizing import encode_documents, read_tokenizer
from lapsewatch.session import create_small_df

# Salted partitions are hashed to tasks, so several per task are needed to balance the load.
_PARTITIONS_PER_TASK = 4
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of up to ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only the first piece can be shorter than
    ``capacity``. A null text is treated as empty and yields only ``end_id``. Each row is a
    separate document, so ``doc_id`` may be null or duplicated. Other columns are ignored.
    """
    tokenize = partial(
        _tokenize_and_split, read_tokenizer(tokenizer_path), capacity, end_id
    )
    # inline_outer stops Spark from tokenizing a second time to filter out empty arrays.
    return map_texts(docs, tokenize, _PIECES_SCHEMA).select(
        "doc_id", inline_outer("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    The pieces of a sequence are contiguous from offset 0. Duplicate rows are separate pieces, and
    pieces of equal length are assigned in hash order. Other columns are preserved unless an output
    column overwrites them. Empty input gives empty output. A ``length`` outside 1 to ``capacity``
    raises ``ValueError``.
    """
    spark = pieces.sparkSession
    row_id = monotonically_increasing_id().alias("serial")
    checkpointed = checkpoint_and_release(
        pieces.select(struct("*").alias("row"), "length", row_id)
    )
    # Map all invalid lengths to 0 to keep the histogram small.
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(checkpointed.groupBy(length_bucket).count().collect())
    slots = create_small_df(
        spark, _generate_slots(plan_packing(histogram, capacity)), _SLOTS_SCHEMA
    )

    rank_in_slot = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _rank_within_length(checkpointed)
        .join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, texts: pa.Array
) -> pa.StructArray:
    token_ids, offsets = encode_documents(definition, texts, end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_indices = positions_in_runs(piece_offsets)
    ends = (
        np.repeat(offsets[1:] - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    bounds = np.append(0, ends)
    pieces = records(
        piece=piece_indices.astype(np.int32),
        start=bounds[:-1] - np.repeat(offsets[:-1], piece_counts),
        length=np.diff(bounds),
        ids=to_binary_array(token_ids, bounds).cast(pa.binary()),
    )
    return records(pieces=pa.ListArray.from_arrays(piece_offsets, pieces))


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield slot rows that map rank ranges of each length to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for contents, num_sequences in patterns:
        offset = 0
        for length, count in contents:
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            yield length, first_rank, next_rank[length], count, first_sequence, offset
            offset += count * length
        first_sequence += num_sequences


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the window to handle length skew."""
    salt = hash_bucket(
        _PARTITIONS_PER_TASK * get_shuffle_partitions(pieces.sparkSession), "serial"
    )
    salted = pieces.withColumn("salt", salt)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    partition_offsets = (
        salted.groupBy("length", "salt").count().withColumn("before", preceding_count)
    )
    salted_window = Window.partitionBy("length", "salt").orderBy(
        xxhash64("serial"), "serial"
    )
    return salted.join(partition_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + row_number().over(salted_window) - 1
    )
