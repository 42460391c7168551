"""Write and read a corpus as binary shards of Simple-8b encoded token ids.

A token directory contains ``shards/*.s8b`` and the Parquet table ``index``, which lists the
shards in order and is written last. Each task attempt writes to unique file names, so a failed
or retried task can only leave orphan files that the index does not reference.

Shard layout (little-endian): eight magic bytes; the counts of documents, offset rows, words and
escapes as 64-bit integers; then document ids, document lengths, block offsets, words, escapes,
and a null mask with one byte per document (1 if its id is null).
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lapsewatch.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from lapsewatch.llm.frames import checkpoint_and_release, get_shuffle_partitions
from lapsewatch.llm.simple8b import OFFSET_TYPE, WORD_TYPE, EncodedIds
from lapsewatch.llm.texts import text_batches, sanitized_text
from lapsewatch.llm.tokenizing import ID_TYPE, encode_documents, read_tokenizer
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.session import configure_worker_pythonpath
from lapsewatch.sources.files import StorageDirectory

MAGIC = b"TOKS8B\x00\x01"
# Target shard size in token ids, roughly 35 MB. Documents are never split across shards.
IDS_PER_SHARD = 1 << 24
_IDS_PER_READ_BATCH = 1 << 20


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: consecutive documents and their token ids."""

    doc_ids: pa.Int64Array
    lengths: np.ndarray
    ids: EncodedIds

    @classmethod
    def concatenate(cls, parts: list[Self]) -> Self:
        """Concatenate the parts into one shard, preserving document order."""
        return cls(
            pa.concat_arrays([part.doc_ids for part in parts]),
            np.concatenate([part.lengths for part in parts]),
            EncodedIds.concatenate([part.ids for part in parts]),
        )

    def write(self, uri: str) -> None:
        """Write the shard to ``uri``."""
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path.rpartition("/")[0])
        encoded_sections = [self.ids.offsets, self.ids.words, self.ids.escapes]
        counts = [len(self.lengths), *map(len, encoded_sections)]
        header = np.concatenate(
            [counts, self.doc_ids.fill_null(0), self.lengths]
        ).astype(OFFSET_TYPE)
        with fs.open_output_stream(path, compression=None) as stream:
            stream.write(MAGIC)
            for section in (
                header,
                *encoded_sections,
                np.asarray(self.doc_ids.is_null()),
            ):
                stream.write(section.tobytes())

    @classmethod
    def read(cls, uri: str) -> Self:
        """Read a shard from ``uri``. Token ids are decoded on demand."""
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path, compression=None) as stream:

            def read_section(dtype: np.dtype, count: int) -> np.ndarray:
                return np.frombuffer(stream.read(dtype.itemsize * count), dtype, count)

            if stream.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{uri} is not a token shard")
            n_docs, n_offsets, n_words, n_escapes = read_section(
                OFFSET_TYPE, 4
            ).tolist()
            doc_ids = read_section(OFFSET_TYPE, n_docs)
            lengths = read_section(OFFSET_TYPE, n_docs)
            offsets = read_section(OFFSET_TYPE, 3 * n_offsets).reshape(-1, 3)
            ids = EncodedIds(
                read_section(WORD_TYPE, n_words),
                read_section(ID_TYPE, n_escapes),
                offsets,
            )
            return cls(
                pa.array(doc_ids, mask=read_section(np.dtype(bool), n_docs)),
                lengths,
                ids,
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Write the token ids of each untruncated text, followed by ``end_id``, in ``doc_id`` order.

    ``path`` must be on a file system that PyArrow can access from every executor, and must not
    already contain an index. Null text is treated as empty. Every row is written as a document:
    null ids sort first, and duplicate ids are ordered by a hash of the text. Other columns are
    ignored.
    """
    configure_worker_pythonpath(docs.sparkSession)
    folder = StorageDirectory(docs.sparkSession, path)
    if "index" in folder.names():
        raise FileExistsError(f"{path} already holds token files")
    sort_keys = col("doc_id"), xxhash64("text")
    write_partition = partial(
        _write_shards, folder.uri(), read_tokenizer(tokenizer_path), end_id, shard_ids
    )
    shards_df = checkpoint_and_release(
        docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "place long, file string, n_docs long, n_tokens long"
        )
    )
    start_offset = (col("running_n_tokens") - col("n_tokens")).alias("start")
    index_df = with_running_totals(shards_df, [], col("place"), ["n_tokens"])
    index_df.select("file", start_offset, "n_docs", "n_tokens").write.parquet(
        f"{folder.path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is binary, with one
    little-endian unsigned 32-bit integer per token.
    """
    configure_worker_pythonpath(spark)
    folder = StorageDirectory(spark, path)
    index_df = spark.read.parquet(f"{folder.path}/index").repartition(
        get_shuffle_partitions(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return index_df.mapInArrow(partial(_read_shards, folder.uri()), schema)


def _write_shards(
    folder: str,
    definition: str,
    end_id: int,
    shard_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for shard_index, shard in enumerate(
        _coalesce_shards(_encode_batches(definition, end_id, batches), shard_ids)
    ):
        relative_path = (
            f"shards/{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.s8b"
        )
        shard.write(f"{folder}/{relative_path}")
        entry = {"place": partition_id << 32 | shard_index, "file": relative_path}
        counts = {"n_docs": len(shard.lengths), "n_tokens": len(shard.ids)}
        yield pa.RecordBatch.from_pylist([entry | counts])


def _encode_batches(
    definition: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Shard]:
    for batch in batches:
        for row_slice in text_batches(batch["text"]):
            ids, offsets = encode_documents(
                definition, batch["text"][row_slice], end_id
            )
            # Copy the ids: a zero-copy slice would keep the whole batch, texts included, in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            yield Shard(doc_ids, np.diff(offsets), EncodedIds.encode(ids))


def _coalesce_shards(parts: Iterable[Shard], shard_ids: int) -> Iterator[Shard]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(shard.ids) for shard in buffer) >= shard_ids:
            yield Shard.concatenate(buffer)
            buffer = []
    if buffer:
        yield Shard.concatenate(buffer)


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard.read(f"{folder}/{entry['file']}")
        offsets = lengths_to_offsets(shard.lengths)
        for doc_slice in slice_by_size(shard.lengths, _IDS_PER_READ_BATCH):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            ids = to_binary_array(
                shard.ids.decode(bounds[0], bounds[-1]), bounds - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": shard.lengths[doc_slice],
                    "ids": ids.cast(pa.binary()),
                }
            )
