"""Executor-side text utilities: size-bounded Arrow batches, byte classes and word splitting."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from lapsewatch.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    slice_by_size,
)
from lapsewatch.session import configure_worker_pythonpath

# Approximate amount of text a task processes per batch. Longer texts are not split.
BATCH_BYTES = 1 << 20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\x0b\x0c\r"


class ByteClass:
    """A set of byte values, backed by a lookup table."""

    def __init__(self, predicate: Callable[[int], bool]):
        self._table = bytes(predicate(value) for value in range(256))

    def mask(self, data: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the set."""
        return np.frombuffer(data.translate(self._table), bool)


NOT_WHITESPACE = ByteClass(lambda value: value not in WHITESPACE)
CODE_POINT_START = ByteClass(lambda value: not 0x80 <= value < 0xC0)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. ``data`` holds the texts, each followed by a newline."""

    data: bytes
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_class: ByteClass = NOT_WHITESPACE,
        lower: bool = False,
    ):
        """Split texts into maximal runs of ``word_class`` bytes; ``lower`` lowercases A-Z first."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        joined, text_offsets = get_string_buffers(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        data = joined.tobytes().lower() if lower else joined.tobytes()
        in_word = word_class.mask(data)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(
            data,
            text_offsets,
            in_word,
            boundaries[0::2].copy(),
            boundaries[1::2].copy(),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words of the batch."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into batches of about ``batch_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def map_texts(
    docs: DataFrame, batch_fn: Callable[[pa.Array], pa.StructArray], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of whole texts and add its output columns, given by ``schema``.

    Only ``text`` is sent to the Python workers. Input columns are preserved unless an output
    column has the same name.
    """
    configure_worker_pythonpath(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch]) for batch in text_batches(texts)]
        )

    result = process_texts(sanitized_text())
    return docs.withColumns({name: result[name] for name in output_schema.names})


def unpack_edited(df: DataFrame, doc_struct: Column) -> DataFrame:
    """Expand a struct with edited ``text`` into columns, recomputing ``n_chars`` if present."""
    docs = df.select(inline(array(doc_struct)))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
