"""Quality filters that reject short, repetitive and symbol-heavy documents.

Repetition is measured with a word-level suffix array, which finds repeats of any length without
counting n-grams of every size. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from lapsewatch.llm.arrays import records, reduce_runs, run_indices
from lapsewatch.llm.suffix_array import find_maximal_repeats
from lapsewatch.llm.texts import (
    CODE_POINT_START,
    WHITESPACE,
    ByteClass,
    Words,
    map_texts,
)

SHORT_REPEAT_WORDS = 3
_SYMBOL_BYTES = ByteClass(lambda value: value in b"#*$%&|<>")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must satisfy to pass the quality filter. Lengths are in words."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    long_repeat_words: int = 25
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200
    max_symbol_fraction: float = 0.06

    def broken(self) -> dict[str, Column]:
        """Map each rule name to a condition on the metric columns that is true on violation."""
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        return {
            "too_short": n_words < self.min_words,
            "short_repeats": 100 * n_repeat_words
            > self.max_short_repeat_percent * n_words,
            "covered_fraction": col("n_covered_words")
            > self.max_covered_fraction * n_words,
            "longest_repeat": col("longest_repeat") > self.max_longest_repeat,
            "symbols": col("n_symbols") > self.max_symbol_fraction * col("word_chars"),
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and rule results for the ``text`` of each row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words (split on ASCII whitespace),
      code points in those words, and characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``, ``n_covered_words``: number of words covered by repeated spans of at
      least 3 and ``long_repeat_words`` words, respectively. Occurrences may overlap.
    - ``longest_repeat``: length in words of the longest repeated span.
    - ``base_failed``: whether the text is too short or has too many short repeats.
    - ``reasons``, ``kept``: comma-separated names of the violated rules, and whether all passed.

    Null text is treated as empty and fails as too short. Rows are evaluated independently, so
    ids may be null or duplicated. Input columns are preserved unless overwritten by the above.
    """
    violations = rules.broken()
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in violations.items()]
    )
    return map_texts(
        docs, partial(_measure, rules.long_repeat_words), _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": violations["too_short"] | violations["short_repeats"],
            "kept": reasons == "",
            "reasons": reasons,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    evaluated_df = evaluate_quality(
        docs.select(struct("*").alias("row"), "text"), rules
    )
    return evaluated_df.filter("kept").select("row.*")


def _measure(long_repeat_words: int, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    offsets = words.offsets
    # Prefix word ids with the text index, so one suffix array can cover the whole batch without
    # matching across texts.
    starts, ends = find_maximal_repeats(
        run_indices(offsets) << 32 | words.encoded().indices.to_numpy()
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, mask, words.text_offsets)

    def count_covered_words(min_length: int) -> np.ndarray:
        is_long_enough = ends - starts >= min_length
        span_starts = starts[is_long_enough]
        span_ends = ends[is_long_enough]
        newly_covered = np.minimum(
            span_ends - span_starts, np.diff(span_ends, prepend=0)
        )
        return reduce_runs(np.add, newly_covered, np.searchsorted(span_starts, offsets))

    return records(
        n_words=np.diff(offsets),
        word_chars=count_bytes(words.in_word & CODE_POINT_START.mask(words.data)),
        n_symbols=count_bytes(_SYMBOL_BYTES.mask(words.data)),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text.as_buffer().to_pybytes()) for text in texts]
        ),
        n_repeat_words=count_covered_words(SHORT_REPEAT_WORDS),
        n_covered_words=count_covered_words(long_repeat_words),
        longest_repeat=reduce_runs(
            np.maximum, ends - starts, np.searchsorted(starts, offsets)
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))
