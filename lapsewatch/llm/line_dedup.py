"""Deduplicate runs of lines within and across documents, keeping the first occurrence.

A run qualifies once it has ``min_lines`` lines or ``min_chars`` characters. Winnowing (Schleimer,
Wilkerson and Aiken, 2003) selects the minimum line hash of every such window as a fingerprint, so
two occurrences of a run are guaranteed to share a fingerprint inside it. Only positions with a
duplicate fingerprint are kept. Each is extended over the adjacent lines in both directions and
compared with the first occurrence of the same extension, so a line found in a million documents
never causes a pairwise join. Overlapping extensions together cover the whole duplicate run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewatch.llm.frames import find_duplicate_key_rows, checkpoint_and_release
from lapsewatch.llm.texts import WORD_PATTERN, unpack_edited


@dataclass(frozen=True)
class RunLengthThreshold:
    """Minimum length of a duplicate run: ``min_lines`` lines or ``min_chars`` characters."""

    min_lines: int = 3
    min_chars: int = 200

    def reached_by(self, lines: Column) -> Column:
        """Return whether an array of hashed lines meets the threshold."""
        total_chars = aggregate(lines, lit(0), lambda acc, line: acc + line["chars"])
        return (size(lines) >= self.min_lines) | (total_chars >= self.min_chars)


def dedup_lines(
    docs_df: DataFrame, threshold: RunLengthThreshold = RunLengthThreshold()
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence.

    A line is removed if and only if it is in a run that meets ``threshold`` and also starts at an
    earlier position, ordered by ``doc_id`` and then line number. Lines are split on line feeds
    and compared verbatim by 64-bit hash. Blank lines are ignored when matching, and are kept or
    removed with the preceding line.

    Adds ``n_lines`` (the count before removal) and ``removed_lines`` (0-based line numbers). Null
    text stays null and has no lines. Null ids sort last, and ties on id are broken by a hash of
    the text. Rows with the same id and text count as one document and get the same result. Other
    columns are preserved unless an added column overwrites them; ``n_chars`` is recomputed.
    """
    row = (
        col("row")
        .withField("n_lines", col("n_lines").cast("long"))
        .withField("removed_lines", coalesce("removed", array()))
    )
    return unpack_edited(_remove_repeated_runs(docs_df, threshold), row)


def drop_repeated_lines(
    docs_df: DataFrame, threshold: RunLengthThreshold = RunLengthThreshold()
) -> DataFrame:
    """Like :func:`dedup_lines`, but add no columns and drop documents that lose all their words."""
    is_emptied = isnotnull("removed") & ~col("row.text").rlike(WORD_PATTERN)
    return unpack_edited(
        _remove_repeated_runs(docs_df, threshold).filter(~is_emptied), col("row")
    )


def _remove_repeated_runs(
    docs_df: DataFrame, threshold: RunLengthThreshold
) -> DataFrame:
    """Return each ``row`` with deduplicated text, ``n_lines`` and any ``removed`` line numbers."""
    removed_lines_df = (
        _find_duplicate_runs(_compute_fingerprints(docs_df, threshold), threshold)
        .select("document", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("document")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
    retained_line_numbers = array_except(
        sequence(lit(0), col("n_lines") - 1), "removed"
    )
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda n: get("lines", n)), "\n"
    )
    text = when(isnull("removed"), col("row.text")).otherwise(deduplicated_text)
    return (
        docs_df.select(struct("*").alias("row"), _document_key().alias("document"))
        .join(removed_lines_df, "document", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("n_lines", coalesce(array_size("lines"), lit(0)))
        .withColumn("row", col("row").withField("text", text))
    )


def _document_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("version")
    )


def _compute_fingerprints(
    docs_df: DataFrame, threshold: RunLengthThreshold
) -> DataFrame:
    """Return one row per window minimum, with its position (``place``) and surrounding lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        line_struct = struct(
            xxhash64(line).alias("hash"),
            line_number.alias("number"),
            length(line).alias("chars"),
        )
        return when(line.rlike(WORD_PATTERN), line_struct)

    def add_position(line: Column, index: Column) -> Column:
        next_line_number = coalesce(
            get("filled", index + 1)["number"], size("all_lines")
        )
        return line.withField("index", index).withField(
            "last_number", next_line_number - 1
        )

    def find_min_hash_index(line: Column) -> Column:
        windows = [
            F.slice("lines", line["index"] + 1, n + 1)
            for n in range(threshold.min_lines)
        ]
        shortest_window = coalesce(
            *[when(threshold.reached_by(window), window) for window in windows]
        )
        return array_min(shortest_window)["index"]

    def build_posting(index: Column) -> Column:
        line = get("lines", index)
        num_preceding = least(index, lit(threshold.min_lines - 1))
        return struct(
            line["hash"].alias("fingerprint"),
            struct("document", line["number"].alias("line")).alias("place"),
            F.slice(
                "lines", index - num_preceding + 1, num_preceding + threshold.min_lines
            ).alias("context"),
            num_preceding.alias("before"),
        )

    hashed_lines = transform(split("text", "\n"), hash_line)
    hashed_df = (
        docs_df.select(
            _document_key().alias("document"), hashed_lines.alias("all_lines")
        )
        .withColumn("filled", array_compact("all_lines"))
        .withColumn("lines", transform("filled", add_position))
    )
    fingerprint_indices = array_distinct(
        array_compact(transform("lines", find_min_hash_index))
    )
    return checkpoint_and_release(
        hashed_df.select(inline(transform(fingerprint_indices, build_posting)))
    )


def _find_duplicate_runs(
    fingerprints_df: DataFrame, threshold: RunLengthThreshold
) -> DataFrame:
    """Return ``(document, first_line, last_line)`` for extensions that also occur earlier."""
    extensions = [
        when(
            (col("before") >= left) & (size("context") > col("before") + right),
            F.slice("context", col("before") - left + 1, left + 1 + right),
        )
        for left in range(threshold.min_lines)
        for right in range(threshold.min_lines - left)
    ]
    extensions_df = (
        find_duplicate_key_rows(fingerprints_df, "fingerprint", "place")
        .select("place", posexplode(array(*extensions)).alias("shape", "run"))
        .filter(isnotnull("run") & threshold.reached_by(col("run")))
        .select(
            "place",
            xxhash64("shape", "run.hash").alias("extension"),
            array_min("run.number").alias("first_line"),
            array_max("run.last_number").alias("last_line"),
        )
    )
    return (
        find_duplicate_key_rows(
            checkpoint_and_release(extensions_df), "extension", "place"
        )
        .filter(col("place") > col("first"))
        .select("place.document", "first_line", "last_line")
    )
