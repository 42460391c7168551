"""Predefined queries over a directory containing the ``documents`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from lapsewatch.llm.graph_search import search_graph
from lapsewatch.llm.licenses import BASE_NOTICES, join_notice_labels, scan_licenses
from lapsewatch.llm.line_dedup import dedup_lines
from lapsewatch.llm.minhash import SimilarityConfig
from lapsewatch.llm.mixing import Mixture, cycling_weights, plan_mix
from lapsewatch.llm.near_duplicates import find_near_duplicates
from lapsewatch.llm.nn_descent import build_graph
from lapsewatch.llm.packing import tokenize_into_pieces, pack_pieces
from lapsewatch.llm.pii import detect_pii
from lapsewatch.llm.pii_candidates import STRICT_KINDS
from lapsewatch.llm.pii_examples import generate_synthetic_examples
from lapsewatch.llm.pii_model import fit_detector
from lapsewatch.llm.quality import evaluate_quality
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.token_files import read_token_files, write_token_files
from lapsewatch.queries.inputs import table
from lapsewatch.session import new_work_dir_path, repartition_if_needed

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOKEN_LIMIT = 2048
SEQUENCE_LENGTH = 1024
MIXTURE = Mixture(cycling_weights([1, 2, 3]), share=1.0, max_epochs=3)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table, repartitioning it if needed."""
    return repartition_if_needed(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using two-word shingles and flag the document kept per cluster."""
    return find_near_duplicates(
        documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context limit."""
    counts_df = count_tokens(documents(spark, data_dir), WORD_TOKENIZER)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices per document and summarize exact matches of common license names."""
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(base_phrases)
    )
    return (
        scan_licenses(documents(spark, data_dir))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            join_notice_labels(col("base")).alias("base_labels"),
            "labels",
            "score",
            to_json("notices").alias("notices"),
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length, symbol and repetition metrics and the filter result for each document."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(documents(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
        "reasons",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of each document piece."""
    pieces = tokenize_into_pieces(
        documents(spark, data_dir), BYTE_TOKENIZER, SEQUENCE_LENGTH, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    return plan_mix(documents(spark, data_dir), MIXTURE)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return dedup_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        concat_ws(",", "removed_lines").alias("removed_lines"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_path = new_work_dir_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"), output_path, WORD_TOKENIZER, END_ID
    )
    tokens_df = read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-pattern matches."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return (
        detect_pii(
            documents(spark, data_dir), fit_detector(generate_synthetic_examples(spark))
        )
        .withColumn("base", F.filter("spans", lambda span: span["strict"]))
        .select(
            "doc_id",
            *[count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS],
            sha2(format_spans("base"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of vectors with an id divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % 100 == 0)
    return search_graph(
        build_graph(embeddings),
        query_vectors.select(col("vec_id").alias("query_id"), "embedding"),
    )
