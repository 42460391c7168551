"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--resume-from EARLIER_OUTPUT ...]

Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most the current stage, intermediate results can be inspected, and interrupted runs can resume.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lapsewatch.llm.line_dedup import drop_repeated_lines
from lapsewatch.llm.mixing import mix_sources
from lapsewatch.llm.near_duplicates import drop_near_duplicates
from lapsewatch.llm.packing import tokenize_into_pieces, pack_pieces
from lapsewatch.llm.quality import drop_low_quality
from lapsewatch.llm.queries import BYTE_TOKENIZER, END_ID, MIXTURE, SEQUENCE_LENGTH
from lapsewatch.queries.inputs import table
from lapsewatch.session import build_session, new_work_dir_path, repartition_if_needed
from lapsewatch.sources.files import StorageDirectory


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and symbol-heavy documents."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence and dropping documents left empty."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, MIXTURE)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its token ids, to a sequence position."""
    pieces = tokenize_into_pieces(docs, BYTE_TOKENIZER, SEQUENCE_LENGTH, END_ID)
    return pack_pieces(pieces, SEQUENCE_LENGTH).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run_stages(
    spark: SparkSession, sf_dir: str, output: str, resume_from: Sequence[str] = ()
) -> DataFrame:
    """Run the stages on ``documents``, writing each to a new ``output/<stage name>`` directory.

    ``resume_from`` lists the output directories of interrupted runs over the same documents. The
    pipeline resumes after the latest stage completed in any of them and does not modify them.
    """
    num_completed, checkpoint_path = _find_resume_point(spark, resume_from)
    docs = (
        spark.read.parquet(checkpoint_path)
        if num_completed
        else table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[num_completed:]:
        stage(spark, repartition_if_needed(docs), sf_dir).write.parquet(
            f"{output}/{name}"
        )
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed pieces of ``documents``, checkpointing to the shared work directory."""
    return run_stages(spark, sf_dir, new_work_dir_path(spark, "corpus"))


def _find_resume_point(
    spark: SparkSession, outputs: Sequence[str]
) -> tuple[int, str | None]:
    """Return the number and path of the latest stage completed by any run, or ``(0, None)``."""
    completed_stages = [
        (stage_number, f"{output}/{name}")
        for output in outputs
        for stage_number, (name, _) in enumerate(STAGES, start=1)
        if StorageDirectory(spark, f"{output}/{name}/_SUCCESS").is_file()
    ]
    return max(completed_stages, default=(0, None))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--resume-from", nargs="+", default=[], help="outputs of stopped runs"
    )
    arguments = parser.parse_args()
    run_stages(
        build_session(), arguments.data_dir, arguments.output, arguments.resume_from
    )
