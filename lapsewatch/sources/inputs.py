"""Batch and streaming readers that detect the input format from the path."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from lapsewatch.schema import LINE_SCHEMA
from lapsewatch.sources.files import StorageDirectory
from lapsewatch.sources.tables import MANIFEST, ManifestTable

# Cap the micro-batch size so that little work is lost if a stream stops during a backlog.
MAX_FILES_PER_TRIGGER = 10_000


def is_table(spark: SparkSession, path: str) -> bool:
    """Return True for plain Parquet data or a manifest table, False for text files."""
    if _has_parquet_suffix(path):
        return True
    if StorageDirectory(spark, f"{path}/{MANIFEST}").exists():
        return True
    names = StorageDirectory(spark, path).iter_names()
    first_visible = next(
        (name for name in names if not name.startswith(("_", "."))), None
    )
    return first_visible is not None and is_table(spark, f"{path}/{first_visible}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet data or the current snapshot of a manifest table."""
    if not _has_parquet_suffix(path) and (table := ManifestTable(spark, path)).exists():
        return table.read()
    return spark.read.parquet(str(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, raw_line)`` from text files, or from a table that archives them."""
    if is_table(spark, path):
        return read_table(spark, path).select("file_name", "raw_line")
    return _select_line_columns(spark.read.text(str(path)))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files as they land in a directory. A single file is streamed once."""
    path = str(path)
    if StorageDirectory(spark, f"{path}/{MANIFEST}").exists():
        raise ValueError(
            f"{path} also holds replaced rows; export it and stream the copy"
        )
    if StorageDirectory(spark, path).is_file():
        # The streaming file source accepts directories and globs, but not a plain file path.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream ``(file_name, raw_line)`` rows; the streaming version of :func:`read_lines`."""
    if is_table(spark, path):
        return stream_table(spark, path, LINE_SCHEMA, files_per_batch)
    return _select_line_columns(_stream_reader(spark, files_per_batch).text(str(path)))


def _has_parquet_suffix(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("raw_line")
    )
