"""SparkSession setup, the shared working directory, and related helpers."""

import math
import os
import tempfile
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Key and summary tables have few columns, so this many rows take tens of megabytes.
BROADCAST_ROWS = 200_000

# Performance tuning only; none of these settings affect results.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession for these jobs. ``settings`` override the defaults."""
    conf = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    spark = SparkSession.builder.appName("lapsewatch").config(map=conf).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # With the default 200 shuffle partitions, a local stream would commit 200 state stores.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def configure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lapsewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{configure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    configure_shared_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows``."""
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add this package's parent directory to the ``PYTHONPATH`` of the Python workers.

    Remote executors get the package through ``--py-files`` instead.
    """
    worker_env = spark.sparkContext.environment
    parent_dir = Path(__file__).resolve().parents[1]
    paths = [*worker_env.get("PYTHONPATH", "").split(os.pathsep), str(parent_dir)]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan of few or unsplittable files before expensive per-row work.

    The shuffle is skipped if there are already at least half as many partitions as cores, which
    is the case for any large scan.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def compute_num_partitions(
    spark: SparkSession, rows: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a partition count for ``rows``, exceeding the core count only for ``max_per_task``."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(min(rows // min_per_task, num_cores), math.ceil(rows / max_per_task), 1)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as one per model or feature.

    Each row is a tuple in column order, or a dict in which missing columns become null.
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
