"""Parquet result tables with atomic commits and idempotent writes."""

import logging
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.numeric import column
from lapsewatch.session import broadcast_if_small
from lapsewatch.sources.files import VersionedDocument, StorageDirectory

logger = logging.getLogger(__name__)

# Identifies an input batch: a number, which must increase with each write, or a date or name.
type Delivery = int | date | str
type Transformation = Callable[[DataFrame], DataFrame]

# Number of overwritten snapshots that a writer retains for in-flight readers.
KEPT_REPLACEMENTS = 5
# A table with more folders than this is due for compaction.
MOST_FOLDERS = 30

MANIFEST = "_manifest"
# Spark ignores underscore-prefixed paths, so a direct read fails instead of including stale rows.
_DATA = "_data"
_WRITE = "write_id"


class ManifestTable:
    """A set of Parquet folders and a small JSON manifest that lists the current ones.

    Writes are atomic: each goes to a new folder and becomes visible when the manifest is
    published. An instance that repeatedly overwrites the table deletes its own stale folders,
    but never those of another writer.

    Passing a ``batch_id`` makes a write idempotent. The manifest records the ID, and a replayed
    batch is skipped.

    An instance sees a snapshot of the table as of when it was opened, plus its own writes. Only
    one writer is supported at a time; a write through a stale instance fails.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.path = str(path).rstrip("/")
        self._root = StorageDirectory(spark, f"{self.path}/{_DATA}")
        self._size_of = cache(self._root.size)
        self._spark = spark
        self._partition_by = partition_by
        self._own_folders, self._outdated = set(), deque()
        self._manifests = VersionedDocument(spark, f"{self.path}/{MANIFEST}")
        self._version = self._manifests.version()
        self._manifest = {
            "folders": {},
            "key": None,
            "deliveries": [],
            "last_batch": -1,
        }
        if self._version:
            self._manifest |= self._manifests.read(self._version)

    def exists(self) -> bool:
        """Return True if at least one write has been committed."""
        return self._version > 0

    def has_applied(self, batch_id: Delivery | None) -> bool:
        """Return True if this batch, or a higher-numbered one, has been committed."""
        if isinstance(batch_id, int):
            return batch_id <= self._manifest["last_batch"]
        return batch_id is not None and str(batch_id) in self._manifest["deliveries"]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        folders = self._folders()
        key = self._manifest["key"]
        if key is None or len(folders) == 1:
            return self._scan(folders).drop(_WRITE)
        base_df = self._scan(folders[:1])
        updates_df = self._scan(folders[1:])
        unchanged_df = base_df.join(updates_df.select(key), key, "left_anti").drop(
            _WRITE
        )
        return _newest(updates_df, key).unionByName(unchanged_df)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, using its columns as the join key.

        A small key set is broadcast, so non-matching rows are filtered out without a shuffle.
        """
        stored_df = self._scan(self._folders())
        key = self._manifest["key"]
        lookup_df = broadcast_if_small(keys_df.distinct())
        matched_df = stored_df.join(lookup_df, keys_df.columns, "left_semi").select(
            *map(column, stored_df.columns)
        )
        return _newest(matched_df, key) if key else matched_df.drop(_WRITE)

    def parts(self) -> list[str]:
        """Return the name of each append or value of each overwritten partition, oldest first."""
        return list(self._manifest["folders"])

    def read_part(self, part: str) -> DataFrame:
        """Return the rows of one of the :meth:`parts`."""
        return self._scan([self._manifest["folders"][part]]).drop(_WRITE)

    def replace(self, rows: DataFrame, batch_id: Delivery | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table."""
        if not self.has_applied(batch_id):
            stale_folders = self._folders()
            folder = self._write(rows)
            self._commit(rows, {folder: folder}, batch_id)
            self._retire(stale_folders)
        return self.read()

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: Transformation,
        batch_id: Delivery | None = None,
    ) -> None:
        """Union ``rows`` with stored rows sharing their keys, apply ``merge_fn`` and upsert."""
        if self.exists() and not self.has_applied(batch_id):
            rows = rows.unionByName(
                self.read_matching(rows.select(*key)).select(rows.columns)
            )
        self.upsert(merge_fn(rows), key, batch_id)

    def append(self, rows: DataFrame, batch_id: Delivery | None = None) -> None:
        """Append ``rows`` to the table."""
        self._add_folder(rows, batch_id, self._manifest["key"])

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch_id: Delivery | None = None,
        keep: Transformation = lambda rows: rows,
    ) -> None:
        """Upsert ``rows`` by ``key``. Key values must not be null.

        Uses merge-on-read: only ``rows`` are written, and until the table is compacted, readers
        select the latest version of each key.
        """
        self._add_folder(rows, batch_id, list(key))
        self.compact_if_due(keep)

    def compact_if_due(self, keep: Transformation = lambda rows: rows) -> None:
        """Compact the table if it has too many folders or the deltas exceed the base in size.

        Only the rows returned by ``keep`` are retained.
        """
        sizes = [self._size_of(folder) for folder in self._folders()]
        if len(sizes) > MOST_FOLDERS or sum(sizes[1:]) > sum(sizes[:1]):
            self.replace(keep(self.read()))

    def replace_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the stored table."""
        if self._partition_by is None:
            raise ValueError(f"{self.path} was opened without a partition column")
        folder = self._write(rows)
        prefix = f"{self._partition_by}="
        partition_folders = {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in StorageDirectory(
                self._spark, f"{self._root.path}/{folder}"
            ).names()
            if name.startswith(prefix)
        }
        self._commit(rows, {**self._manifest["folders"], **partition_folders})
        return self.read()

    def _folders(self) -> list[str]:
        return list(self._manifest["folders"].values())

    def _add_folder(
        self, rows: DataFrame, batch_id: Delivery | None, key: list | None
    ) -> None:
        if not self.has_applied(batch_id):
            folder = self._write(rows)
            self._commit(
                rows, {**self._manifest["folders"], folder: folder}, batch_id, key
            )

    def _write(self, rows: DataFrame) -> str:
        # Use a partition-style name so that one scan can read several writes and order them.
        folder = f"{_WRITE}=v{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(
            f"{self._root.path}/{folder}", partitionBy=self._partition_by
        )
        self._own_folders.add(folder)
        return folder

    def _commit(
        self,
        rows: DataFrame,
        folders: dict[str, str],
        batch_id: Delivery | None = None,
        key: list | None = None,
    ) -> None:
        schema = rows.schema.jsonValue()
        manifest = {**self._manifest, "folders": folders, "key": key, "schema": schema}
        if isinstance(batch_id, int):
            manifest["last_batch"] = batch_id
        elif batch_id is not None:
            manifest["deliveries"] = [*manifest["deliveries"], str(batch_id)]
        self._manifests.publish(manifest, self._version + 1)
        self._manifest, self._version = manifest, self._version + 1
        logger.info("Wrote version %s of %s", self._version, self.path)

    def _retire(self, folders: Sequence[str]) -> None:
        self._outdated.append(self._own_folders.intersection(folders))
        if len(self._outdated) > KEPT_REPLACEMENTS:
            for folder in self._outdated.popleft():
                self._root.remove(folder)
                self._own_folders.remove(folder)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"]).add(_WRITE, "string")
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        df = reader.parquet(*[f"{self._root.path}/{folder}" for folder in folders])
        # Restore the column order, since Spark moves partition columns to the end.
        return (
            df if df.columns == schema.names else df.select(*map(column, schema.names))
        )


def _newest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    is_latest = col(_WRITE) == F.max(_WRITE).over(Window.partitionBy(*key))
    return df.withColumn("_newest", is_latest).filter("_newest").drop("_newest", _WRITE)


def write_tables(
    spark: SparkSession,
    output: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Overwrite several tables under ``output`` concurrently and return the stored tables.

    If building a table triggers Spark jobs, it can be passed as a callable that returns it.
    """

    def write_table(name: str, rows: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        return ManifestTable(spark, f"{output}/{name}").replace(
            rows() if callable(rows) else rows
        )

    stored_dfs = run_concurrently(
        spark, [partial(write_table, *table) for table in tables.items()]
    )
    return dict(zip(tables, stored_dfs, strict=True))
