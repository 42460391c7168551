"""Read and write small files and JSON documents through the Hadoop FileSystem API."""

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_VERSION_FILE_PATTERN = re.compile(r"v(\d+)\.json")


class StorageDirectory:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for code that runs outside the JVM."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return True if the path is a directory, False if it is missing or a regular file."""
        return self._files.isDirectory(self._root)

    def is_file(self) -> bool:
        """Return True if the path is a regular file."""
        return self._files.isFile(self._root)

    def names(self) -> list[str]:
        """List the names of the immediate files and subdirectories, sorted."""
        return sorted(self.iter_names())

    def iter_names(self) -> Iterator[str]:
        """Lazily yield the same entries as :meth:`names`, in arbitrary order."""
        if self.exists():
            statuses = self._files.listStatusIterator(self._root)
            while statuses.hasNext():
                yield statuses.next().getPath().getName()

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class VersionedDocument:
    """A JSON document kept as ``v00000001.json``, ``v00000002.json``, ... in one folder.

    The greatest version is the current one. Publishing never touches an earlier version, so a
    job that stops at any moment leaves a readable document behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StorageDirectory(spark, path)
        self.path = self._folder.path

    def version(self) -> int:
        """Return the current version, or 0 if none has been published."""
        matches = filter(
            None, map(_VERSION_FILE_PATTERN.fullmatch, self._folder.names())
        )
        return max((int(match[1]) for match in matches), default=0)

    def read(self, version: int | None = None) -> dict:
        """Read the given version, defaulting to the current one."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return json.loads(self._folder.read_text(f"v{version:08d}.json"))

    def publish(self, content: dict, version: int | None = None) -> None:
        """Write the next version. Pass ``version`` to fail if another writer already wrote it."""
        version = version or self.version() + 1
        self._folder.create_text(
            f"v{version:08d}.json", json.dumps(content, indent=2, default=str)
        )
