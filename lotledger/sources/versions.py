"""Atomic writes on any Hadoop-compatible file system.

Data is never overwritten in place. Each write goes to a new directory and becomes visible when its commit record is
published, so a failed job leaves existing data intact. Commits are numbered consecutively from 1. Where rename is
atomic, as on HDFS and local disks, only one writer can claim a number; elsewhere, use one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Readers, including Spark, ignore files and directories with this prefix.
HIDDEN_PREFIX = "_"
MAX_CONCURRENT_RENAMES = 32

_COMMIT_RECORD_FILE = "record.json"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same location while this one was writing."""


class Folder:
    """File system operations on one directory that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    def names(self, hidden: bool = False) -> list[str]:
        """List visible entries (or only hidden ones, if ``hidden``), sorted. Empty if the directory is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(
            name
            for name in names
            if not name.startswith(".") and name.startswith(HIDDEN_PREFIX) == hidden
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_record(self, name: str) -> dict[str, Any]:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write ``record`` to a JSON file atomically."""
        self._create(HIDDEN_PREFIX + name, record)
        self.reveal(name)

    def claim(self, name: str, record: dict[str, Any]) -> bool:
        """Publish a directory containing ``record``. Return False if another writer already claimed ``name``.

        A directory is required because, on a local file system, renaming a file overwrites an existing target.
        """
        with self.new_subfolder(HIDDEN_PREFIX + name) as staging_dir:
            self._create(f"{staging_dir}/{_COMMIT_RECORD_FILE}", record)
        self._fs.rename(self._child(staging_dir), self._child(name))
        return self.read_record(f"{name}/{_COMMIT_RECORD_FILE}") == json.loads(
            json.dumps(record)
        )

    def reveal(self, name: str) -> None:
        """Remove the hidden prefix from the entry ``name``, if it is still hidden."""
        if self.has(HIDDEN_PREFIX + name):
            self._rename(self._child(HIDDEN_PREFIX + name), self._child(name))

    def set_extension(self, pattern: str, extension: str) -> None:
        """Change the extension of files matching a glob. Runs concurrently because each rename may be a copy."""

        def rename_file(status) -> None:
            path = status.getPath()
            self._rename(
                path,
                self._hadoop_path(
                    path.getParent(), f"{path.getName().rpartition('.')[0]}.{extension}"
                ),
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(rename_file, self._fs.globStatus(self._child(pattern))))

    @contextmanager
    def new_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and yield its name. Delete it if the block raises."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._made.add(name)
        try:
            yield name
        except (Exception, KeyboardInterrupt, SystemExit):
            self.discard(name)
            raise

    def discard(self, name: str) -> None:
        """Delete a directory created by this instance's ``new_subfolder``. Raise ``KeyError`` for any other name."""
        self._made.remove(name)
        self._fs.delete(self._child(name), True)

    def _create(self, name: str, record: dict[str, Any]) -> None:
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()

    def _rename(self, src, dst) -> None:
        if not self._fs.rename(src, dst):
            raise OSError(f"Could not rename {src} to {dst}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


@dataclass
class Version:
    """The name, data path and commit metadata (``notes``) of a single write."""

    name: str
    path: str
    notes: dict[str, Any] = field(default_factory=dict)


class VersionLog:
    """The commit log for one location. Finding the latest version is O(log n) in the number of commits."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._commits = Folder(spark, f"{self._folder.path}/_commits")

    def count(self) -> int:
        def is_uncommitted(version_number: int) -> bool:
            return not self._commits.has(_format_version_number(version_number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def newest_first(self) -> Iterator[Version]:
        for version_number in range(self.count(), 0, -1):
            record = self._commits.read_record(
                f"{_format_version_number(version_number)}/{_COMMIT_RECORD_FILE}"
            )
            yield Version(record["name"], self.path(record["name"]), record["notes"])

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def names(self) -> list[str]:
        """Return the committed version names, oldest first."""
        return sorted(version.name for version in self.newest_first())

    def path(self, name: str, dataset: str = "data") -> str:
        """Return the path of a dataset within a version. All datasets in a version are committed together."""
        return f"{self._folder.path}/{name}/{dataset}"

    def size(self, name: str) -> int:
        return self._folder.size(name)

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` has been committed. Assumes batch IDs increase monotonically."""
        latest = self.latest()
        return latest is not None and latest.notes.get("batch", -1) >= batch

    def read_all(self, dataset: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet dataset across all committed versions."""
        return self._spark.read.schema(schema).parquet(
            *(self.path(name, dataset) for name in self.names())
        )

    def abandoned(self) -> list[str]:
        """Return directories orphaned by killed writers. Their version numbers are taken, so they can never commit."""
        committed = {name.partition("-")[0]: name for name in self.names()}
        orphaned = (
            name
            for name in self._folder.names()
            if committed.get(name.partition("-")[0], name) != name
        )
        return [f"{self._folder.path}/{name}" for name in orphaned]

    @contextmanager
    def draft(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it with its metadata only if the block succeeds."""
        version_number = _format_version_number(self.count() + 1)
        with self._folder.new_subfolder(version_number) as name:
            version = Version(name, self.path(name), notes)
            yield version
        if not self._commits.claim(
            version_number, {"name": name, "notes": version.notes}
        ):
            self._folder.discard(name)
            raise ConcurrentWriteError(f"{self._folder.path} changed during this write")


def _format_version_number(version_number: int) -> str:
    return f"{version_number:010d}"
