"""Shared storage for intermediate results, and small-file I/O on any Hadoop filesystem."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from chalkline.session import is_local

_SHARED_FOLDER_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or urlsplit(configured_dir).path not in current_dir:
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="chalkline-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared storage, yield its URI and delete it on exit."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(new_folder(spark, purpose))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    try:
        yield filesystem.makeQualified(path).toString()
    finally:
        filesystem.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers benefit from column pruning."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Files:
    """List, read and write metadata files on any filesystem that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the filesystem scheme."""
        return self._system.makeQualified(self._path(self._root)).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        root = self._path(self._root)
        if not self._system.exists(root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(root)
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._path(self._root, name))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if none match."""
        matches = self._system.globStatus(self._path(self._root, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def n_bytes(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._system.getContentSummary(self._path(self._root)).getLength()

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(self._root, f"draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path(self._root, name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {self._root}/{name}")
