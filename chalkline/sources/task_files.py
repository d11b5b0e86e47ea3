"""Direct file I/O from tasks, for cases that Spark's readers and writers do not support."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors need only Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_local_path(uri: str) -> bool:
    """Return whether the URI refers to the local filesystem rather than remote storage."""
    return urlsplit(uri).scheme in ("", "file")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapped if ``is_local_path`` is true."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def list_file_names(uri: str) -> Iterator[str]:
    """Yield the file names in a directory, in no particular order."""
    filesystem, path = _resolve_filesystem(uri)
    if is_local_path(uri):
        with os.scandir(path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path))
        yield from (entry.base_name for entry in entries if entry.is_file)


def read_parquet_batches(uri: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Read a Parquet directory in batches of ``batch_size`` rows; the last may be smaller."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    buffer = []
    for file_path in sorted(
        entry.path for entry in entries if entry.extension == "parquet"
    ):
        with filesystem.open_input_file(file_path) as file:
            for batch in parquet.ParquetFile(file).iter_batches(
                batch_size, use_threads=False
            ):
                buffer = [pa.concat_batches([*buffer, batch])]
                if len(buffer[0]) >= batch_size:
                    yield buffer[0][:batch_size]
                    buffer = [buffer[0][batch_size:]]
    yield from filter(len, buffer)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it on success, so task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if is_local_path(uri):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
