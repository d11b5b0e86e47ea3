"""Storage for indexes that scale with the data, as bounded-size shards in the shared folder.

Each shard is written by the task that builds it and memory-mapped by the tasks that read it. An
index of any size therefore avoids both the driver and broadcasts, and outlives the tasks that built it.
"""

from __future__ import annotations

import pickle
from collections import OrderedDict
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

from chalkline.sources.task_files import is_local_path, new_file, open_file

# Per-task cache limits: the number of open objects, and the bytes held from remote storage.
_MAX_OPEN, _MAX_FETCHED_BYTES = 4096, 512 << 20


class SharedObjectStore:
    """A key-value store in a folder from ``new_shared_uri``. NumPy arrays are read zero-copy."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._open: OrderedDict[object, tuple[Any, int]] = OrderedDict()
        self._fetched_bytes = 0

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "_open": OrderedDict(), "_fetched_bytes": 0}

    def put(self, key: object, value: Any) -> None:
        """Write an object. Safe to repeat on task retry."""
        buffers = []
        pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        payloads = [pickled, *(buffer.raw().tobytes() for buffer in buffers)]
        batch = pa.record_batch(
            {str(i): [payload] for i, payload in enumerate(payloads)}
        )
        with new_file(self._path(key)) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)

    def get(self, key: object) -> Any:
        """Read an object through the LRU cache."""
        if key not in self._open:
            with open_file(self._path(key)) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            pickled, *buffers = (column[0].as_buffer() for column in batch.columns)
            n_bytes = 0 if is_local_path(self.folder) else batch.nbytes
            self._fetched_bytes += n_bytes
            while self._open and self._is_full():
                self._fetched_bytes -= self._open.popitem(last=False)[1][1]
            self._open[key] = pickle.loads(pickled, buffers=buffers), n_bytes
        self._open.move_to_end(key)
        return self._open[key][0]

    def _is_full(self) -> bool:
        return len(self._open) >= _MAX_OPEN or self._fetched_bytes > _MAX_FETCHED_BYTES

    def _path(self, key: object) -> str:
        return f"{self.folder}/{key}.arrow"
