"""Helpers for flattened ragged arrays, where segment ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the segments at ``indices``, which may repeat."""
    lengths = np.diff(offsets)[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group small non-negative integers, yielding ``(value, indices)`` in ascending order."""
    order = stable_argsort(values)
    for indices in np.split(order, run_offsets(values[order])[1:])[:-1]:
        yield int(values[indices[0]]), indices


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, in linear time if the values are small."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort well-distributed unsigned 64-bit hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A second pass fixes the order of hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    reordered = hashes[order]
    if (reordered[1:] < reordered[:-1]).any():
        return order[np.argsort(reordered, kind="stable")]
    return order


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``limit`` elements.

    A segment that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes (zero-copy) and offsets of a string array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def utf8_widths(characters: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return (
        np.uint8(1)
        + (characters >= 0x80)
        + (characters >= 0x800)
        + (characters >= 0x10000)
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment's elements or rows."""
    byte_offsets = (offsets * (values.nbytes // max(len(values), 1))).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_values(array: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``binary_array`` back into flat values and offsets."""
    data, offsets = utf8_buffers(array.view(pa.string()))
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def chain_hash(
    columns: Iterable[np.ndarray], state: np.ndarray = _GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row of 64-bit ``columns``.

    Pass an earlier result as ``state`` to continue hashing from it.
    """
    for column in columns:
        # Apply the SplitMix64 finaliser.
        state = state + column.view(np.uint64)
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the ``chain_hash`` of each sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    return chain_hash(values[shift : shift + n_windows] for shift in range(width))


class IntMap:
    """Vectorised linear-probing hash map from non-negative 64-bit keys to 64-bit values."""

    _FREE = -1

    def __init__(self, keys: Iterable[int] = (), values: Iterable[int] = ()) -> None:
        self._allocate(bits=4)
        self.add(np.fromiter(keys, np.int64), np.fromiter(values, np.int64))

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray, default: int = -1) -> np.ndarray:
        """Return the value for each key, or ``default`` where the key is missing."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero(self._keys[slots] != keys)
        values[pending] = default
        slots = slots[pending]
        while len(pending):
            occupied = self._keys[slots] != self._FREE
            pending = pending[occupied]
            slots = self._after(slots[occupied])
            found = self._keys[slots] == keys[pending]
            values[pending[found]] = self._values[slots[found]]
            pending, slots = pending[~found], slots[~found]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the map."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys != self._FREE
            keys = np.r_[self._keys[occupied], keys]
            values = np.r_[self._values[occupied], values]
            self._allocate(bits=(3 * len(keys)).bit_length())
        self._size += len(keys)
        slots = self._home(keys)
        while len(keys):
            free = self._keys[slots] == self._FREE
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._after(slots[~inserted])

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys = np.full(1 << bits, self._FREE, np.int64)
        self._values = np.zeros(1 << bits, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
