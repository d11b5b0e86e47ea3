"""Memory-mapped lookup tables from sorted hashes to small tuples of numeric values.

A hash's leading bits select a bucket of a few dozen entries, and each entry stores the next 40
bits, giving about one false positive per 30 billion lookups. Value tuples have low cardinality, so
they are dictionary-encoded, with the code stored in the one or two bytes below the hash bits. Each
entry's most significant byte is stored separately in *heads*, so most of a search stays in cache.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chalkline.llm import arrays, words
from chalkline.sources.task_files import new_file, open_file

_ENTRIES_PER_BUCKET = 32
_HASH_BYTES = 5


def write_hash_array(uri: str, hashes: np.ndarray, values: np.ndarray) -> int:
    """Write sorted ``hashes``, each with a column of ``values``, and return the size in bytes."""
    _, codes = words.distinct(pa.array(arrays.chain_hash(values)))
    unique_indices = np.zeros(codes.max(initial=-1) + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    # Append an all-zero row as the default for missing hashes.
    dictionary = np.pad(values[:, unique_indices].T, ((0, 1), (0, 0)))
    layout = _HashLayout(
        1 << (len(hashes) // _ENTRIES_PER_BUCKET).bit_length(), len(dictionary)
    )
    buckets, remainders = layout.split(hashes)
    entries = (remainders | codes.view(np.uint64)).view(np.uint8).reshape(-1, 8)
    columns = {
        "heads": np.pad(entries[:, layout.tail_bytes], (0, 1)),
        "tails": np.pad(entries[:, : layout.tail_bytes].ravel(), (0, 8)),
        "starts": arrays.lengths_to_offsets(
            np.bincount(buckets, minlength=layout.n_buckets)
        ).astype("i4"),
        "values": dictionary.ravel(),
    }
    row = pa.record_batch(
        {name: arrays.list_array(a, [0, len(a)]) for name, a in columns.items()}
    )
    with new_file(uri) as file, pa.ipc.new_file(file, row.schema) as writer:
        writer.write(row)
    return row.nbytes


class HashArray:
    """Reader for ``write_hash_array`` files: memory-mapped if mounted, otherwise fully loaded."""

    def __init__(self, uri: str, n_values: int) -> None:
        with open_file(uri) as file:
            row = pa.ipc.open_file(file).get_batch(0)
        self._heads, tails, self._starts, values = (
            col.values.to_numpy() for col in row.columns
        )
        self._values = values.reshape(-1, n_values)
        self._layout = _HashLayout(len(self._starts) - 1, len(self._values))
        self._tails = np.ndarray(
            len(self._heads), "<u8", tails, strides=(self._layout.tail_bytes,)
        )
        self._n_halvings = int(np.diff(self._starts).max()).bit_length()

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of values per hash, with zeros for missing hashes."""
        (buckets, keys), tail_bits = (
            self._layout.split(hashes),
            8 * self._layout.tail_bytes,
        )
        head = (keys >> tail_bits).astype(np.uint8)
        pos, ends = self._starts.take(buckets), self._starts[1:].take(buckets)
        for shift in reversed(range(self._n_halvings)):
            probes = pos + ((1 << shift) - 1)
            is_below = (probes < ends) & (self._heads.take(probes, mode="clip") < head)
            pos += is_below.astype(np.int32) << shift
        matched_codes, pending = np.full(len(hashes), -1), np.arange(len(hashes))
        while len(pending):
            codes = ((self._tails[pos] ^ keys) & (1 << tail_bits) - 1).view(np.int64)
            head_matches = (pos < ends) & (self._heads.take(pos) == head)
            is_match = head_matches & (codes < len(self._values))
            matched_codes[pending] = np.where(is_match, codes, -1)
            retry = np.flatnonzero(head_matches & ~is_match)
            pending, pos, ends, head, keys = (
                a[retry] for a in (pending, pos + 1, ends, head, keys)
            )
        return self._values.take(matched_codes, axis=0)


class _HashLayout:
    """Bit layout of the entries for a given bucket count and value dictionary size."""

    def __init__(self, n_buckets: int, n_distinct: int) -> None:
        code_bytes = (n_distinct.bit_length() + 7) // 8
        self.n_buckets = n_buckets
        self.tail_bytes = _HASH_BYTES - 1 + code_bytes
        if self.tail_bytes > 7:
            raise ValueError("one file cannot hold so many distinct values")
        self._bucket_bits = n_buckets.bit_length() - 1
        self._number_bits = 8 * code_bytes

    def split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into a bucket index and an entry with its dictionary code set to 0."""
        prefixes = hashes >> 64 - self._bucket_bits - 8 * _HASH_BYTES
        remainders = prefixes & (1 << 8 * _HASH_BYTES) - 1
        return (prefixes >> 8 * _HASH_BYTES).view(
            np.int64
        ), remainders << self._number_bits
