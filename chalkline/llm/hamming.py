"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from chalkline.llm import arrays

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20
# Cost of computing one window size from prefix sums, measured in incremental steps.
_STEPS_PER_COUNT = 2


def window_fingerprints(
    features: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Compute the SimHash of every sliding window of 64-bit feature hashes, for each of ``sizes``.

    A bit is set if it is set in over half of the window. Both implementations give the same result.
    """
    use_incremental = max(sizes) <= _STEPS_PER_COUNT * len(sizes)
    return (_simhash_incremental if use_incremental else _simhash_prefix_sums)(
        features, sizes
    )


def _simhash_incremental(
    features: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Extend all windows one feature at a time, tracking each bit's margin over the majority.

    A window's 64 margins are bit-sliced counters: one plane per binary digit, with the sign last.
    The majority threshold rises at even sizes, so odd steps increment for a feature's set bits and
    even steps decrement for its unset bits.
    """
    padded = np.pad(features, (0, max(sizes)))
    fingerprints_by_size = {}
    planes = [~np.zeros_like(features)]
    carry = np.empty_like(features)
    for size in range(1, max(sizes) + 1):
        if (size // 2 + 1).bit_length() >= len(planes):
            planes.append(planes[-1].copy())
        new_features = padded[size - 1 :][: len(features)]
        carry[:] = new_features if size % 2 else ~new_features
        for plane in planes[:-1]:
            if size % 2:
                carry, flip_mask = plane & carry, carry
                plane ^= flip_mask
            else:
                plane ^= carry
                carry &= plane
        planes[-1] ^= carry
        if size in sizes:
            fingerprints_by_size[size] = ~planes[-1][: max(len(features) - size + 1, 0)]
    return map(fingerprints_by_size.get, sizes)


def _simhash_prefix_sums(
    features: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Compute window fingerprints from per-bit prefix sums, packed several to an integer.

    Overflow between packed counters is safe because their differences never overflow.
    """
    count_dtype = np.min_scalar_type(max(sizes))
    bits = np.unpackbits(features.view(np.uint8)).astype(count_dtype, copy=False)
    prefix_sums = np.zeros((len(features) + 1, 8 * count_dtype.itemsize), np.uint64)
    np.cumsum(
        bits.view(np.uint64).reshape(prefix_sums[1:].shape), axis=0, out=prefix_sums[1:]
    )
    for size in sizes:
        counts = (prefix_sums[size:] - prefix_sums[:-size]).view(count_dtype)
        yield np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over 64-bit fingerprints.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in one of their
    four blocks. Each fingerprint is indexed under every value within that distance of each of its
    blocks, so four lookups find all matches for a query. The radius can be set per fingerprint.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int | np.ndarray) -> None:
        self._fingerprints = fingerprints
        self._radii = np.full(len(fingerprints), radius, np.uint8)
        blocks = fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS, 1)
        keys = []
        members = []
        for block_radius in np.unique(self._radii // _N_BLOCKS):
            ids = np.flatnonzero(self._radii // _N_BLOCKS == block_radius).astype(
                np.int32
            )
            masks = np.flatnonzero(
                np.bitwise_count(np.arange(_BLOCK_VALUES)) <= block_radius
            )
            keys.append(
                (
                    (blocks[ids] ^ masks) * _N_BLOCKS + np.arange(_N_BLOCKS)[:, None]
                ).ravel()
            )
            members.append(ids.repeat(_N_BLOCKS * len(masks)))
        keys = np.concatenate(keys)
        sizes = np.bincount(keys, minlength=_BLOCK_VALUES * _N_BLOCKS)
        self._offsets = arrays.lengths_to_offsets(sizes).astype(np.int32)
        self._members = np.concatenate(members)[np.argsort(keys)]
        # This bitmap (one byte per value, one bit per block) rejects most queries from CPU cache.
        self._listed = np.packbits(
            sizes.reshape(-1, _N_BLOCKS) > 0, 1, bitorder="little"
        ).ravel()

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, member) indices within the radius. Pairs may be duplicated."""
        values = queries.view(np.uint16)
        # All values are in range, and wrap mode is cheaper than bounds checking.
        block_flags = self._listed.take(values, mode="wrap").view("<u4") & 0x08040201
        hits = np.flatnonzero(block_flags.view(np.uint8) != 0)
        keys = values.take(hits).astype(np.int64) * _N_BLOCKS + (hits & _N_BLOCKS - 1)
        starts = self._offsets.take(keys).astype(np.int64)
        sizes = self._offsets[1:].take(keys) - starts
        for batch in arrays.bounded_slices(
            arrays.lengths_to_offsets(sizes), _PAIR_BATCH_SIZE
        ):
            query_ids = np.repeat(hits[batch] // _N_BLOCKS, sizes[batch])
            member_ids = self._members[
                arrays.concat_ranges(starts[batch], sizes[batch])
            ]
            distances = np.bitwise_count(
                queries.take(query_ids) ^ self._fingerprints.take(member_ids)
            )
            matches = np.flatnonzero(distances <= self._radii.take(member_ids))
            if len(matches):
                yield query_ids[matches], member_ids[matches]
