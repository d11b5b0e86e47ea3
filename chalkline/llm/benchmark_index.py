"""Benchmark index shards: fingerprints for candidate generation and shingles for verification.

Each item is indexed at two window sizes. Full-length windows detect edited copies. Short windows,
sized to the shortest copy that could still reach the threshold, detect truncated copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa

from chalkline.llm import arrays, words
from chalkline.llm.hamming import HammingIndex, window_fingerprints

_WINDOW_BATCH_SIZE = 1 << 14
_SHINGLE_BATCH_SIZE = 1 << 20
# Weights are integers so that sums are exact regardless of summation order.
_WEIGHT_UNIT = 1024
# Short windows per item and their Hamming radius. They are closely spaced, so it can be small.
_SHORT_WINDOWS, _SHORT_RADIUS = 32, 3

_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["text", "item_id", "first_word", "n_words"], pa.int64())
    | {"similarity": pa.float64()}
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    ``threshold`` is the minimum Dice similarity over shingles of ``shingle_words`` words, weighted
    by their rarity across items. Fingerprints are built from n-grams of ``feature_words`` words and
    match within a Hamming distance of ``radius``. Lengths are rounded down to one of
    ``sizes_per_doubling`` (a power of two) window sizes per doubling, so cost grows only
    logarithmically with the longest item; verification uses the exact length.

    Edits can move a fingerprint outside the radius. If ``exact`` is set, passages containing one of
    an item's rarest shingles are also verified, so no passage that reaches the threshold is missed.

    Each shard is limited to roughly ``index_items`` items or ``index_words`` words, and as many
    weights. These limits affect performance only.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    feature_words: int = 2
    radius: int = 11
    sizes_per_doubling: int = 16
    exact: bool = False
    index_items: int = 10_000
    index_words: int = 500_000

    def window_size(self, n_features: int) -> int:
        """Return the window size used to match an item with ``n_features`` features."""
        dropped_bits = max(
            n_features.bit_length() - self.sizes_per_doubling.bit_length(), 0
        )
        return n_features >> dropped_bits << dropped_bits

    def least_shared(self) -> float:
        """Return the fraction of an item's weight a passage must share to reach the threshold."""
        return self.threshold / (2 - self.threshold)

    def for_short_items(self, n_words: int) -> MatchConfig:
        """Return a config that matches an item shorter than a shingle exactly, as one shingle."""
        feature_words = min(self.feature_words, n_words)
        return replace(
            self, shingle_words=n_words, feature_words=feature_words, radius=0
        )


class ShingleWeights:
    """IDF-style weights that downweight shingles common to many items, like question boilerplate.

    ``keys`` only needs to list shingles found in multiple items; all others get the full weight.
    """

    def __init__(self, keys: np.ndarray, n_items: np.ndarray) -> None:
        order = np.argsort(keys)
        weights = np.round(_WEIGHT_UNIT / (1 + np.log(n_items[order])))
        # Append a sentinel so that binary search always returns a valid index.
        self._keys = np.r_[keys[order], np.iinfo(np.int64).max]
        self._weights = np.r_[weights, _WEIGHT_UNIT].astype(np.int16)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the weight for each shingle key."""
        idx = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[idx] == keys, self._weights[idx], np.int64(_WEIGHT_UNIT)
        )


@dataclass(frozen=True)
class ShardedWeights:
    """A benchmark's shingle weights, sharded by ``key % n_shards``. ``shard`` loads one shard."""

    n_shards: int
    shard: Callable[[int], ShingleWeights]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Look up the weight for each shingle."""
        keys = _key(shingles)
        weights = np.full(len(shingles), _WEIGHT_UNIT)
        if self.n_shards:
            for shard_id, indices in arrays.indices_by_value(keys % self.n_shards):
                weights[indices] = self.shard(shard_id).of(keys[indices])
        return weights


class BenchmarkIndex:
    """An index of fingerprints and weighted shingles for items at least one shingle long."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        config: MatchConfig,
        weights: ShardedWeights,
    ) -> None:
        self._item_ids, self._matching = item_ids, config
        tokens = words.split_alphanumeric(texts)
        hashes = tokens.hashes()
        starts = tokens.offsets[:-1]
        n_words = np.diff(tokens.offsets)
        self._n_shingles = n_words - config.shingle_words + 1
        self._index_windows(hashes, starts)
        shingles = arrays.window_hashes(hashes, config.shingle_words)
        shingles = shingles[arrays.concat_ranges(starts, self._n_shingles)]
        shingle_weights = weights.of(shingles)
        self._weigh_shingles(shingles, shingle_weights)
        if config.exact:
            self._index_anchors(shingles, shingle_weights)

    def passages(
        self, hashes: np.ndarray, offsets: np.ndarray, weights: ShardedWeights
    ) -> pa.Table:
        """Return the best passage for each matching (text, item) pair, given word hashes."""
        shingle_words = self._matching.shingle_words
        features = arrays.window_hashes(hashes, self._matching.feature_words)
        best = [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        anchor_candidates = (
            self._anchored(hashes, offsets) if self._matching.exact else ()
        )
        for item, text, start in chain(
            self._candidates(features, offsets), anchor_candidates
        ):
            last_shingle = offsets[text + 1] - shingle_words
            similarity = self._similarities(hashes, item, start, last_shingle, weights)
            is_match = similarity >= self._matching.threshold
            matches = [column[is_match] for column in (text, item, start, similarity)]
            best = _best_per_text_and_item(
                *map(np.concatenate, zip(best, matches, strict=True))
            )
        text, item, start, similarity = best
        n_words = np.minimum(
            self._n_shingles[item] + shingle_words - 1, np.diff(offsets)[text]
        )
        columns = [
            text,
            self._item_ids.take(item),
            start - offsets[text],
            n_words,
            similarity,
        ]
        return pa.table(columns, schema=_PASSAGE_SCHEMA)

    def _index_windows(self, hashes: np.ndarray, starts: np.ndarray) -> None:
        """Index each item's first and last full-length windows, plus its short windows."""
        config, by_size = self._matching, {}
        features = arrays.window_hashes(hashes, config.feature_words)
        n_extra = config.shingle_words - config.feature_words
        for item, (start, n) in enumerate(
            zip(starts.tolist(), self._n_shingles.tolist())
        ):
            min_shingles = max(ceil(n * config.least_shared()), 1)
            sizes = [
                config.window_size(length + n_extra) for length in (n, min_shingles)
            ]
            specs = (2, config.radius), (
                _SHORT_WINDOWS,
                min(config.radius, _SHORT_RADIUS),
            )
            fingerprints = window_fingerprints(
                features[start : start + n + n_extra], sizes
            )
            for size, simhashes, (count, radius) in zip(
                sizes, fingerprints, specs, strict=True
            ):
                shifts = {k * (len(simhashes) - 1) // (count - 1) for k in range(count)}
                by_size.setdefault(size, []).extend(
                    (simhashes[i], radius, item, i) for i in shifts
                )
        self._windows = {}
        for size, windows in by_size.items():
            simhashes, radii, items, shifts = map(np.array, zip(*windows, strict=True))
            self._windows[size] = HammingIndex(simhashes, radii), items, shifts

    def _weigh_shingles(self, shingles: np.ndarray, weights: np.ndarray) -> None:
        """Compute each item's shingle frequencies and total weight."""
        item = np.repeat(np.arange(len(self._n_shingles)), self._n_shingles)
        keys, self._repeats = np.unique(_key(item, shingles), return_counts=True)
        self._entries = arrays.IntMap(keys, range(len(keys)))
        self._item_weights = np.bincount(item, weights)

    def _index_anchors(self, shingles: np.ndarray, weights: np.ndarray) -> None:
        """Index enough of each item's rarest shingles (anchors) that every match contains one."""
        offsets = arrays.lengths_to_offsets(self._n_shingles)
        item = arrays.segment_ids(offsets)
        order = np.lexsort((-weights, item))
        prefix_sums = arrays.lengths_to_offsets(weights[order])
        max_missing = np.ceil(self._item_weights * (1 - self._matching.least_shared()))
        anchor_idx = order[
            prefix_sums[:-1] - prefix_sums[offsets[item]] <= max_missing[item]
        ]
        keys, self._anchor_items = np.unique(
            [_key(shingles[anchor_idx]), item[anchor_idx]], axis=1
        )
        self._anchor_offsets = arrays.run_offsets(keys)
        unique_keys = keys[self._anchor_offsets[:-1]]
        self._anchors = arrays.IntMap(unique_keys, range(len(unique_keys)))

    def _anchored(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted batches of (item, text, first word) for passages containing an anchor."""
        for item, text, pos in self._anchor_hits(hashes, offsets):
            length = self._n_shingles[item]
            text_start = offsets[text]
            last_start = offsets[text + 1] - length - self._matching.shingle_words + 1
            first = np.maximum(pos - length + 1, text_start)
            stop = np.maximum(np.minimum(pos, last_start), text_start) + 1
            # Deduplicate: a passage with several anchors of one item is emitted for the first only.
            first[1:] = np.maximum(
                first[1:], np.where(item[1:] == item[:-1], stop[:-1], 0)
            )
            nonempty = np.flatnonzero(first < stop)
            counts = (stop - first)[nonempty]
            for batch in arrays.bounded_slices(
                arrays.lengths_to_offsets(counts), _SHINGLE_BATCH_SIZE
            ):
                hit = nonempty[batch].repeat(counts[batch])
                start = arrays.concat_ranges(first[nonempty[batch]], counts[batch])
                yield np.stack([item[hit], text[hit], start])

    def _anchor_hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted batches of (item, text, first word) for anchors found within a text."""
        shingle_words = self._matching.shingle_words
        anchors = self._anchors.get(_key(arrays.window_hashes(hashes, shingle_words)))
        pos = np.flatnonzero(anchors >= 0)
        text = np.searchsorted(offsets, pos, "right") - 1
        in_bounds = pos + shingle_words <= offsets[text + 1]
        pos, text = pos[in_bounds], text[in_bounds]
        starts = self._anchor_offsets[anchors[pos]]
        sizes = self._anchor_offsets[anchors[pos] + 1] - starts
        for batch in arrays.bounded_slices(
            arrays.lengths_to_offsets(sizes), _SHINGLE_BATCH_SIZE
        ):
            item = self._anchor_items[arrays.concat_ranges(starts[batch], sizes[batch])]
            hits = np.stack(
                [
                    item,
                    text[batch].repeat(sizes[batch]),
                    pos[batch].repeat(sizes[batch]),
                ]
            )
            yield hits[:, np.argsort(item, kind="stable")]

    def _candidates(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted batches of (item, text, first word) for candidates found by fingerprint."""
        if not self._windows:
            return
        sizes = list(self._windows)
        stride, pending = max(_WINDOW_BATCH_SIZE, *sizes), []
        for first in range(0, len(features), stride):
            chunk = features[first : first + stride + max(sizes) - 1]
            for size, simhashes in zip(
                sizes, window_fingerprints(chunk, sizes), strict=True
            ):
                index, items, shifts = self._windows[size]
                for window, entry in index.near(simhashes[:stride]):
                    pos = first + window
                    text = np.searchsorted(offsets, pos, "right") - 1
                    in_bounds = (
                        pos + size + self._matching.feature_words - 1
                        <= offsets[text + 1]
                    )
                    candidates = np.stack([items[entry], text, pos - shifts[entry]])
                    pending.append(candidates[:, in_bounds])
            n_pending = sum(batch.shape[1] for batch in pending)
            if (
                n_pending > _SHINGLE_BATCH_SIZE
                or n_pending
                and first + stride >= len(features)
            ):
                item, text, start = np.concatenate(pending, axis=1)
                n_words = self._n_shingles[item] + self._matching.shingle_words - 1
                start = np.maximum(
                    np.minimum(start, offsets[text + 1] - n_words), offsets[text]
                )
                _, unique_idx = np.unique(item * offsets[-1] + start, return_index=True)
                yield np.stack([item, text, start])[:, unique_idx]
                pending = []

    def _similarities(
        self,
        hashes: np.ndarray,
        item: np.ndarray,
        start: np.ndarray,
        last_shingle: np.ndarray,
        shingle_weights: ShardedWeights,
    ) -> np.ndarray:
        """Compute each item's weighted Dice similarity to the equal-length passage at ``start``.

        Overlapping passages for the same item are merged into a region that is scanned only once.
        """
        length = self._n_shingles[item]
        is_disjoint = np.r_[False, np.diff(start) >= length[1:]]
        region_offsets = arrays.run_offsets(item, last_shingle, np.cumsum(is_disjoint))
        first_passages = region_offsets[:-1]
        last_passages = region_offsets[1:] - 1
        region_sizes = (
            start[last_passages] + length[last_passages] - start[first_passages]
        )
        similarities = np.zeros(len(item))
        for regions in arrays.bounded_slices(
            arrays.lengths_to_offsets(region_sizes), _SHINGLE_BATCH_SIZE
        ):
            first = first_passages[regions]
            sizes = region_sizes[regions]
            positions, passage = arrays.concat_ranges(start[first], sizes), np.repeat(
                first, sizes
            )
            shifts = range(self._matching.shingle_words)
            shingles = arrays.chain_hash(
                hashes.take(positions + k, mode="clip") for k in shifts
            )
            weights = shingle_weights.of(shingles)
            weights[positions > last_shingle[passage]] = 0
            offsets = arrays.lengths_to_offsets(sizes)[:-1]
            overlap = self._shared_weights(
                shingles, weights, item[passage], offsets.repeat(sizes)
            )

            batch = slice(region_offsets[regions.start], region_offsets[regions.stop])
            pos = start[batch] + np.repeat(
                offsets - start[first], np.diff(region_offsets)[regions]
            )
            prefix_sums = arrays.lengths_to_offsets(weights)
            total = (
                prefix_sums[pos + length[batch]]
                - prefix_sums[pos]
                + self._item_weights[item[batch]]
            )
            similarities[batch] = 2 * overlap[pos] / total
        return similarities

    def _shared_weights(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        item: np.ndarray,
        region_start: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted overlap between the passage starting at each shingle and its item.

        If the item contains a shingle ``m`` times, an occurrence counts towards passages that
        include it but not the ``m``-th previous occurrence. Those passages form a contiguous range,
        so a cumulative sum over a difference array gives all the totals.
        """
        entries = self._entries.get(_key(item, shingles))
        hits = np.flatnonzero((entries >= 0) & (weights > 0))
        hits = hits[np.argsort(entries[hits], kind="stable")]
        entries = entries[hits]
        lag_idx = np.arange(len(hits)) - self._repeats[entries]
        is_excess = (lag_idx >= 0) & (entries.take(lag_idx, mode="clip") == entries)
        lag_pos = np.where(is_excess, hits.take(lag_idx, mode="clip"), -1)
        starts = np.maximum(lag_pos, hits - self._n_shingles[item[hits]]) + 1
        starts = np.maximum(starts, region_start[hits])
        n_bins = len(shingles) + 1
        added, removed = (
            np.bincount(pos, weights[hits], n_bins) for pos in (starts, hits + 1)
        )
        return np.cumsum(added - removed)


def find_best_passages(
    texts: pa.Array, indexes: Iterable[BenchmarkIndex], weights: ShardedWeights
) -> pa.Array:
    """Return each text's best passage for every matching item, sorted by item id."""
    tokens = words.split_alphanumeric(texts)
    hashes = tokens.hashes()
    tables = [index.passages(hashes, tokens.offsets, weights) for index in indexes]
    sort_keys = [(name, "ascending") for name in _PASSAGE_SCHEMA.names]
    matches = pa.concat_tables([_PASSAGE_SCHEMA.empty_table(), *tables])
    text, *fields = (
        column.combine_chunks() for column in matches.sort_by(sort_keys).columns
    )
    passages = pa.StructArray.from_arrays(fields, _PASSAGE_SCHEMA.names[1:])
    return arrays.list_array(passages, np.searchsorted(text, np.arange(len(texts) + 1)))


def shingle_keys(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the shingle keys of all texts, deduplicated within each text."""
    tokens = words.split_alphanumeric(texts)
    n_shingles = np.maximum(np.diff(tokens.offsets) - shingle_words + 1, 0)
    positions = arrays.concat_ranges(tokens.offsets[:-1], n_shingles)
    shingles = arrays.window_hashes(tokens.hashes(), shingle_words)[positions]
    text = np.repeat(np.arange(len(texts)), n_shingles)
    _, unique_idx = np.unique(_key(text, shingles), return_index=True)
    return _key(shingles[unique_idx])


def _key(*columns: np.ndarray) -> np.ndarray:
    return (arrays.chain_hash(columns) >> np.uint64(1)).view(np.int64)


def _best_per_text_and_item(
    text: np.ndarray, item: np.ndarray, start: np.ndarray, similarity: np.ndarray
) -> list[np.ndarray]:
    order = np.lexsort((start, -similarity, item, text))
    best = order[arrays.run_offsets(text[order], item[order])[:-1]]
    return [column[best] for column in (text, item, start, similarity)]
