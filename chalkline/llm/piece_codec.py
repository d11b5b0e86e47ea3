"""Vectorised SentencePiece BPE encoding and decoding.

The distinct words of a batch are concatenated into one symbol array. Each round finds every word's
best-ranked adjacent pair with a segmented minimum, merges those pairs left to right in all words at
once, and compacts the array. A word is removed from the array once it has no mergeable pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chalkline.llm import arrays, tasks, words
from chalkline.llm.pieces import NO_MERGE, BOUNDARY, Vocabulary, with_leading_space

_ID_BITS = 32
_ID_BATCH_SIZE = 1 << 18


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``: the SentencePiece encoding of the full ``text``, without BOS or EOS tokens.

    A null or empty text has no ids. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through; an existing ``ids`` is replaced.
    Each text is processed whole, which takes about 25 times its size in memory including decoding.
    """
    codec = tasks.broadcast_model(docs.sparkSession, PieceCodec(Vocabulary(model_path)))
    ids = tasks.apply_text_udf(lambda texts: codec.value.encode(texts), "array<int>")
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace ``decoded``: the text of ``ids`` as the sentencepiece library decodes it.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode as unknown.
    """
    codec = tasks.broadcast_model(
        encoded.sparkSession, PieceCodec(Vocabulary(model_path))
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.value.decode, batches)

    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")("ids"))


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` with both steps in one Python worker."""
    codec = tasks.broadcast_model(docs.sparkSession, PieceCodec(Vocabulary(model_path)))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return tasks.to_struct_array(ids=ids, decoded=codec.value.decode(ids))

    return tasks.with_text_columns(
        docs, encode_and_decode, "ids array<int>, decoded string"
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pairs = _build_merge_table(vocabulary)
        surfaces = [*vocabulary.surfaces, "�".encode()]
        self._surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self._surface_offsets = arrays.lengths_to_offsets(
            np.array([*map(len, surfaces)])
        )
        self._blank_period = self._find_blank_period()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        data, offsets = arrays.utf8_buffers(with_leading_space(texts))
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        distinct_words, inverse = words.distinct(arrays.string_array(data, bounds))

        symbols, word_offsets = self._vocabulary.symbols(distinct_words)
        ends = np.r_[word_offsets[1:], self._blank_cuts(symbols, word_offsets)]
        ids, positions = self._merge(symbols, ends)
        ids, id_offsets = arrays.gather(
            ids, np.searchsorted(positions, word_offsets), inverse
        )
        return arrays.list_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        chunks = arrays.bounded_slices(arrays.list_offsets(id_lists), _ID_BATCH_SIZE)
        texts = [self._decode_part(id_lists[chunk]) for chunk in chunks]
        return (
            pa.chunked_array(texts, pa.large_string())
            .combine_chunks()
            .cast(pa.string())
        )

    def _merge(
        self, symbols: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the words ending at ``ends``; return piece ids and start positions.

        ``pairs[i]`` packs the rank and merged id of symbols ``i`` and ``i + 1``. No merge crosses a
        ``BOUNDARY``, so a long word soon splits into segments that are processed in parallel.
        """
        final_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        symbols = symbols.astype(np.int64)
        pairs = self._pair(symbols, np.roll(symbols, -1))
        pairs[ends - 1] = BOUNDARY << _ID_BITS
        while len(symbols):
            ranks = pairs >> _ID_BITS
            offsets = np.r_[0, np.flatnonzero(ranks == BOUNDARY) + 1]
            segment_ids = arrays.segment_ids(offsets)
            best_ranks = np.minimum.reduceat(ranks, offsets[:-1])[segment_ids]
            is_active = best_ranks < NO_MERGE
            final_ids[positions[~is_active]] = symbols[~is_active]

            merge_idx = self._simultaneous(
                np.flatnonzero((ranks == best_ranks) & is_active),
                segment_ids,
                symbols,
                pairs,
            )
            symbols[merge_idx], pairs[merge_idx] = (
                _extract_piece_ids(pairs[merge_idx]),
                pairs[merge_idx + 1],
            )
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            pairs = pairs[active_idx]
            positions = positions[active_idx]
            stale_idx = np.flatnonzero(
                is_stale[active_idx] & (pairs >> _ID_BITS != BOUNDARY)
            )
            pairs[stale_idx] = self._pair(symbols[stale_idx], symbols[stale_idx + 1])
        positions = np.flatnonzero(final_ids >= 0)
        return final_ids[positions], positions

    def _simultaneous(
        self,
        candidates: np.ndarray,
        segment_ids: np.ndarray,
        symbols: np.ndarray,
        pairs: np.ndarray,
    ) -> np.ndarray:
        """Select the best-ranked pair positions that sequential BPE would merge next in each word.

        When pairs overlap, the leftmost takes precedence. A merge that creates a pair of equal or
        better rank is its word's last in this round, because the new pair must be merged first.
        """
        runs = arrays.run_offsets(candidates - np.arange(len(candidates)))
        candidates = candidates[
            (np.arange(len(candidates)) - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0
        ]
        non_last = np.flatnonzero(
            segment_ids[candidates[:-1]] == segment_ids[candidates[1:]]
        )
        pos = candidates[non_last]
        piece = _extract_piece_ids(pairs[pos])
        rank = pairs[pos] >> _ID_BITS
        left = np.where(candidates[non_last - 1] == pos - 2, piece, symbols[pos - 1])
        ends_round = np.zeros(len(candidates), bool)
        for pair_idx, pair in (
            (pos - 1, (left, piece)),
            (pos + 1, (piece, symbols[pos + 2])),
        ):
            in_segment = pairs[pair_idx] >> _ID_BITS != BOUNDARY
            ends_round[non_last] |= in_segment & (self._pair(*pair) >> _ID_BITS <= rank)
        # Different pieces may share a rank, but the check above assumes identical merges per word.
        ends_round[non_last] |= pairs[pos] != pairs[candidates[non_last + 1]]
        prior_stops = np.cumsum(ends_round) - ends_round
        offsets = arrays.run_offsets(segment_ids[candidates])
        return candidates[
            prior_stops == np.repeat(prior_stops[offsets[:-1]], np.diff(offsets))
        ]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get(
            left * self._vocabulary.size + right, BOUNDARY << _ID_BITS
        )

    def _find_blank_period(self) -> int:
        """Return the length of the piece that starts every long run of spaces, or 0 if none."""
        max_length = self._vocabulary.longest
        offsets = arrays.lengths_to_offsets(np.arange(3 * max_length, 5 * max_length))
        _, positions = self._merge(
            np.full(offsets[-1], self._vocabulary.ids[" "]), offsets[1:]
        )
        first_lengths = set(
            np.diff(positions)[np.searchsorted(positions, offsets[:-1])]
        )
        return int(first_lengths.pop()) if len(first_lengths) == 1 else 0

    def _blank_cuts(self, symbols: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the split points for long runs of spaces.

        Their pieces tie on rank, so without splitting each space would cost a merge round.
        """
        period = self._blank_period
        starts = word_offsets[:-1]
        if not period:
            return starts[:0]
        non_space_idx = np.r_[
            np.flatnonzero(symbols != self._vocabulary.ids[" "]), len(symbols)
        ]
        n_spaces = (
            np.minimum(
                non_space_idx[np.searchsorted(non_space_idx, starts)], word_offsets[1:]
            )
            - starts
        )
        n_splits = np.maximum(n_spaces - 3 * self._vocabulary.longest, 0) // period
        return np.repeat(starts, n_splits) + period * arrays.concat_ranges(
            np.ones_like(starts), n_splits
        )

    def _decode_part(self, id_lists: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        offsets = arrays.list_offsets(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= vocabulary.size)] = vocabulary.unknown_id
        is_ordinary = vocabulary.is_ordinary[ids]
        ids[self._stray_bytes(ids, offsets)] = vocabulary.size
        starts = self._surface_offsets[ids]
        lengths = np.diff(self._surface_offsets)[ids]

        non_empty_idx = np.r_[np.flatnonzero(lengths), len(ids)]
        first = non_empty_idx[np.searchsorted(non_empty_idx, offsets[:-1])]
        first = first[first < offsets[1:]]
        with_space = first[
            is_ordinary[first] & (self._surface_bytes[starts[first]] == ord(" "))
        ]
        starts[with_space] += 1
        lengths[with_space] -= 1
        data = self._surface_bytes[arrays.concat_ranges(starts, lengths)]
        return arrays.string_array(data, arrays.lengths_to_offsets(lengths)[offsets])

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        byte_idx = np.flatnonzero(
            np.isin(ids, self._vocabulary.byte_ids[0x80:], kind="table")
        )
        text_idx = np.searchsorted(offsets, byte_idx, "right")
        runs = arrays.run_offsets(byte_idx - np.arange(len(byte_idx)), text_idx)
        slots = np.arange(len(byte_idx)) + arrays.segment_ids(runs)
        delimited = np.zeros(len(byte_idx) + len(runs), np.uint8)
        delimited[slots] = self._surface_bytes[self._surface_offsets[ids[byte_idx]]]
        replaced = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        return byte_idx[np.frombuffer(replaced, np.uint8)[slots] == ord("?")]


def _extract_piece_ids(pairs: np.ndarray) -> np.ndarray:
    return pairs & ((1 << _ID_BITS) - 1)


def _build_merge_table(vocabulary: Vocabulary) -> arrays.IntMap:
    """Map every pair of pieces that are adjacent within some piece to its rank and merged id."""
    ids, pairs = vocabulary.ids, {}
    substrings = {
        p[a:b] for p in ids for a in range(len(p)) for b in range(a + 2, len(p) + 1)
    }
    for substring in substrings:
        merged_id = ids.get(substring)
        rank = NO_MERGE if merged_id is None else int(vocabulary.ranks[merged_id])
        for split in range(1, len(substring)):
            left = ids.get(substring[:split])
            right = ids.get(substring[split:])
            if left is not None and right is not None:
                pairs[left * vocabulary.size + right] = rank << _ID_BITS | (
                    merged_id or 0
                )
    return arrays.IntMap(pairs, pairs.values())
