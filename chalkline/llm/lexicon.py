"""Text quality features based on the frequencies of hashed words and character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm import arrays, tasks, words

SIGNALS = (
    "word_familiarity",
    "word_contrast",
    "trigram_familiarity",
    "trigram_contrast",
)

_HASH_BITS = 18
_NUM_SLOTS = 1 << _HASH_BITS
# Axes: fold, n-gram kind, class (bad or good) and hash slot.
_COUNTS_SHAPE = (2, 2, 2, _NUM_SLOTS)
# Fraction of a class's probability mass spread uniformly, so that no n-gram has zero probability.
_SMOOTHING_WEIGHT = 0.05


@dataclass(frozen=True)
class Lexicon:
    """N-gram ``weights[kind, signal, slot]``, centred to zero mean over the n-grams of good texts.

    *Familiarity* is an n-gram's log probability in good texts, and *contrast* is its log odds of
    coming from a good text rather than a bad one.
    """

    weights: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Lexicon:
        """Build a lexicon from ``counts[kind, class, slot]``."""
        frequencies = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
        log_bad, log_good = np.log(
            (1 - _SMOOTHING_WEIGHT) * _NUM_SLOTS * frequencies + _SMOOTHING_WEIGHT
        ).transpose(1, 0, 2)
        weights = np.stack([log_good, log_good - log_bad], axis=1)
        weights -= (weights * frequencies[:, 1:]).sum(axis=2, keepdims=True)
        return cls(weights.astype(np.float32))

    def signals(self, tokens: words.Words, hashes: np.ndarray) -> np.ndarray:
        """Return each text's mean weights, smoothed with pseudocounts to stabilize short texts."""
        means = [
            arrays.segment_sums(weights.take(slots), offsets, np.float64)
            / (np.diff(offsets) + 10)
            for (slots, offsets), kind_weights in zip(
                _hash_ngrams(tokens, hashes), self.weights, strict=True
            )
            for weights in kind_weights
        ]
        return np.stack(means, axis=1)


def fit_fold_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per fold (``half`` 0 or 1) from the examples' ``text`` and ``label``."""
    totals = (
        examples.mapInArrow(_count, "cell int, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    flat_indices, counts = (column.to_numpy() for column in totals.columns)
    return [
        *map(
            Lexicon.of_counts,
            np.bincount(flat_indices, counts, np.prod(_COUNTS_SHAPE)).reshape(
                _COUNTS_SHAPE
            ),
        )
    ]


def scramble_text(text: str) -> str:
    """Shuffle lowercase and non-ASCII letters, destroying the words but preserving the layout."""
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    shuffle_mask = (characters >= ord("a")) & (characters <= ord("z")) | (
        characters >= 0xC0
    )
    characters[shuffle_mask] = np.random.default_rng(len(text)).permutation(
        characters[shuffle_mask]
    )
    return characters.tobytes().decode("utf-32-le")


def _hash_ngrams(
    tokens: words.Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash slots and per-text offsets, first for words and then for their byte trigrams."""
    yield (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64), tokens.offsets
    padded = tokens.data.tobytes() + bytes(4)
    lengths = np.maximum(tokens.ends - tokens.starts - 2, 0)
    byte_windows = np.ndarray(len(tokens.data) + 1, "<u4", padded, strides=(1,))
    trigrams = byte_windows[arrays.concat_ranges(tokens.starts, lengths)] & 0xFFFFFF
    yield trigrams * np.uint32(
        0x9E3779B1
    ) >> 32 - _HASH_BITS, arrays.lengths_to_offsets(lengths)[tokens.offsets]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTS_SHAPE)
    for batch in tasks.pieces(batches):
        tokens = words.split_alphanumeric(batch["text"])
        fold_class_ids = 2 * batch["half"].to_numpy() + (
            batch["label"].to_numpy() >= 0.5
        )
        for kind, (slots, offsets) in enumerate(_hash_ngrams(tokens, tokens.hashes())):
            flat_indices = (fold_class_ids * _NUM_SLOTS).repeat(
                np.diff(offsets)
            ) + slots
            counts[:, kind] += np.bincount(
                flat_indices, minlength=4 * _NUM_SLOTS
            ).reshape(2, 2, _NUM_SLOTS)
    nonzero = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero.astype(np.int32), "n": counts.ravel()[nonzero]}
    )
