"""Segmentation lattices of words over vocabulary pieces, with forward-backward inference."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chalkline.llm import arrays
from chalkline.llm.pieces import Vocabulary, with_leading_space

# Long words are processed in batches, each split into chunks. Chunks are short enough that the
# product of their probabilities cannot underflow.
_STRETCH_SYMBOLS, _CHUNK_SYMBOLS = 1 << 13, 32


@dataclass(frozen=True)
class Lattice:
    """A lattice of words: single-symbol pieces in ``symbols``, plus edges for multi-symbol pieces.

    Edge ``k`` has piece id ``pieces[k]`` and spans symbols ``firsts[k]`` through ``lasts[k]``.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    pieces: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood per column of piece ``probabilities``."""
        return self._forward(probabilities)[self.offsets[1:] - 1]

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by word frequency."""
        word_ids = arrays.segment_ids(self.offsets)
        rev_idx = (
            self.offsets[word_ids]
            + self.offsets[word_ids + 1]
            - 1
            - np.arange(len(word_ids))
        )
        reversed_lattice = Lattice(
            self.symbols[rev_idx],
            self.offsets,
            self.pieces,
            rev_idx[self.lasts],
            rev_idx[self.firsts],
        )
        log_alpha = self._forward(probabilities[:, None])[:, 0]
        log_beta = reversed_lattice._forward(probabilities[:, None])[rev_idx, 0]
        log_total = log_alpha[self.offsets[1:] - 1]
        log_prefix = np.roll(log_alpha, 1)
        log_suffix = np.roll(log_beta, -1)
        log_prefix[self.offsets[:-1]] = log_suffix[self.offsets[1:] - 1] = 0

        positions = np.arange(len(word_ids))
        firsts = np.r_[positions, self.firsts]
        lasts = np.r_[positions, self.lasts]
        pieces = np.r_[self.symbols, self.pieces]
        posteriors = (
            np.exp(log_prefix[firsts] + log_suffix[lasts] - log_total[word_ids[firsts]])
            * probabilities[pieces]
        )
        return np.bincount(
            pieces, posteriors * frequencies[word_ids[firsts]], len(probabilities)
        )

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the forward log probability of the word prefix ending at each symbol.

        Words are processed in lockstep, sorted longest first so that the active ones form a leading
        slice. Each step is rescaled by the previous one, so doubles do not underflow on long words.
        """
        lengths = np.diff(self.offsets)
        n_columns = probabilities.shape[1]
        by_length = np.argsort(-lengths)
        starts = self.offsets[by_length]
        n_steps = lengths.max(initial=0)
        n_active = np.searchsorted(-lengths[by_length], -np.arange(n_steps))

        word_ids = arrays.segment_ids(self.offsets)[self.lasts]
        steps = (self.lasts - self.offsets[word_ids]).astype(
            np.min_scalar_type(n_steps)
        )
        order = np.argsort(steps, kind="stable")
        step_offsets = arrays.lengths_to_offsets(np.bincount(steps, minlength=n_steps))
        sources = np.where(self.firsts == self.offsets[word_ids], -1, self.firsts - 1)[
            order
        ]
        pieces = self.pieces[order]
        word_ranks = np.argsort(by_length)[word_ids][order]

        # The extra last row is a start-of-word sentinel and stays 0.
        log_alpha = np.zeros((len(self.symbols) + 1, n_columns))
        previous = np.zeros((len(lengths), n_columns))
        columns = np.arange(n_columns)
        for step, n_words in enumerate(n_active.tolist()):
            edges = slice(*step_offsets[step : step + 2])
            positions = starts[:n_words] + step
            edge_probs = np.exp(
                log_alpha.take(sources[edges], 0) - previous.take(word_ranks[edges], 0)
            )
            edge_probs *= probabilities.take(pieces[edges], 0)
            flat_indices = (word_ranks[edges, None] * n_columns + columns).ravel()
            ratios = np.bincount(
                flat_indices, edge_probs.ravel(), n_words * n_columns
            ).reshape(n_words, -1)
            ratios = ratios + probabilities.take(self.symbols[positions], 0)
            log_alpha[positions] = previous = previous[:n_words] + np.log(ratios)
        return log_alpha[:-1]


@dataclass(frozen=True)
class LongWord:
    """A ``Lattice`` for one arbitrarily long word that avoids per-symbol steps and edge lists.

    The forward algorithm's state is just its values for the last few symbols, up to the maximum
    piece length. Each chunk of symbols transforms that state linearly, so the transfer matrices of
    all chunks are computed together and then applied to the state in sequence.
    """

    trie: PieceTrie
    symbols: np.ndarray

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the word's marginal log-likelihood per column of piece ``probabilities``."""
        return deque(self._forward(probabilities), maxlen=1)[0][-1:]

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by the word's frequency."""
        log_prefix, log_suffix = (
            np.concatenate([[[0]], *self._forward(probabilities[:, None], backward)])[
                :, 0
            ]
            for backward in (False, True)
        )
        counts, offset = np.zeros(len(probabilities)), 0
        for band in self._bands(backward=False):
            rows, columns = np.nonzero(band >= 0)
            pieces = band[rows, columns]
            stop = offset + rows + 1
            log_context = (
                log_prefix[stop - band.shape[1] + columns]
                + log_suffix[len(self.symbols) - stop]
            )
            posteriors = np.exp(log_context - log_prefix[-1]) * probabilities[pieces]
            counts += np.bincount(pieces, posteriors, len(probabilities))
            offset += len(band)
        return counts * frequencies[0]

    def _bands(self, backward: bool) -> Iterator[np.ndarray]:
        """Yield, per batch, the piece ids ending at each symbol, longest first (-1 if absent)."""
        n = len(self.symbols)
        max_len = self.trie.vocabulary.longest
        for batch_start in range(0, n, _STRETCH_SYMBOLS):
            start = max(batch_start - max_len, 0)
            stop = min(batch_start + _STRETCH_SYMBOLS, n)
            window = (
                self.symbols[n - stop : n - start]
                if backward
                else self.symbols[start:stop]
            )
            pieces, firsts, lasts = self.trie.longer_pieces(window)
            band = np.full((len(window), max_len), -1)
            band[:, -1] = window
            band[firsts if backward else lasts, max_len - 1 - (lasts - firsts)] = pieces
            yield (band[::-1] if backward else band)[batch_start - start :]

    def _forward(
        self, probabilities: np.ndarray, backward: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield, per batch, the log probability of the word prefix ending at each symbol."""
        max_len = self.trie.vocabulary.longest
        n_columns = probabilities.shape[1]
        state = np.tile(np.eye(max_len)[-1, :, None], (n_columns, 1, 1))
        log_scale = 0
        for band in self._bands(backward):
            n_chunks = -(-len(band) // _CHUNK_SYMBOLS)
            # Pad the last chunk with symbols of probability 1.
            steps = np.tile(
                np.eye(max_len)[-1], (n_columns, n_chunks * _CHUNK_SYMBOLS, 1)
            )
            steps[:, : len(band)] = probabilities.T[:, band] * (band >= 0)
            steps = steps.reshape(n_columns, n_chunks, _CHUNK_SYMBOLS, 1, max_len)
            transfer = np.tile(
                np.eye(max_len + _CHUNK_SYMBOLS, max_len), (n_columns, n_chunks, 1, 1)
            )
            for i in range(_CHUNK_SYMBOLS):
                transfer[:, :, max_len + i] = (
                    steps[:, :, i] @ transfer[:, :, i : i + max_len]
                )[:, :, 0]
            log_probs = []
            for chunk in range(n_chunks):
                alpha = transfer[:, chunk] @ state
                log_probs.append(np.log(alpha[:, max_len:, 0].T) + log_scale)
                state = alpha[:, -max_len:] / alpha[:, -1:]
                log_scale = log_probs[-1][-1]
            yield np.concatenate(log_probs)[: len(band)]


class PieceTrie:
    """Finds every vocabulary piece that occurs in a word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        ids, size = vocabulary.ids, vocabulary.size
        prefixes = {
            piece[:length] for piece in ids for length in range(2, len(piece) + 1)
        }
        # A piece's node id is its piece id; other prefixes get ids starting at the vocabulary size.
        nodes = ids | {
            prefix: i for i, prefix in enumerate(sorted(prefixes - ids.keys()), size)
        }
        children = {nodes[p[:-1]] * size + ids[p[-1]]: nodes[p] for p in prefixes}
        self._children = arrays.IntMap(children, children.values())

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of non-empty ``words``, each prefixed with a space."""
        symbols, offsets = self.vocabulary.symbols(with_leading_space(words))
        return Lattice(symbols, offsets, *self.longer_pieces(symbols))

    def long_word(self, word: pa.Array) -> LongWord:
        """Build the lattice of a single space-prefixed word, optimized for long words."""
        return LongWord(self, self.vocabulary.symbols(with_leading_space(word))[0])

    def longer_pieces(self, symbols: np.ndarray) -> np.ndarray:
        """Return the id, first index and last index of every multi-symbol piece in ``symbols``."""
        size = self.vocabulary.size
        # Pieces never extend into a space, so the next word's leading space ends a match.
        padded = np.r_[symbols, self.vocabulary.ids[" "]].astype(np.int64)
        firsts = np.arange(len(symbols))
        nodes = padded[:-1]
        matches = []
        for offset in range(1, max(self.vocabulary.longest, 2)):
            nodes = self._children.get(nodes * size + padded[firsts + offset])
            active = np.flatnonzero(nodes >= 0)
            firsts, nodes = firsts[active], nodes[active]
            terminal = np.flatnonzero(nodes < size)
            matches.append(
                [nodes[terminal], firsts[terminal], firsts[terminal] + offset]
            )
        return np.concatenate(matches, axis=1)
