"""Count BPE tokens with a finite-state transducer, without materializing the tokens.

The tokenizer is compiled into a deterministic transducer whose transitions store the number of
tokens they emit. Texts are split into fixed-length chunks that are processed in parallel. Each
chunk yields a map from its possible entry states to an exit state and a token count. A prefix scan
composes the maps, so the number of sequential steps grows only logarithmically with text length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from chalkline.llm import arrays, tasks
from chalkline.llm.pieces import NO_MERGE, Vocabulary, with_leading_space

CHUNK_SYMBOLS = 128

_CHUNK_BATCH_SIZE = 8192
_COUNT_BITS = 20


def count_tokens(
    docs: DataFrame, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    Counts match the sentencepiece library on the full text, excluding BOS and EOS tokens. Null or
    empty text counts as 0. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Existing columns with these three names are overwritten; all others
    pass through. Each text is processed whole, which takes about 15 times its size in memory.
    """
    transducer_bc = tasks.broadcast_model(
        docs.sparkSession, Transducer(Vocabulary(model_path))
    )
    n_tokens = tasks.apply_text_udf(
        lambda texts: pa.array(scan(transducer_bc.value, texts)), "bigint"
    )
    n_bytes = octet_length(tasks.sanitize_text()).cast("bigint")
    with_counts = docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


class Transducer:
    """Reads one character at a time and emits tokens once later input cannot change them.

    A state represents the pending text. For any continuation of the input, a token will start at
    one of the positions where the remaining pending text is a proper prefix of a vocabulary piece.
    BPE tokenizes the text before a token boundary independently of what follows, so a token is
    final once the tokenizations up to all of those positions start with it.

    The state space is finite but most states never occur, so transitions are compiled on first use,
    as in a regex engine's lazy DFA. ``max_transitions`` limits the size of the transition cache.
    """

    START = 0

    def __init__(
        self, vocabulary: Vocabulary, max_transitions: int = 1_000_000
    ) -> None:
        self.vocabulary = vocabulary
        self.end_symbol = vocabulary.size
        self._max_transitions = max_transitions
        ids = vocabulary.ids
        self._ranks = {piece: int(vocabulary.ranks[i]) for piece, i in ids.items()}
        self._characters = {i: piece for piece, i in ids.items() if len(piece) == 1}
        self._growing = {
            piece[:length] for piece in ids for length in range(len(piece))
        }
        pairs = {(ids[a], ids[b]) for piece in ids for a, b in zip(piece, piece[1:])}
        self._neighbours = arrays.IntMap(
            [self._key(*pair) for pair in pairs], [1] * len(pairs)
        )
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, symbol) pair."""
        keys = self._key(states, symbols)
        transitions = self._transitions.get(keys)
        cache_misses = np.flatnonzero(transitions < 0)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._transitions.add(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def pending_lengths(self, states: np.ndarray) -> np.ndarray:
        """Return each state's pending text length, which identifies it at a given position."""
        return np.array(
            [len(self._pending[state]) for state in states.tolist()], np.int64
        )

    def synchronises(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each symbol pair forces a token boundary because no piece contains it."""
        return self._neighbours.get(self._key(left.astype(np.int64), right)) < 0

    def trim(self) -> None:
        """Clear the transition cache if it exceeds its limit, invalidating all state IDs."""
        if len(self._transitions) > self._max_transitions:
            self._forget()

    def _forget(self) -> None:
        self._pending, self._states = [""], {"": self.START}
        self._first_tokens = {"": 0}
        self._transitions = arrays.IntMap()

    def _key(
        self, left: np.ndarray | int, symbol: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self.end_symbol + 1) + symbol

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, self.end_symbol + 1)
        if symbol not in self._characters:
            # The end of a text or a byte-fallback token flushes all pending text.
            return len(self._tokens(self._pending[state])) + (symbol != self.end_symbol)
        text = self._pending[state] + self._characters[symbol]
        n_emitted = 0
        while token_length := self._settled_length(text):
            text = text[token_length:]
            n_emitted = n_emitted + 1
        if text not in self._states:
            self._states[text] = len(self._pending)
            self._pending.append(text)
        return self._states[text] << _COUNT_BITS | n_emitted

    def _settled_length(self, text: str) -> int:
        """Return the length of the first token of ``text``, or 0 if later input could change it."""
        lengths = set()
        for boundary in range(len(text) + 1):
            if text[boundary:] in self._growing:
                prefix = text[:boundary]
                if prefix not in self._first_tokens:
                    self._first_tokens[prefix] = len(self._tokens(prefix)[0])
                lengths.add(self._first_tokens[prefix])
                if len(lengths) > 1 or not prefix:
                    return 0
        return lengths.pop()

    def _tokens(self, text: str) -> list[str]:
        """Tokenize a state's short pending text with the standard BPE merge loop."""
        tokens, get_rank = list(text), self._ranks.get
        ranks = [get_rank(text[i : i + 2], NO_MERGE) for i in range(len(text) - 1)]
        while ranks and (min_rank := min(ranks)) < NO_MERGE:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank(tokens[i] + tokens[i + 1], NO_MERGE)
        return tokens


def scan(
    transducer: Transducer, texts: pa.Array, chunk_size: int = CHUNK_SYMBOLS
) -> np.ndarray:
    """Return the token count of each text."""
    symbols, offsets = transducer.vocabulary.symbols(with_leading_space(texts))
    lengths = np.diff(offsets)
    padding = chunk_size - lengths % chunk_size
    padded_symbols = np.insert(
        symbols, np.repeat(offsets[1:], padding), transducer.end_symbol
    )
    chunk_offsets = arrays.lengths_to_offsets((lengths + padding) // chunk_size)

    max_pending = 2 * transducer.vocabulary.longest
    exit_states, counts = _build_state_maps(
        transducer, padded_symbols, chunk_size, max_pending
    )
    while exit_states.max() > max_pending:
        max_pending *= 2
        exit_states, counts = _build_state_maps(
            transducer, padded_symbols, chunk_size, max_pending
        )
    return compose_prefixes(exit_states, counts, chunk_offsets)[
        chunk_offsets[1:] - 1, 0
    ]


def compose_prefixes(
    exit_states: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count within each text, by chunk and initial state.

    Input row ``c`` maps each entry state of chunk ``c`` to its exit state and token count. Each
    round composes every map with an earlier one, then doubles the stride (Hillis and Steele, 1986).
    """
    exit_states = exit_states.copy()
    counts = counts.copy()
    ordinals = np.arange(len(exit_states)) - np.repeat(offsets[:-1], np.diff(offsets))
    stride = 1
    while len(active := np.flatnonzero(ordinals >= stride)):
        mid_states = exit_states[active - stride]
        counts[active] = counts[active - stride] + counts[active[:, None], mid_states]
        exit_states[active] = exit_states[active[:, None], mid_states]
        stride *= 2
    return counts


def _build_state_maps(
    transducer: Transducer, symbols: np.ndarray, chunk_size: int, max_pending: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's map for entry states with at most ``max_pending`` pending characters."""
    starts = np.arange(0, len(symbols), chunk_size)
    results = []
    for batch_start in range(0, len(starts), _CHUNK_BATCH_SIZE):
        transducer.trim()
        positions, states = _find_entry_states(
            transducer, symbols, starts[batch_start:][:_CHUNK_BATCH_SIZE], max_pending
        )
        entry_lengths = transducer.pending_lengths(states)
        n_emitted = 0
        for offset in range(chunk_size):
            states, n_tokens = transducer.step(states, symbols[positions + offset])
            n_emitted += n_tokens
        results.append(
            [
                positions // chunk_size,
                entry_lengths,
                transducer.pending_lengths(states),
                n_emitted,
            ]
        )
    chunk_ids, entry_lengths, exit_lengths, n_emitted = np.concatenate(results, axis=1)
    exit_states, counts = np.zeros(
        (2, len(starts), max(entry_lengths.max(), exit_lengths.max()) + 1), np.int64
    )
    exit_states[chunk_ids, entry_lengths], counts[chunk_ids, entry_lengths] = (
        exit_lengths,
        n_emitted,
    )
    return exit_states, counts


def _find_entry_states(
    transducer: Transducer, symbols: np.ndarray, starts: np.ndarray, max_pending: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every possible state at each of ``starts``, as parallel position and state arrays.

    A state is a suffix of the text before the position and is reached by replaying that suffix.
    After a synchronising pair, such as a word boundary, only one state is possible.
    """
    unresolved, positions, lookbacks = starts, [], []
    for lookback in range(1, max_pending + 1):
        indices = unresolved - lookback
        is_synced = transducer.synchronises(
            symbols.take(indices - 1, mode="wrap"), symbols[indices]
        )
        positions.append(unresolved[is_synced])
        lookbacks.append(np.full(is_synced.sum(), lookback))
        unresolved = unresolved[~is_synced]
    positions = np.concatenate([*positions, np.repeat(unresolved, max_pending + 1)])
    lookbacks = np.concatenate(
        [*lookbacks, np.tile(np.arange(max_pending + 1), len(unresolved))]
    )

    states = np.full(len(positions), transducer.START)
    for lookback in range(lookbacks.max(), 0, -1):
        active = np.flatnonzero(lookbacks >= lookback)
        states[active], _ = transducer.step(
            states[active], symbols[positions[active] - lookback]
        )
    _, unique_indices = np.unique(
        positions * (states.max() + 1) + states, return_index=True
    )
    return positions[unique_indices], states[unique_indices]
