"""Vectorized word tokenization for batches of text, avoiding a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from chalkline.llm import arrays

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 24


@dataclass(frozen=True)
class Words:
    """Word spans: word ``k`` is ``data[starts[k]:ends[k]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.r_[
            np.stack([self.starts, self.ends], axis=1).ravel(), len(self.data)
        ]
        return arrays.string_array(self.data, boundaries).take(
            2 * np.arange(len(self.starts))
        )

    def stems(self, n_bytes: int) -> Words:
        """Return the words truncated to at most ``n_bytes`` bytes each."""
        return replace(self, ends=np.minimum(self.ends, self.starts + n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        padded = self.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        seeds = arrays.chain_hash([np.arange(_SHORT_WORD_BYTES + 1)]).take(
            lengths, mode="clip"
        )
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = arrays.chain_hash([seeds ^ first_block])
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            masks = _LOW_BYTE_MASKS.take(lengths[active] - offset, mode="clip")
            block = uint64_view[self.starts[active] + offset] & masks
            hashes[active] = arrays.chain_hash([hashes[active] ^ block])
        long_words = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        spans = zip(
            self.starts[long_words].tolist(),
            self.ends[long_words].tolist(),
            strict=True,
        )
        hashes[long_words] = np.array(
            [xxh3_64_intdigest(padded[a:b]) for a, b in spans], np.uint64
        )
        return hashes


def split_on_whitespace(texts: pa.Array, *, keep_case: bool = False) -> Words:
    """Split on ASCII whitespace, lowercasing A-Z unless ``keep_case`` is set."""
    data, offsets = arrays.utf8_buffers(texts if keep_case else pc.ascii_lower(texts))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return _runs(data, offsets, ~is_whitespace, breaks=offsets)


def split_lines(texts: pa.Array) -> Words:
    """Split on line feeds, dropping empty lines."""
    data, offsets = arrays.utf8_buffers(texts)
    return _runs(data, offsets, data != ord("\n"), breaks=offsets)


def split_search_terms(texts: pa.Array) -> Words:
    """Split into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = arrays.utf8_buffers(pc.ascii_lower(texts))
    return _runs(
        data, offsets, _is_ascii_alphanumeric(data) | (data >= 0x80), breaks=offsets
    )


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase runs of Unicode letters, marks and digits.

    Each wide East Asian character is treated as a separate word.
    """
    data, offsets = arrays.utf8_buffers(pc.utf8_lower(texts))
    in_word = _is_ascii_alphanumeric(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = arrays.code_points(data[non_ascii])
    widths = arrays.utf8_widths(code_points)
    unique_chars, inverse = distinct(pa.array(code_points))
    unique_chars = [chr(code) for code in unique_chars.to_pylist()]
    is_word_char = np.array(
        [unicodedata.category(c)[0] in "LMN" for c in unique_chars], bool
    )[inverse]
    is_wide = np.array(
        [unicodedata.east_asian_width(c) == "W" for c in unique_chars], bool
    )[inverse]
    in_word[non_ascii] = np.repeat(is_word_char, widths)
    wide_starts = non_ascii[arrays.lengths_to_offsets(widths)[:-1][is_wide]]
    return _runs(
        data,
        offsets,
        in_word,
        breaks=np.r_[offsets, wide_starts, wide_starts + widths[is_wide]],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _is_ascii_alphanumeric(lower: np.ndarray) -> np.ndarray:
    return (lower >= ord("a")) & (lower <= ord("z")) | (lower >= ord("0")) & (
        lower <= ord("9")
    )


def _runs(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, breaks: np.ndarray
) -> Words:
    """Return contiguous runs of ``in_word`` bytes, with additional splits at ``breaks``."""
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
