"""The vocabulary of a SentencePiece BPE model, as arrays that tasks can index."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chalkline.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"

# The rank of two neighbours that are no piece together, and of two that no piece even contains.
NO_MERGE = 1 << 30
BOUNDARY = NO_MERGE + 1

# The sign for a space, and the kinds of piece, in the SentencePiece model format.
_SPACE_SIGN = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def default_model_path() -> str:
    """The default model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class Vocabulary:
    """The pieces of a BPE model with byte fallback that leaves its input unnormalised.

    ``ids`` maps the text of each ordinary piece, written with plain spaces, to its id. ``ranks``
    orders the ids by merge priority; pieces with equal scores have equal ranks.
    """

    def __init__(self, path: str | None = None) -> None:
        with open(path or default_model_path(), "rb") as file:
            texts, scores, kinds, unknown_text = _read_model(file.read())
        texts = [text.replace(_SPACE_SIGN, " ") for text in texts]
        self.size = len(texts)
        self.ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.longest = max(map(len, self.ids))
        self.unknown_id = int(np.flatnonzero(kinds == _UNKNOWN)[0])
        self.is_ordinary = kinds == _NORMAL
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.surfaces = [text.encode() if text in self.ids else b"" for text in texts]
        self.surfaces[self.unknown_id] = unknown_text
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])

        characters = {ord(text): i for text, i in self.ids.items() if len(text) == 1}
        self._character_ids = np.full(max(characters) + 2, -1, np.int32)
        self._character_ids[list(characters)] = list(characters.values())
        ascii_ids = [characters.get(byte, self.byte_ids[byte]) for byte in range(0x80)]
        self._ids_of_bytes = np.r_[ascii_ids, self.byte_ids[0x80:]].astype(np.int32)
        if not set(map(ord, "".join(self.ids))) <= characters.keys():
            raise ValueError(
                "the model has a piece with a character that is no piece itself"
            )
        if any(" " in text.lstrip(" ") for text in self.ids):
            raise ValueError("the model has pieces that span several words")

    def symbols(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each string as the ids of its characters; one that has none as the ids of its bytes."""
        data, offsets = arrays.utf8_buffers(strings)
        symbols = self._ids_of_bytes[data]
        beyond_ascii = np.flatnonzero(data >= 0x80)
        characters = arrays.code_points(data[beyond_ascii])
        widths = arrays.utf8_widths(characters)
        ids = self._character_ids.take(characters, mode="clip")
        is_known = ids >= 0
        first_bytes = beyond_ascii[arrays.lengths_to_offsets(widths)[:-1][is_known]]
        symbols[first_bytes] = ids[is_known]
        other_bytes = arrays.concat_ranges(first_bytes + 1, widths[is_known] - 1)
        return np.delete(symbols, other_bytes), offsets - np.searchsorted(
            other_bytes, offsets
        )


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Texts as the model sees them: the space sign is a space, and a text starts with one more."""
    spaced = pc.replace_substring(texts, _SPACE_SIGN, " ")
    return pc.if_else(
        pc.equal(spaced, ""), spaced, pc.binary_replace_slice(spaced, 0, 0, " ")
    )


def _read_model(model: bytes) -> tuple[list[str], np.ndarray, np.ndarray, bytes]:
    """The pieces' texts, scores and kinds, and the text for unknown ones, from a ``ModelProto``."""
    fields = list(_iter_message_fields(model))
    pieces = [
        dict(_iter_message_fields(value)) for number, value in fields if number == 1
    ]
    trainer, normaliser = (
        dict(_iter_message_fields(dict(fields).get(n, b""))) for n in (2, 3)
    )
    kinds = np.array([piece.get(3, _NORMAL) for piece in pieces])
    requirements = {
        "be of type BPE": trainer.get(3) == 2,
        "have byte fallback": trainer.get(35),
        "put spaces before words": not trainer.get(24) and normaliser.get(3, 1),
        "leave text unnormalised": not normaliser.get(2) and not normaliser.get(4, 1),
        "have no user-defined pieces": set(kinds)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, holds in requirements.items() if not holds
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    scores = np.array([piece.get(2, 0.0) for piece in pieces])
    return (
        [piece[1].decode() for piece in pieces],
        scores,
        kinds,
        trainer.get(44, " ⁇ ".encode()),
    )


def _iter_message_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """The numbered fields of a protocol buffer that holds integers, floats and strings."""
    position = 0
    while position < len(message):
        key, position = _read_varint(message, position)
        number, wire_type = divmod(key, 8)
        if wire_type == 5:
            (value,), position = (
                struct.unpack_from("<f", message, position),
                position + 4,
            )
        elif wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type == 2:
            length, position = _read_varint(message, position)
            value = message[position : position + length]
            position = position + length
        else:
            raise ValueError("the file is not a SentencePiece model")
        yield number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] >= 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
