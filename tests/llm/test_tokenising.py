"""Tests comparing encoding, decoding and token counts with the sentencepiece library."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import piece_codec, token_counts
from chalkline.llm.piece_codec import PieceCodec
from chalkline.llm.pieces import Vocabulary, default_model_path
from chalkline.llm.token_counts import Transducer, compose_prefixes, scan
from tests.llm.corpus import assert_rows_preserved


@pytest.fixture(scope="module")
def codec(vocabulary) -> PieceCodec:
    return PieceCodec(vocabulary)


@pytest.fixture(scope="module")
def tricky(vocabulary) -> list[str]:
    """Return edge cases: special strings, overlapping or tied merges, and random piece sequences."""
    rng, pieces = Random(1), list(vocabulary.ids)
    texts = [
        "",
        " ",
        "  a  b ",
        "▁a▁",
        "a\r\nb",
        "<s>x</s><unk>",
        "<0x41>",
        "\x00�",
        "𝔘🙂ก².",
    ]
    texts += [" " * n + word for n in range(100) for word in ("", "the")]
    texts += [char * n for char in "a-=*.\ré" for n in range(1, 40)]
    for alphabet in ("ab", "the s", "-= ", "*/ \r"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(40)
        ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(200)]
    return texts + [
        "".join(rng.choices(pieces, k=100)).replace(" ", "") for _ in range(40)
    ]


def test_bpe_encoding_matches_sentencepiece(codec, library, tricky):
    ids = codec.encode(pa.array(tricky))
    assert ids.to_pylist() == library.encode(tricky)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in tricky]


@pytest.mark.parametrize("unit", [" ", "a", "ab", "-", "acgtta"])
def test_encodes_and_counts_very_long_word(codec, vocabulary, library, unit):
    text = unit * 50_001
    expected = library.encode(text)
    assert codec.encode(pa.array([text])).to_pylist() == [expected]
    assert scan(Transducer(vocabulary), pa.array([text])).tolist() == [len(expected)]


def test_decoding_control_ids_and_invalid_bytes_matches_sentencepiece(
    codec, vocabulary, library
):
    rng = Random(2)
    byte_ids = vocabulary.byte_ids[
        [0x20, 0x41, 0x81, 0x96, 0x9F, 0xA0, 0xC0, 0xE2, 0xED, 0xF0]
    ]
    ids = [
        0,
        1,
        2,
        *(vocabulary.ids[piece] for piece in (" ", "  ", " a")),
        *byte_ids.tolist(),
    ]
    sequences = [rng.choices(ids, k=rng.randint(0, 6)) for _ in range(3000)]
    assert codec.decode(pa.array(sequences)).to_pylist() == [
        library.decode(seq) for seq in sequences
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(spark, library):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    decoded = [row.decoded for row in piece_codec.decode(ids_df.coalesce(1)).collect()]
    assert decoded == ["", *[library.decode([0])] * 3]


@pytest.mark.parametrize("chunk_symbols", [3, 16, 128])
def test_scan_counts_match_sentencepiece_across_chunk_sizes(
    vocabulary, library, tricky, chunk_symbols
):
    counts = scan(
        Transducer(vocabulary, max_transitions=5000), pa.array(tricky), chunk_symbols
    )
    assert counts.tolist() == [len(ids) for ids in library.encode(tricky)]


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 1, 12, 30])
    exit_states, counts = rng.integers(0, 4, (2, 30, 4))
    composed = compose_prefixes(exit_states, counts, offsets)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        states, totals = np.arange(4), np.zeros(4, int)
        for chunk in range(start, end):
            states, totals = exit_states[chunk, states], totals + counts[chunk, states]
            assert composed[chunk].tolist() == totals.tolist()


def test_round_trips_edge_case_rows(odd_docs, no_docs, library):
    decoded_df = piece_codec.decode(piece_codec.encode(odd_docs))
    for result_df in (piece_codec.round_trip(odd_docs), decoded_df):
        assert_rows_preserved(result_df, odd_docs)
        for row in result_df.collect():
            assert row.ids == library.encode(row.text or "")
            assert (row.decoded, row.score) == (row.text or "", "mine")
    assert piece_codec.round_trip(no_docs).collect() == []


def test_counts_tokens_in_edge_case_rows(odd_docs, no_docs, library):
    counts_df = token_counts.count_tokens(odd_docs, limit=3)
    assert_rows_preserved(counts_df, odd_docs)
    for row in counts_df.collect():
        text = row.text or ""
        n_tokens = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), n_tokens)
        assert row.over_limit == (n_tokens > 3)
    assert token_counts.count_tokens(no_docs).collect() == []


def test_invalid_utf8_bytes_encode_as_replacement_characters(spark, library):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert piece_codec.encode(docs_df).select("ids").first().ids == library.encode(
        "a�b"
    )


def test_rejects_non_bpe_model(tmp_path):
    bpe = b"\x18\x02\x20\x80\xfa\x01"
    unigram = b"\x18\x01\x20\x80\xfa\x01"
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        Path(default_model_path()).read_bytes().replace(bpe, unigram)
    )
    with pytest.raises(ValueError, match="type BPE"):
        Vocabulary(str(model_path))
