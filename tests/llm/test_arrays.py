"""Tests comparing the flat-array helpers and word splitters with pure-Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm import arrays, words

many_examples = settings(max_examples=100)


def split(tokens: words.Words) -> list[list[str]]:
    return arrays.list_array(tokens.strings(), tokens.offsets).to_pylist()


@many_examples
@given(
    st.dictionaries(st.integers(0, 2**63 - 1), st.integers(0, 99)),
    st.lists(st.integers(0, 9)),
)
def test_int_map_lookups_match_dict(entries, extra_keys):
    keys = list(entries)
    values = list(entries.values())
    int_map = arrays.IntMap(keys[:3], values[:3])
    int_map.add(np.array(keys[3:], np.int64), np.array(values[3:], np.int64))
    lookup_keys = keys + extra_keys
    assert int_map.get(np.array(lookup_keys, np.int64)).tolist() == [
        entries.get(key, -1) for key in lookup_keys
    ]


@many_examples
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)))
def test_argsort_hashes_handles_values_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert hashes[arrays.argsort_hashes(hashes)].tolist() == sorted(values)


@many_examples
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_bounded_slices_cover_all_items_within_the_limit(lengths, limit):
    batches = [
        lengths[batch_slice]
        for batch_slice in arrays.bounded_slices(
            arrays.lengths_to_offsets(lengths), limit
        )
    ]
    assert [length for batch in batches for length in batch] == lengths
    assert all(sum(batch) <= limit or len(batch) == 1 for batch in batches)


@many_examples
@given(st.lists(st.text("aAÄ日. \t\n\x0b\x1c\xa0")))
def test_split_on_whitespace_matches_regex(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    assert split(words.split_on_whitespace(pa.array(texts, pa.string()))) == expected


def test_split_alphanumeric_ignores_case_and_punctuation():
    texts = pa.array(["“Élan”—it's\xa042!", "", "ab日本cd", "end", "start"])
    expected = [
        ["élan", "it", "s", "42"],
        [],
        ["ab", "日", "本", "cd"],
        ["end"],
        ["start"],
    ]
    assert split(words.split_alphanumeric(texts)) == expected


@many_examples
@given(st.lists(st.text("a\x00é", min_size=1, max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(tokens):
    hashes = words.split_on_whitespace(pa.array([" ".join(tokens)])).hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(tokens))
        == len(set(zip(hashes, tokens, strict=True)))
    )
