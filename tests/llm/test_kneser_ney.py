"""Test the n-gram model against a recursive, dictionary-based reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import replace
from math import log10
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as numpy_st
from pyarrow import fs

from chalkline.llm.arrays import IntMap
from chalkline.llm.hash_arrays import HashArray, write_hash_array
from chalkline.llm.kneser_ney import LanguageModel, fit_language_model, score_texts
from chalkline.llm.ngram_counts import (
    NgramCounts,
    TokenEncoder,
    count_ngrams,
    pack,
    partially_deduplicate,
    unpack,
)
from chalkline.sources import task_files
from chalkline.sources.workspace import shared_folder
from tests.llm.corpus import assert_rows_preserved, by_id, make_documents, random_text

COLUMNS = ("n_tokens", "n_known", "base_score", "score")


class ReferenceKneserNey:
    """Unvectorized reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.after, self.discounts = defaultdict(dict), {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(successors.values()),
                sum(self.discount(context, c) for c in successors.values()),
            )
            for context, successors in self.after.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        padded = ["start"] * (self.order - 1) + tokens + ["end"]
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]

    @staticmethod
    def estimate_discounts(n: Counter) -> list[float]:
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            sum(
                log10((self.words[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
            ),
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores(scored_df, reference: ReferenceKneserNey, texts: dict) -> None:
    expected = {i: pytest.approx(reference.scores(text)) for i, text in texts.items()}
    assert by_id(scored_df, *COLUMNS) == expected


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(8)
    phrases = [random_text(rng, rng.randint(1, 4)) for _ in range(400)]
    return [" ".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(160)]


def test_reference_probabilities_sum_to_one(texts):
    reference = ReferenceKneserNey(texts, 3)
    for *context, _ in reference.grams(texts[0] + " unseen words")[:12]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_on_training_and_held_out_texts(spark, texts, order):
    model = fit_language_model(
        make_documents(spark, texts[:120]), order, tokens_per_shard=700
    )
    assert model.counts.n_shards > 1
    scored_df = score_texts(make_documents(spark, texts), model)
    assert_scores(
        scored_df, ReferenceKneserNey(texts[:120], order), dict(enumerate(texts))
    )


def test_multi_stage_counts_match_reference_from_local_and_remote_storage(
    spark, texts, output, monkeypatch
):
    counts = count_ngrams(
        make_documents(spark, texts), output, 3, 120, listed_words=90, max_fan_out=3
    )
    assert len(counts.strides()) == 3 and counts.group_shards == 2
    assert not any(Path(shared_folder(spark)).glob("ngram-endings-*"))
    reference = ReferenceKneserNey(texts, 3)
    scored_df = score_texts(
        make_documents(spark, texts), LanguageModel(counts), n_waves=1
    )
    assert_scores(scored_df, reference, dict(enumerate(texts)))

    class FakeObjectStore:
        """Simulate an object store, whose files can be downloaded but not memory-mapped in place."""

        @staticmethod
        def from_uri(uri: str) -> tuple[fs.FileSystem, str]:
            return fs.LocalFileSystem(), uri.replace("s3://models", output)

    monkeypatch.setattr(task_files.fs, "FileSystem", FakeObjectStore)
    model = LanguageModel(replace(counts, folder="s3a://models"))
    token_stream = counts.tokens.tape(pa.array(texts))
    lookup_results = pa.concat_batches(
        list(model.answers(model.questions(0, token_stream)))
    )
    scores = model.score(pa.array(range(len(texts))), token_stream, lookup_results)[
        "score"
    ].to_pylist()
    assert scores == pytest.approx([reference.scores(text)[-1] for text in texts])


@pytest.mark.parametrize("n_shards", [100, 100_000, 30_000_000])
def test_blocks_per_chunk_are_bounded_regardless_of_shard_count(n_shards):
    counts = NgramCounts(TokenEncoder(IntMap(), 3), "", n_shards, last_common=2**64 - 1)
    blocks = counts.counted_piece(pa.array([random_text(Random(1), 50_000)]))[
        "block"
    ].to_pylist()
    assert (
        len(blocks) <= 512
        and sum(unpack(block)[-1].sum() for block in blocks) == 50_001
    )


def test_scores_edge_case_rows_and_empty_input(odd_docs, no_docs):
    model = fit_language_model(odd_docs, tokens_per_shard=12_000)
    reference = ReferenceKneserNey([row.text for row in odd_docs.collect()], 3)
    assert model.n_tokens == reference.words.total()
    scored_df = score_texts(odd_docs, model)
    assert_rows_preserved(scored_df, odd_docs)
    assert_scores(scored_df, reference, by_id(odd_docs, "text"))
    assert score_texts(no_docs, model).collect() == []


def test_model_fit_on_empty_corpus_has_no_known_words(odd_docs, no_docs):
    scored_df = score_texts(odd_docs, fit_language_model(no_docs))
    assert set(by_id(scored_df, "n_known", "base_score", "score").values()) == {
        (0, 0, 0)
    }


@settings(max_examples=100)
@given(
    numpy_st.arrays(
        np.uint64,
        numpy_st.array_shapes(min_dims=2, max_dims=2),
        elements=st.integers(0, 2**64 - 1) | st.integers(2**24 - 3, 2**24 + 1),
    )
)
def test_pack_unpack_round_trip(rows):
    assert np.array_equal(unpack(pack(rows)), rows)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_array_returns_stored_values_and_zeros_for_missing_keys(tmp_path, size):
    rng = np.random.default_rng(size)
    hashes, missing_hashes = np.sort(rng.integers(0, 2**64, (2, size), np.uint64))
    missing_hashes = np.r_[missing_hashes, np.array([0, 2**64 - 1], np.uint64)]
    values = rng.integers(1, 9, (2, size), np.uint64)
    path = str(tmp_path / "a shard")
    write_hash_array(path, hashes, values)
    write_hash_array(f"file:{path}", hashes, values)
    hash_array = HashArray(path, n_values=2)
    assert np.array_equal(hash_array.look_up(hashes), values.T)
    assert not hash_array.look_up(missing_hashes).any()


@pytest.mark.parametrize("n_hashes", [0, 1, 600_000])
def test_partial_deduplication_preserves_distinct_hashes_and_collapses_hot_key(
    n_hashes,
):
    hashes = np.random.default_rng(0).integers(0, 2**64, n_hashes, np.uint64)
    hashes[::3] = 7
    retained, inverse_indices = partially_deduplicate(hashes)
    assert np.array_equal(hashes[retained][inverse_indices], hashes)
    assert np.count_nonzero(hashes[retained] == 7) == min(n_hashes, 1)
