"""Test language identification: lattice sums against enumerated segmentations, and held-out accuracy."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import language
from chalkline.llm.lattice import PieceTrie
from tests.llm.corpus import SYLLABLES, assert_rows_preserved, by_id, random_text
from tests.support.tables import make_df_with_schema

WORDS = ["a", "the", "unbelievable", "straße", "aaaaaaaa", "x𝔘y"]


@pytest.fixture(scope="module")
def trie(vocabulary) -> PieceTrie:
    return PieceTrie(vocabulary)


def iter_segmentations(vocabulary, text: str) -> Iterator[list[int]]:
    if not text:
        yield []
    elif text[0] not in vocabulary.ids:
        byte_ids = vocabulary.byte_ids[list(text[0].encode())].tolist()
        yield from (
            byte_ids + rest for rest in iter_segmentations(vocabulary, text[1:])
        )
    for length in range(1, len(text) + 1):
        if (piece_id := vocabulary.ids.get(text[:length])) is not None:
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(vocabulary, text[length:])
            )


def test_forward_algorithm_sums_over_all_segmentations(trie, vocabulary):
    probabilities = np.random.default_rng(0).random((vocabulary.size, 3)) / 10
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in iter_segmentations(vocabulary, " " + word)
        )
        for word in WORDS
    ]
    actual = trie.lattice(pa.array(WORDS)).log_likelihoods(probabilities)
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability(trie, vocabulary):
    probabilities = np.random.default_rng(1).random(vocabulary.size) / 10
    frequencies = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(vocabulary.size)
    for word, frequency in zip(WORDS, frequencies, strict=True):
        segmentations = list(iter_segmentations(vocabulary, " " + word))
        weights = np.array(
            [probabilities[piece_ids].prod() for piece_ids in segmentations]
        )
        for piece_ids, weight in zip(
            segmentations, weights / weights.sum(), strict=True
        ):
            np.add.at(expected, piece_ids, frequency * weight)
    actual = trie.lattice(pa.array(WORDS)).expected_counts(probabilities, frequencies)
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def reference_forward(vocabulary, word: str, probabilities: np.ndarray) -> np.ndarray:
    """Compute a word's log probability character by character; each must be in the vocabulary."""
    text = " " + word
    log_alphas = [np.zeros(probabilities.shape[1])]
    for stop in range(1, len(text) + 1):
        starts = [
            i for i in range(max(stop - 50, 0), stop) if text[i:stop] in vocabulary.ids
        ]
        log_probs = [
            log_alphas[i] + np.log(probabilities[vocabulary.ids[text[i:stop]]])
            for i in starts
        ]
        log_alphas.append(np.logaddexp.reduce(log_probs))
    return log_alphas[-1]


def test_document_log_likelihoods_match_reference_for_any_word_length(trie, vocabulary):
    rng = Random(2)
    probabilities = 10 ** np.random.default_rng(2).uniform(-8, -2, (vocabulary.size, 3))
    long_words = [
        "".join(rng.choices(SYLLABLES["lö"], k=n)) for n in (90, 130, 2000, 7000)
    ]
    texts = [
        random_text(rng, 200)[:-1],
        " ".join(long_words),
        f"ka {'x' * 8191} ka {'a' * 300}",
    ]
    expected = [
        sum(reference_forward(vocabulary, w, probabilities) for w in t.split())
        for t in texts
    ]
    models = language.LanguageModels(trie, ("a", "b", "c"), probabilities)
    np.testing.assert_allclose(
        models.log_likelihoods(pa.array(texts)), expected, rtol=1e-12
    )


def test_long_word_expected_counts_match_full_lattice(trie, vocabulary):
    probabilities = np.random.default_rng(3).random(vocabulary.size) / 100
    word = pa.array(["".join(Random(3).choices([*WORDS, "ß"], k=1800))])
    actual, expected = (
        lattice.expected_counts(probabilities, np.array([3]))
        for lattice in (trie.long_word(word), trie.lattice(word))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7)


def test_identifies_language_of_held_out_texts_regardless_of_case(spark):
    rng = Random(4)
    train = [(random_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(8)]
    held_out = [
        (random_text(rng, 6, lang).title(), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    train, held_out = (
        make_df_with_schema(spark, "text string, lang string", rows)
        for rows in (train, held_out)
    )
    predictions = language.identify_language(
        held_out, language.fit_language_models(train)
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_edge_case_rows_get_trained_or_undetermined_language(odd_docs, no_docs):
    models = language.fit_language_models(odd_docs, rounds=1)
    predictions_df = language.identify_language(odd_docs, models)
    assert_rows_preserved(predictions_df, odd_docs)
    actual = by_id(predictions_df, "lang_pred", "score")
    assert [actual[i] for i in range(4)] == [("und", 0)] * 4
    assert [actual[i][0] for i in (6, 7, None, 8, 11)] == ["ka"] * 3 + ["lö"] * 2
    assert all(0.5 <= actual[i][1] <= 1 for i in (4, 5))
    assert language.identify_language(no_docs, models).collect() == []


def test_language_is_undetermined_without_training_data(odd_docs, no_docs):
    predictions_df = language.identify_language(
        odd_docs, language.fit_language_models(no_docs)
    )
    assert set(by_id(predictions_df, "lang_pred", "score").values()) == {("und", 0)}


def test_ties_are_broken_by_language_sort_order(trie, vocabulary):
    tied_models = language.LanguageModels(
        trie, ("aa", "bb"), np.full((vocabulary.size, 2), 1e-4)
    )
    assert tied_models.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]
