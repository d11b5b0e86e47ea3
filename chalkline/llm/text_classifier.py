"""Text quality classifier: logistic regression on surface and lexical features.

The lexical features are themselves learned, so computing them on their own training texts would
leak the labels. Training therefore uses two-fold cross-fitting: each fold gets its features from
the other fold's lexicon. Scrambled copies of positive examples are added as negatives so that the
model cannot rely on surface features alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from chalkline.llm import arrays, frames, lexicon, tasks, words
from chalkline.llm.factorization import sigmoid
from chalkline.llm.lexicon import Lexicon

SIGNALS = (
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "line_breaks",
    "word_length",
    "stutter",
    "top_word",
    "repeated_phrases",
    "size",
    *lexicon.SIGNALS,
)

# Standard prose punctuation; any other ASCII mark counts as a symbol.
_PUNCTUATION = ".,;:?'\"-()"
# About one in N positive examples also gets a scrambled copy as a negative example.
_SCRAMBLED_EVERY = 4


@dataclass(frozen=True)
class TextClassifier:
    """A fitted lexicon and coefficients: the intercept, then one weight per ``SIGNALS`` entry."""

    lexicon: Lexicon
    coefficients: np.ndarray

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log odds that each text is high quality, or null if it has no words."""
        signals, has_words = compute_text_signals(texts, self.lexicon)
        weighted_sum = (signals * self.coefficients[1:]).sum(axis=1)
        return pa.array(self.coefficients[0] + weighted_sum, mask=~has_words)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> TextClassifier:
    """Fit on at most ``max_examples`` of the ``docs`` that have a ``label`` in ``labels``."""
    labelled = labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = broadcast(frames.hash_sample(labelled, "doc_id", max_examples))
    examples = docs.select(
        "doc_id", frames.text_digest(), tasks.sanitize_text().alias("text")
    )
    examples = examples.join(sample, "doc_id").selectExpr("digest", "text", "label")
    # Assign folds by digest so that duplicate texts cannot leak labels across folds.
    examples = frames.materialize(examples, "quality-examples").selectExpr(
        "*", "digest & 1 AS half"
    )
    fold_lexicons = lexicon.fit_fold_lexicons(examples)
    lexicons_bc = tasks.broadcast_model(docs.sparkSession, fold_lexicons)

    def extract_signals(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for fold, other_lexicon in enumerate(reversed(lexicons_bc.value)):
            held_out = _append_scrambled_examples(
                batch.filter(batch["half"].to_numpy() == fold)
            )
            signals, has_words = compute_text_signals(held_out["text"], other_lexicon)
            signals = arrays.list_array(
                signals.ravel(), len(SIGNALS) * np.arange(len(held_out) + 1)
            )
            yield held_out.drop_columns("text").append_column(
                "signals", signals
            ).filter(has_words)

    schema = "digest bigint, label double, signals array<float>"
    signals_df = frames.materialize(
        tasks.map_pieces(examples, extract_signals, schema).distinct(), "signals"
    )
    rows = frames.hash_sample(signals_df, "digest", 2 * max_examples).toArrow()
    lexicons_bc.unpersist()
    signals = (
        rows["signals"].combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNALS))
    )
    mean_lexicon = Lexicon((fold_lexicons[0].weights + fold_lexicons[1].weights) / 2)
    return TextClassifier(
        mean_lexicon, _fit_logistic_regression(signals, rows["label"].to_numpy())
    )


def compute_text_signals(
    texts: pa.Array, fitted_lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``SIGNALS`` matrix (mostly square roots of ratios) and a has-words mask."""
    data, offsets = arrays.utf8_buffers(texts)
    byte_classes = np.array(
        [_classify_byte(chr(byte)) for byte in range(256)], np.uint8
    )[data]
    n_bytes = np.maximum(np.diff(offsets), 1)
    ratios = [
        arrays.segment_sums(byte_classes == i, offsets, np.int32) / n_bytes
        for i in range(5)
    ]

    tokens = words.split_alphanumeric(texts)
    text_ids = arrays.segment_ids(tokens.offsets)
    n_words = np.diff(tokens.offsets)
    hashes = tokens.hashes()
    word_keys = arrays.chain_hash([text_ids, hashes])

    def smoothed_rate(word_indices: np.ndarray) -> np.ndarray:
        # Smooth the denominator so that chance repeats in very short texts do not inflate the rate.
        return np.bincount(text_ids[word_indices], minlength=len(texts)) / (n_words + 5)

    order = arrays.argsort_hashes(word_keys)
    run_offsets = arrays.run_offsets(word_keys[order])
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_repeats, text_ids[order[run_offsets[:-1]]], np.diff(run_offsets) - 1
    )
    trigram_hashes = arrays.window_hashes(word_keys, 3)
    order = arrays.argsort_hashes(trigram_hashes)
    ratios += [
        np.tanh(
            arrays.segment_sums(tokens.ends - tokens.starts, tokens.offsets)
            / (n_words + 1)
            / 20
        ),
        smoothed_rate(np.flatnonzero(word_keys[1:] == word_keys[:-1])),
        max_repeats / (n_words + 5),
        smoothed_rate(order[1:][np.diff(trigram_hashes[order]) == 0]),
        n_words / (n_words + 50),
    ]
    # Rescale the mean log probabilities, which vary about ten times as much as the square roots.
    signals = np.c_[
        np.sqrt(np.stack(ratios, axis=1)), fitted_lexicon.signals(tokens, hashes) / 10
    ]
    return signals.astype(np.float32), n_words > 0


def _classify_byte(character: str) -> int:
    """Return the index (0-4) of the signal that a byte counts towards, or 5 for none."""
    is_punctuation = character in _PUNCTUATION
    is_symbol = not (character.isalnum() or character.isspace() or is_punctuation)
    flags = [
        is_symbol,
        character.isupper(),
        character.isdigit(),
        is_punctuation,
        character == "\n",
    ]
    return [*flags, True].index(True) if character.isascii() else 5


def _append_scrambled_examples(examples: pa.RecordBatch) -> pa.RecordBatch:
    examples = examples.drop_columns("half")
    is_sampled = (examples["digest"].to_numpy() >> 1) % _SCRAMBLED_EVERY == 0
    positives = examples.filter(
        is_sampled & (examples["label"].to_numpy() == 1)
    ).to_pylist()
    negatives = [
        row | {"text": text, "label": 0.0}
        for row in positives
        if (text := lexicon.scramble_text(row["text"])) != row["text"]
    ]
    return pa.concat_batches(
        [examples, pa.RecordBatch.from_pylist(negatives, examples.schema)]
    )


def _fit_logistic_regression(signals: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression coefficients using Newton's method with step halving."""
    design = np.c_[np.ones(len(signals)), signals]
    # Shrink towards a prior that treats a text as high quality unless the labels show otherwise.
    prior_mean = np.r_[1.0, np.zeros(len(SIGNALS))]
    ridge = 0.01 * np.eye(len(prior_mean))
    coefficients = np.zeros(len(prior_mean))

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        deviation = candidate - prior_mean
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + deviation @ ridge @ deviation / 2
        )

    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (probs - labels) + ridge @ (coefficients - prior_mean)
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + ridge, gradient
        )
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients
