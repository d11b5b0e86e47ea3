"""Language identification with unigram models over one fixed vocabulary of word pieces.

Each language has its own probability for every piece. A word's probability is summed over all its
segmentations, so no language is tied to a segmentation that suits another. Training uses
expectation maximisation (EM) over the corpus's word counts, with one Spark job per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from chalkline.llm import arrays, frames, tasks, words
from chalkline.llm.lattice import Lattice, LongWord, PieceTrie
from chalkline.llm.pieces import Vocabulary

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Weight of the uniform distribution mixed into each language so no piece has zero probability.
_SMOOTHING_WEIGHT = 1e-3
_LATTICE_BYTES = 1 << 17
# A lattice takes one step per character of its longest word, so longer words are handled singly.
_LONG_WORD_BYTES = 256
_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. ``probabilities`` has shape (n_pieces, n_languages)."""

    trie: PieceTrie
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Compute the log-likelihood of each text's words under each language."""
        tokens = words.split_alphanumeric(texts)
        unique_words, inverse = words.distinct(tokens.strings())
        lattices = list(_iter_lattices(self.trie, unique_words))
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
            columns = slice(start, start + _LANGUAGE_BATCH_SIZE)
            probabilities = self.probabilities[:, columns].astype(np.float64)
            word_scores = np.zeros((len(unique_words), probabilities.shape[1]))
            for indices, lattice in lattices:
                word_scores[indices] = lattice.log_likelihoods(probabilities)
            totals[:, columns] = arrays.segment_sums(
                word_scores.take(inverse, 0), tokens.offsets
            )
        return totals

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its posterior under a uniform prior."""
        log_probs = self.log_likelihoods(texts)
        odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        predictions = pa.array(self.languages).take(log_probs.argmax(axis=1))
        return tasks.to_struct_array(lang_pred=predictions, score=1 / odds.sum(axis=1))


def fit_language_models(
    docs: DataFrame, model_path: str | None = None, rounds: int = 3
) -> LanguageModels:
    """Fit models on the full ``text`` of every row that has a ``lang`` and at least one word.

    Duplicate rows are counted each time. If no rows qualify, the result has no languages.
    To bound the model size, raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    trie = PieceTrie(Vocabulary(model_path))
    labelled = docs.select(
        col("lang").cast("string"), tasks.sanitize_text().alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL")
    counts = tasks.map_pieces(
        labelled, _count_words, "lang string, text string, n bigint"
    )
    counts = frames.materialize(
        counts.groupBy("lang", "text").agg(F.sum("n").alias("n")), "word-counts"
    )
    languages = counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")

    uniform = np.full(
        (trie.vocabulary.size, len(languages)), 1 / trie.vocabulary.size, np.float32
    )
    models = LanguageModels(trie, tuple(sorted(row.lang for row in languages)), uniform)
    for _ in range(rounds if languages else 0):
        expected = _compute_expected_counts(counts, models)
        smoothed = (1 - _SMOOTHING_WEIGHT) * expected / expected.sum(
            axis=0
        ) + _SMOOTHING_WEIGHT * uniform
        models = replace(models, probabilities=smoothed.astype(np.float32))
    return models


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if ``models`` has no
    languages. Ties go to the language that sorts first. Rows are classified independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unless
    they share an output column's name. Words are never truncated. Each text is processed whole and
    needs about 20 times its size in memory.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    schema = "lang_pred string, score double"
    if models.languages:
        models_bc = tasks.broadcast_model(docs.sparkSession, models)
        model_output = tasks.apply_text_udf(
            lambda texts: models_bc.value.predict(texts), schema
        )
        prediction = when(
            tasks.sanitize_text().rlike(r"\p{L}"), model_output
        ).otherwise(prediction)
    return tasks.with_fields(docs, prediction, schema)


def _iter_lattices(
    trie: PieceTrie, strings: pa.Array
) -> Iterator[tuple[np.ndarray, Lattice | LongWord]]:
    """Yield (word indices, segmentation lattice) for bounded-size batches of words."""
    sizes = np.diff(arrays.utf8_buffers(strings)[1])
    short_ids = np.flatnonzero(sizes <= _LONG_WORD_BYTES)
    for batch in arrays.bounded_slices(
        arrays.lengths_to_offsets(sizes[short_ids]), _LATTICE_BYTES
    ):
        yield short_ids[batch], trie.lattice(strings.take(short_ids[batch]))
    for long_id in np.argwhere(sizes > _LONG_WORD_BYTES):
        yield long_id, trie.long_word(strings.take(long_id))


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for language in docs["lang"].unique():
        texts = docs["text"].filter(pc.equal(docs["lang"], language))
        tokens, counts = (
            words.split_alphanumeric(texts).strings().value_counts().flatten()
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(counts)),
                "text": tokens.cast(pa.string()),
                "n": counts,
            }
        )


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Compute expected piece counts per language under the current models (the E-step)."""
    models_bc = tasks.broadcast_model(word_counts.sparkSession, models)

    def run_e_step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language in batch["lang"].unique():
            language_rows = batch.filter(pc.equal(batch["lang"], language))
            column = models_bc.value.languages.index(language.as_py())
            probabilities = models_bc.value.probabilities[:, column].astype(np.float64)
            counts = sum(
                lattice.expected_counts(
                    probabilities, language_rows["n"].to_numpy()[indices]
                )
                for indices, lattice in _iter_lattices(
                    models_bc.value.trie, language_rows["text"]
                )
            )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "piece": piece_ids,
                    "language": np.full(len(piece_ids), column),
                    "uses": counts[piece_ids],
                }
            )

    partials = tasks.map_pieces(
        word_counts, run_e_step, "piece bigint, language bigint, uses double"
    )
    totals = (
        partials.groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toArrow()
    )
    models_bc.unpersist()
    expected = np.zeros(models.probabilities.shape)
    expected[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return expected
