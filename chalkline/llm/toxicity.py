"""Toxicity scoring with a factorization machine over hashed terms.

A linear model sums independent term weights. A factorization machine also models pairwise
interactions, so it can learn that an insult combined with the name of a group is more toxic than
the two terms separately.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, size

from chalkline.llm import arrays, factorization, frames, tasks, words
from chalkline.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig

THRESHOLD = 0.5

_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"
_TERM_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class TermHasher:
    """Hashes words and their ``stem_bytes``-byte prefixes to ``bits``-bit feature indices."""

    bits: int = 20
    stem_bytes: tuple[int, ...] = (5, 7)

    def of(self, texts: pa.Array) -> SparseRows:
        """Return a sparse row per text, using fourth-root term frequency to upweight rare terms."""
        tokens = words.split_alphanumeric(texts)
        text_ids = arrays.segment_ids(tokens.offsets)
        lengths = tokens.ends - tokens.starts
        keys = [self._cells(text_ids, tokens.hashes())]
        for n_bytes in self.stem_bytes:
            keys.append(
                self._cells(text_ids, ~tokens.stems(n_bytes).hashes())[
                    lengths > n_bytes
                ]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_ids, columns = np.divmod(keys, 1 << self.bits)
        # Smooth the denominator by 20 words so that terms in very short texts are not overweighted.
        term_freqs = counts / (np.diff(tokens.offsets)[text_ids] + 20)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return SparseRows(
            columns.astype(np.int32), np.sqrt(np.sqrt(term_freqs, dtype="f")), offsets
        )

    def _cells(self, text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_ids << self.bits | (hashes >> np.uint64(64 - self.bits)).view(
            np.int64
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Size depends only on the hash bit and factor counts (38 MB by default)."""

    terms: TermHasher
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.machine.probabilities(self.terms.of(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 10_000_000,
    terms: TermHasher = TermHasher(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on the full text of the ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses a hash-based sample, capped at ``max_examples`` documents and ``max_terms`` terms
    in total. Identical texts are deduplicated and their labels averaged. Null labels and IDs are
    ignored. A model trained without any labels predicts every text as non-toxic.
    """
    labelled = frames.binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = broadcast(frames.hash_sample(labelled, "doc_id", max_examples))

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = terms.of(texts)
        return tasks.to_struct_array(
            columns=arrays.list_array(rows.columns, rows.offsets),
            values=arrays.list_array(rows.values, rows.offsets),
        )

    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.groupBy("text").agg(avg("label").alias("label"))
    examples = tasks.with_text_columns(examples, extract_features, _SPARSE_ROW_SCHEMA)
    examples = examples.select(frames.text_digest(), "label", "columns", "values")
    examples = frames.materialize(examples, "toxicity-examples")
    rows, targets = _sample_within_budget(examples, max_examples, max_terms)
    return ToxicityModel(
        terms, factorization.fit(rows, targets, 1 << terms.bits, config)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is toxic) and ``predicted`` (0 or 1).

    Null or empty text has no terms and gets the model's base rate. A score of exactly 0.5 counts as
    toxic. Rows are scored independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with these two names are overwritten; all others pass through.
    """
    model_bc = tasks.broadcast_model(docs.sparkSession, model)
    score = tasks.apply_text_udf(lambda texts: model_bc.value.scores(texts), "double")
    return docs.withColumns(
        {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts as toxic, leaving the rest unchanged."""
    return frames.unpack_rows(
        score_toxicity(frames.pack_rows(docs), model).where("predicted = 0")
    )


def _sample_within_budget(
    examples: DataFrame, max_examples: int, max_terms: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the lowest-digest examples that fit within both limits, fetching them in batches."""
    metadata = examples.select("digest", "label", size("columns")).orderBy("digest")
    digests, labels, sizes = (
        c.to_numpy() for c in metadata.limit(max_examples).toArrow().columns
    )
    offsets = arrays.lengths_to_offsets(sizes)
    offsets = offsets[offsets <= max_terms]
    rows = SparseRows(
        np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), offsets
    )
    for row_slice in arrays.bounded_slices(offsets, _TERM_BATCH_SIZE):
        in_batch = col("digest").between(*digests[row_slice][[0, -1]].tolist())
        batch = examples.where(in_batch).toArrow().sort_by("digest")
        term_slice = slice(offsets[row_slice.start], offsets[row_slice.stop])
        rows.columns[term_slice] = batch["columns"].combine_chunks().flatten()
        rows.values[term_slice] = batch["values"].combine_chunks().flatten()
    return rows, labels[: len(rows)]
