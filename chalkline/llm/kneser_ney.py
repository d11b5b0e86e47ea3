"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model stores the corpus's n-gram counts as sorted hash arrays in the shared folder, in shards of
a few megabytes. It grows with the corpus and any text touches every shard, so no worker can
memory-map all of it. Instead, each worker maps a few shards, downloading them first if the folder
is remote, and n-gram hashes are shuffled to that worker. Only the statistics for a fixed number of
frequent words are broadcast. The same strategy is used at every scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from chalkline.llm import arrays, frames, tasks
from chalkline.llm.hash_arrays import HashArray
from chalkline.llm.ngram_counts import (
    END,
    SHARDS_PER_GROUP,
    MEASURES,
    START,
    NgramCounts,
    count_ngrams,
    pack,
    partially_deduplicate,
    unpack,
)
from chalkline.operators.rows import union_by_name

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_ROUTING_COLUMNS = ["piece", "order", "group"]
_REQUEST_SCHEMA = "piece bigint, order bigint, group bigint, hashes binary"
_RESPONSE_SCHEMA = (
    "piece bigint, order bigint, group bigint, small binary, large binary"
)
# Responses use one byte per statistic. This marker means the value is in the ``large`` column.
_OVERFLOW_MARKER = 255
_HASH_BATCH_SIZE = 1 << 16
_TOKENS_PER_CACHE_BLOCK = 1 << 13


class LanguageModel:
    """A bounded-size handle to stored n-gram counts and the discounts estimated from them."""

    def __init__(self, counts: NgramCounts) -> None:
        self.counts = counts
        self.order = counts.tokens.order
        self.n_tokens = counts.summaries[0]["occurrences"]
        self.n_words = counts.summaries[0]["n_grams"]
        self.n_bytes = sum(summary["n_bytes"] for summary in counts.summaries)
        self.discounts = [_estimate_discounts(summary) for summary in counts.summaries]
        self._of_listed = np.zeros((0, self._n_measures(1)), np.int64)

    def fetch_listed_words(self, spark: SparkSession) -> None:
        """Prefetch statistics for special and frequent tokens, which nearly every text needs."""
        token_ids = np.arange(
            END + 1 + len(self.counts.tokens.frequent), dtype=np.uint64
        )
        groups, hashes, inverse = self._routed(*next(self.counts.windows(token_ids)))
        requests = spark.createDataFrame(
            pa.table(_build_lookup_requests(0, 1, groups, hashes))
        )
        responses = (
            _lookup_counts(requests, tasks.broadcast_model(spark, self))
            .toArrow()
            .sort_by("group")
        )
        self._of_listed = self._measures(responses.combine_chunks().to_batches()[0], 1)[
            inverse
        ]

    def questions(self, batch_id: int, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield hash lookup requests for ``tokens``, one row per n-gram order and shard group."""
        for order, (groups, hashes, _) in enumerate(self._needed(tokens), start=1):
            yield _build_lookup_requests(batch_id, order, groups, hashes)

    def answers(self, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up n-gram statistics for requests sorted by order and shard group."""

        @lru_cache(SHARDS_PER_GROUP)
        def load_shard(order: int, shard_id: int) -> HashArray:
            return HashArray(self.counts.path(order, shard_id), self._n_measures(order))

        for batch in _batch_by_group(requests):
            order, group = batch["order"][0].as_py(), batch["group"][0].as_py()
            hashes, offsets = arrays.binary_values(batch["hashes"], np.uint64)
            stats = np.empty((len(hashes), self._n_measures(order)), np.uint64)
            for shard_offset, indices in arrays.indices_by_value(
                hashes & SHARDS_PER_GROUP - 1
            ):
                shard = load_shard(
                    order, group * self.counts.group_shards + shard_offset
                )
                stats[indices] = shard.look_up(hashes[indices] - shard_offset)
            small = np.minimum(stats, _OVERFLOW_MARKER).astype(np.uint8)
            overflow_indices = np.flatnonzero(small == _OVERFLOW_MARKER)
            overflow_offsets = overflow_indices.searchsorted(offsets * small.shape[1])
            payload = {
                "small": arrays.binary_array(small, offsets),
                "large": arrays.binary_array(
                    stats.take(overflow_indices), overflow_offsets
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _ROUTING_COLUMNS} | payload
            )

    def score(
        self, doc_ids: pa.Array, tokens: np.ndarray, responses: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Score the texts in a token stream using lookup responses sorted by order and group."""
        positions = np.flatnonzero(tokens != START)
        tables = self._stored(tokens, responses)
        blocks = np.split(
            positions,
            range(_TOKENS_PER_CACHE_BLOCK, len(positions), _TOKENS_PER_CACHE_BLOCK),
        )
        probability = np.concatenate(
            [self._probabilities(block, tables) for block in blocks]
        )
        unigram_stats, unigram_indices = tables[0]
        occurrences = unigram_stats[unigram_indices[positions], 0]
        offsets = np.r_[0, np.flatnonzero(tokens[positions] == END) + 1]
        add_one = (occurrences + 1) / (self.n_tokens + self.n_words + 1)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "n_known": arrays.segment_sums(occurrences > 0, offsets, np.int64),
                "base_score": arrays.segment_sums(np.log10(add_one), offsets),
                "score": arrays.segment_sums(np.log10(probability), offsets),
            }
        )

    def _probabilities(
        self, positions: np.ndarray, tables: list[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Compute token probabilities at ``positions`` using the tables from ``_stored``."""
        root = self.counts.summaries[0]
        probability = np.full(len(positions), 1 / (self.n_words + 1))
        n3_plus = root["n_grams"] - root["ones"] - root["twos"]
        total = root["total"]
        n_continuations = root["n_grams"]
        n2 = root["twos"]
        for order, (stats, indices) in enumerate(tables, start=1):
            count = stats[
                indices[positions - order + 1], 0 if order == self.order else 1
            ]
            discounts = self.discounts[order - 1]
            n1 = n_continuations - n2 - n3_plus
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            mass = (
                count - discounts.take(count, mode="clip") + backoff_mass * probability
            )
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            if order < self.order:
                total, surplus, n2, n3_plus = stats.take(
                    indices[positions - order], axis=0
                ).T[2:]
                n_continuations = total - surplus
        return probability

    def _needed(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the ``_routed`` lookups required to score ``tokens``, for each n-gram order."""
        windows = self.counts.windows(tokens)
        uncached = np.flatnonzero(tokens >= len(self._of_listed))
        yield self._routed(*(values.take(uncached) for values in next(windows)))
        yield from starmap(self._routed, windows)

    def _routed(self, hashes: np.ndarray, shards: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return shard groups and lookup hashes sorted by group, and each input's index in them."""
        deduped, inverse = partially_deduplicate(hashes)
        by_group = arrays.stable_argsort(
            shards.take(deduped) // self.counts.group_shards
        )
        request_indices = deduped.take(by_group)
        ranks = np.empty(len(deduped), np.uint32)
        ranks[by_group] = np.arange(len(deduped), dtype=np.uint32)
        groups, shard_offsets = np.divmod(
            shards.take(request_indices), self.counts.group_shards
        )
        hashes = (
            hashes.take(request_indices) & ~np.uint64(SHARDS_PER_GROUP - 1)
            | shard_offsets
        )
        return groups, hashes, ranks.take(inverse)

    def _stored(
        self, tokens: np.ndarray, responses: pa.RecordBatch
    ) -> list[tuple[np.ndarray, ...]]:
        """Return each order's statistics table and the row index of the n-gram at each position."""
        (uncached_stats, indices), *higher_orders = (
            (self._measures(responses, order), indices)
            for order, (_, _, indices) in enumerate(self._needed(tokens), start=1)
        )
        unigram_indices = tokens.astype(np.uint32)
        n_cached = len(self._of_listed)
        unigram_indices[tokens >= n_cached] = n_cached + indices
        return [
            (np.vstack([self._of_listed, uncached_stats]), unigram_indices),
            *higher_orders,
        ]

    def _measures(self, responses: pa.RecordBatch, order: int) -> np.ndarray:
        """Decode the responses for ``order`` into one row of statistics per requested hash."""
        rows = responses[
            slice(*responses["order"].to_numpy().searchsorted([order, order + 1]))
        ]
        small, _ = arrays.binary_values(rows["small"], np.uint8)
        stats = small.astype(np.int64)
        stats[np.flatnonzero(small == _OVERFLOW_MARKER)] = arrays.binary_values(
            rows["large"], np.int64
        )[0]
        return stats.reshape(-1, self._n_measures(order))

    def _n_measures(self, order: int) -> int:
        return 1 if order == self.order else len(MEASURES)


def fit_language_model(
    docs: DataFrame, order: int = 3, tokens_per_shard: int = 1_000_000
) -> LanguageModel:
    """Fit an n-gram model on all tokens in the ``text`` column, without pruning.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text yields only the end token. Duplicate rows are counted each time. A model fitted
    on an empty table has an empty vocabulary and assigns probability 1 to every text.
    """
    folder = frames.new_shared_uri(docs.sparkSession, "language-model")
    model = LanguageModel(count_ngrams(docs, folder, order, tokens_per_shard))
    model.fetch_listed_words(docs.sparkSession)
    return model


def score_texts(docs: DataFrame, model: LanguageModel, n_waves: int = 8) -> DataFrame:
    """Score each full text, returning one row per row of ``docs``, including duplicates.

    The output has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability), per-token ``perplexity`` and ``base_score`` (an add-one unigram baseline). A null
    or empty text is scored as its end token, and empty input gives empty output. Other columns are
    ignored. Each text is processed whole and needs about 20 times its size in memory.

    Texts are scored in ``n_waves`` sequential passes. Each pass's shuffle files are removed before
    the next starts, so more passes use less disk, while fewer read the model less often.
    """
    texts = docs.select(
        docs["doc_id"].cast("bigint"), tasks.sanitize_text().alias("text")
    )
    model_bc = tasks.broadcast_model(docs.sparkSession, model)

    def tokenize(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = model_bc.value.counts.tokens.tape(batch["text"])
        doc_ids = arrays.list_array(batch["doc_id"], [0, len(batch)])
        yield pa.record_batch(
            {"doc_ids": doc_ids, "tape": [pack(tokens[None], ascending=False)]}
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_id, packed_tokens in zip(
                batch["piece"], batch["tape"], strict=True
            ):
                yield from model_bc.value.questions(
                    batch_id.as_py(), _unpack_values(packed_tokens)
                )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tasks.rebatch_by_key(batches, ["piece"]):
            for start, stop in pairwise(arrays.run_offsets(batch["piece"].to_numpy())):
                doc_ids = batch["doc_ids"][start].values
                tokens = _unpack_values(batch["tape"][start])
                yield model_bc.value.score(doc_ids, tokens, batch[start + 1 : stop])

    # Materialize the batches so the request and scoring tasks see the same data, even on a retry.
    tokenized = (
        tasks.map_pieces(texts, tokenize, "doc_ids array<bigint>, tape binary")
        .selectExpr("*", "monotonically_increasing_id() AS piece")
        .selectExpr(
            "*", f"(spark_partition_id() + piece % {1 << 32}) % {n_waves} AS wave"
        )
    )
    tokenized = frames.materialize(tokenized, "tapes", partition_by="wave")
    scores = []
    for (wave,) in tokenized.select("wave").distinct().collect() or [(0,)]:
        wave_batches = tokenized.where(f"wave = {wave}")
        requests = wave_batches.select("piece", "tape").mapInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        combined = union_by_name([wave_batches, _lookup_counts(requests, model_bc)])
        combined = combined.repartition("piece").sortWithinPartitions(*_ROUTING_COLUMNS)
        scores.append(
            frames.materialize(
                combined.mapInArrow(score_partition, _SCORES_SCHEMA), "text-scores"
            )
        )
    return union_by_name(scores).selectExpr(
        "*", "pow(10, -score / n_tokens) AS perplexity"
    )


def _build_lookup_requests(
    batch_id: int, order: int, groups: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    runs = arrays.run_offsets(groups)
    keys = np.broadcast_arrays(batch_id, order, groups[runs[:-1]].astype(np.int64))
    return pa.record_batch(
        [*keys, arrays.binary_array(hashes, runs)], [*_ROUTING_COLUMNS, "hashes"]
    )


def _lookup_counts(requests: DataFrame, model_bc: Broadcast) -> DataFrame:
    partitioned = requests.repartition("order", "group").sortWithinPartitions(
        "order", "group"
    )
    return partitioned.mapInArrow(
        lambda batches: model_bc.value.answers(batches), _RESPONSE_SCHEMA
    )


def _unpack_values(packed_tokens: pa.Scalar) -> np.ndarray:
    return unpack(packed_tokens.as_py(), ascending=False)[0]


def _batch_by_group(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted requests into bounded batches, each with a single order and shard group."""
    for batch in requests:
        runs = arrays.run_offsets(batch["order"].to_numpy(), batch["group"].to_numpy())
        for start, stop in pairwise(runs):
            _, offsets = arrays.binary_values(batch["hashes"][start:stop], np.uint64)
            for chunk in arrays.bounded_slices(offsets, _HASH_BATCH_SIZE):
                yield batch[start:stop][chunk]


def _estimate_discounts(summary: dict[str, int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, falling back to count / 2 if invalid."""
    count_freqs = np.array(
        [summary[name] for name in ("ones", "twos", "threes", "fours")], float
    )
    counts = np.arange(1, 4)
    if count_freqs.all():
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = counts - (counts + 1) * scale * count_freqs[1:] / count_freqs[:-1]
        if (estimates > 0).all():
            return np.r_[0, estimates]
    return np.r_[0, counts / 2]
