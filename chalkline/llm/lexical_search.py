"""Exact BM25 ranking of documents for text queries, using integer scores.

A score is the inner product of a query's term weights, which decrease with document frequency, and
a document's term impacts, which saturate with term frequency. Texts are scanned once and reduced to
counts of the terms that appear in any query. Each task then builds ball trees over bounded batches
of its documents and streams the stored queries through each tree in batches. No text or vector is
shuffled, and neither table is collected to the driver.

Documents are searched in waves, each a fixed multiple of all previous waves combined. A query's
current k-th best score is the pruning threshold for every tree in the next wave. Pruning therefore
improves with corpus size, and a wave's output does not grow with its number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.llm import arrays, frames, tasks, words
from chalkline.llm.ball_tree import BallTree, SparseVectors
from chalkline.operators.joins import join_salted
from chalkline.operators.rows import union_by_name, top_per_key
from chalkline.sources.task_files import read_parquet_batches

_TERM_COUNTS_SCHEMA = "length bigint, terms array<string>, counts array<int>"
_TERM_FILTER_BITS = 24
_QUERY_BATCH_SIZE = 256
_NULL_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Weights are in thousandths."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: str, n_docs: int) -> str:
        """Return SQL for the IDF weight of a term with document frequency ``doc_freq``."""
        return f"floor(1000 * ln({2 * n_docs + 2}D / (2 * {doc_freq} + 1)))"

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, ``1 - b + b * length / mean_length``, in percent."""
        # Use Python integers so the product cannot overflow on a large corpus.
        relative = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return 100 - self.b_percent + relative.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the score contribution of a term with weight 1, in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class ForestConfig:
    """Partitioning settings for the search. They affect performance only, not results.

    A tree holds up to ``docs`` documents and ``terms`` term counts. The first wave has at most
    about ``docs`` documents, and each later wave multiplies the total searched by ``growth``.
    """

    docs: int = 16_384
    terms: int = 1_500_000
    leaf_docs: int = 32
    growth: int = 16

    def wave(self, doc_id: str) -> str:
        """Return SQL for a document's wave number. Waves count down to 0, the largest wave."""
        uniform = f"(pmod(xxhash64({doc_id}), {1 << 52}) + 1) / {1 << 52}"
        return f"INT(-log({self.growth}, {uniform}))"

    def waves(self, n_docs: int) -> list[str]:
        """Return ``wave`` predicates that partition ``n_docs`` documents, smallest wave first."""
        first_wave = ceil(log(max(n_docs / self.docs, 1), self.growth))
        return [
            f"wave >= {first_wave}",
            *(f"wave = {wave}" for wave in reversed(range(first_wave))),
        ]


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's top ``k`` as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of letters, digits and non-ASCII
    characters in the full text, with A to Z lowercased; query terms are deduplicated. Only positive
    scores are ranked, and ties are broken by ascending ``doc_id``, nulls first.

    A null or empty text has no terms: such a document is excluded from statistics and results, and
    such a query has no matches. Each row of ``docs`` is a document, including duplicates. Rows that
    share an ``item_id``, including null, form one query with the union of their terms. Either table
    may be empty. Other columns are ignored. Each text is processed whole, which takes about 15
    times its size in memory.
    """
    query_terms = queries.select(
        "item_id", explode(tasks.apply_text_udf(_extract_terms, "array<string>"))
    )
    query_terms = frames.materialize(
        query_terms.toDF("item_id", "term").distinct(), "query-terms"
    )
    term_counts = _count_terms(docs, query_terms).selectExpr(
        "*", *alias_exprs(wave=forest.wave("doc_id"))
    )
    term_counts = frames.materialize(term_counts, "term-counts", partition_by="wave")
    n_docs, n_terms = term_counts.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    weighted_queries = frames.materialize(
        _weight_query_terms(query_terms, term_counts, scoring.weight("count", n_docs)),
        "weights",
    )

    columns = alias_exprs(doc_id="BIGINT(NULL)", score="BIGINT(NULL)", rank="0")
    ranked = query_terms.selectExpr("item_id", *columns).where("false")
    for wave_predicate in forest.waves(n_docs):
        folder = frames.new_shared_uri(docs.sparkSession, "weighted-queries")
        frames.materialize_at(
            _with_top_k_thresholds(weighted_queries, ranked, k), folder
        )
        search = partial(_search, _Corpus(scoring, n_docs, n_terms), forest, folder, k)
        previous_top_k = ranked.drop("rank")
        candidates = term_counts.where(
            f"{wave_predicate} AND size(terms) > 0"
        ).mapInArrow(search, previous_top_k.schema)
        top_k = top_per_key(
            union_by_name([previous_top_k, candidates]),
            ["item_id"],
            ["score DESC", "doc_id"],
            k,
            "rank",
        )
        ranked = frames.materialize(top_k, "ranking")
    return ranked.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class _Corpus:
    scoring: Bm25
    n_docs: int
    n_terms: int

    def vectors(self, docs: pa.RecordBatch) -> tuple[pa.Array, SparseVectors]:
        """Return the documents' distinct terms and impact vectors, with one column per term."""
        terms, columns = words.distinct(docs["terms"].flatten())
        rows = arrays.segment_ids(arrays.list_offsets(docs["terms"]))
        norms = self.scoring.norms(docs["length"].to_numpy(), self.n_docs, self.n_terms)
        counts = docs["counts"].flatten().to_numpy().astype(np.int64)
        impacts = self.scoring.impacts(counts, norms[rows])
        return terms, SparseVectors(len(docs), rows, columns, impacts)


def _extract_terms(texts: pa.Array) -> pa.Array:
    tokens = words.split_search_terms(texts)
    return arrays.list_array(tokens.strings().cast(pa.string()), tokens.offsets)


def _term_filter_slots(tokens: words.Words) -> np.ndarray:
    return (tokens.hashes() >> np.uint64(64 - _TERM_FILTER_BITS)).view(np.int64)


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap filter matching every query term. False positives are harmless."""

    def hash_to_slots(terms: pa.Array) -> pa.Array:
        return pa.array(_term_filter_slots(words.split_search_terms(terms)))

    slots = query_terms.select(
        tasks.apply_text_udf(hash_to_slots, "bigint", "term").alias("slot")
    )
    set_bits = slots.groupBy(expr("slot DIV 64")).agg(
        expr("bit_or(1L << INT(slot % 64))")
    )
    indices, bits = (column.to_numpy() for column in set_bits.toArrow().columns)
    bitmap = np.zeros(1 << _TERM_FILTER_BITS - 6, np.int64)
    bitmap[indices] = bits
    return bitmap


def _count_terms(docs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return each document's ``length`` in terms and its counts of terms that pass the filter."""
    term_filter = docs.sparkSession.sparkContext.broadcast(
        _build_term_filter(query_terms)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        tokens = words.split_search_terms(texts)
        slots = _term_filter_slots(tokens)
        matches = np.flatnonzero(term_filter.value[slots >> 6] >> (slots & 63) & 1)
        matched_tokens = words.Words(
            tokens.data,
            tokens.starts[matches],
            tokens.ends[matches],
            matches.searchsorted(tokens.offsets),
        )
        terms, term_ids = words.distinct(matched_tokens.strings())
        doc_term_keys, counts = np.unique(
            arrays.segment_ids(matched_tokens.offsets) << 32 | term_ids,
            return_counts=True,
        )
        offsets = np.searchsorted(doc_term_keys, np.arange(len(texts) + 1) << 32)
        return tasks.to_struct_array(
            length=np.diff(tokens.offsets),
            terms=arrays.list_array(
                terms.cast(pa.string()).take(doc_term_keys & 0xFFFFFFFF), offsets
            ),
            counts=arrays.list_array(counts.astype(np.int32), offsets),
        )

    term_counts = tasks.with_text_columns(
        docs.select("doc_id", "text"), count_batch, _TERM_COUNTS_SCHEMA
    )
    return term_counts.selectExpr(
        "BIGINT(doc_id) AS doc_id", "length", "terms", "counts"
    )


def _weight_query_terms(
    query_terms: DataFrame, term_counts: DataFrame, weight_sql: str
) -> DataFrame:
    """Return each ``item_id`` with the weighted ``terms`` that can contribute to a score."""
    weights = term_counts.select(explode("terms").alias("term")).groupBy("term").count()
    weights = weights.selectExpr("term", f"{weight_sql} AS weight").where("weight > 0")
    weighted_terms = join_salted(query_terms, weights, ["term"], spread_by="item_id")
    return weighted_terms.groupBy("item_id").agg(
        *agg_columns(terms="collect_list(struct(term, weight))")
    )


def _with_top_k_thresholds(
    weighted_queries: DataFrame, ranked: DataFrame, k: int
) -> DataFrame:
    """Add the k-th result's ``last_score`` and ``last_id``; the score is 0 until there is one."""
    kth_results = ranked.where(f"rank = {k}").selectExpr(
        "item_id AS ranked_item", "score", "doc_id"
    )
    return weighted_queries.join(
        kth_results, expr("item_id <=> ranked_item"), "left"
    ).selectExpr(
        *weighted_queries.columns,
        *alias_exprs(last_score="ifnull(score, 0)", last_id="doc_id"),
    )


def _search(
    corpus: _Corpus,
    forest: ForestConfig,
    folder: str,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each query in ``folder``, yield each tree's top ``k`` hits that beat its k-th result."""
    for docs in _batch_by_tree_size(batches, forest):
        docs = docs.sort_by("doc_id", null_placement="at_start")
        terms, doc_vectors = corpus.vectors(docs)
        tree = BallTree(doc_vectors, forest.leaf_docs)
        doc_ids = _to_sort_keys(docs["doc_id"])
        for queries in read_parquet_batches(folder, _QUERY_BATCH_SIZE):
            query_terms, weights = queries["terms"].flatten().flatten()
            columns = pc.index_in(query_terms, terms).fill_null(len(terms)).to_numpy()
            rows = arrays.segment_ids(arrays.list_offsets(queries["terms"]))
            query_vectors = SparseVectors(
                len(queries), rows, columns, weights.to_numpy()
            )
            thresholds = queries["last_score"].to_numpy()
            top_k = tree.search(query_vectors, k, floors=np.maximum(thresholds, 1))
            wins_ties = (
                doc_ids[top_k.rows] <= _to_sort_keys(queries["last_id"])[:, None]
            )
            is_better = wins_ties | (top_k.scores > thresholds[:, None])
            query_idx, rank_idx = np.nonzero(top_k.scores * is_better)
            yield pa.record_batch(
                {
                    "item_id": queries["item_id"].take(query_idx),
                    "doc_id": docs["doc_id"].take(top_k.rows[query_idx, rank_idx]),
                    "score": top_k.scores[query_idx, rank_idx],
                }
            )


def _to_sort_keys(ids: pa.Array) -> np.ndarray:
    return ids.fill_null(_NULL_ID).to_numpy()


def _batch_by_tree_size(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to the tree size limits; an oversized document gets its own batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *full_batches, remainder = (
            batch[start : min(start + forest.docs, row_slice.stop)]
            for row_slice in arrays.bounded_slices(
                arrays.list_offsets(batch["terms"]), forest.terms
            )
            for start in range(row_slice.start, row_slice.stop, forest.docs)
        )
        yield from full_batches
        pending = [remainder]
    yield from pending
