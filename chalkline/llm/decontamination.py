"""Detect benchmark items in documents to keep test data out of the training set.

Item-length windows slide over each document one word at a time. Their SimHash is looked up in a
multi-index of item fingerprints, which returns every match within the Hamming radius. Each
candidate is then verified by the exact similarity of its weighted word shingles. Matching ignores
case and punctuation.

Tasks build the index in size-limited shards and write them to the shared folder. Documents are then
scanned once, without a shuffle, and each batch is checked against every shard in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from chalkline.llm import frames, tasks, words
from chalkline.llm.benchmark_index import (
    BenchmarkIndex,
    MatchConfig,
    ShardedWeights,
    ShingleWeights,
    find_best_passages,
    shingle_keys,
)
from chalkline.llm.shelf import SharedObjectStore
from chalkline.operators.ordered import (
    has_large_group,
    sum_before,
    with_running_aggregates,
)
from chalkline.operators.rows import union_by_name

MATCHES_SCHEMA = "array<struct<item_id bigint, first_word bigint, n_words bigint, similarity double>>"


@dataclass(frozen=True)
class StoredBenchmark:
    """A stored benchmark index. ``n_shards`` maps shingle width, in words, to shard count."""

    shelf: SharedObjectStore
    n_shards: dict[int, int]
    weights: ShardedWeights

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best passage for every matching item."""
        names = (
            f"{width}-{shard}"
            for width, n in self.n_shards.items()
            for shard in range(n)
        )
        return find_best_passages(texts, map(self.shelf.get, names), self.weights)


def index_benchmark(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> StoredBenchmark:
    """Deduplicate the items (``item_id``, ``text``) and index those with at least one word."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(words.split_alphanumeric(texts).offsets))

    items = benchmark.select(
        col("item_id").cast("bigint"), tasks.sanitize_text().alias("text")
    )
    items = items.distinct().withColumn(
        "n_words", tasks.apply_text_udf(count_words, "bigint")
    )
    items = frames.materialize(items, "benchmark-items").where("n_words > 0")
    weights = _compute_shingle_weights(items, config)
    store = SharedObjectStore(
        frames.new_shared_uri(benchmark.sparkSession, "benchmark-index")
    )

    def write_shard(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        shard = group["shard"][0].as_py()
        shard_config = (
            config.for_short_items(width) if width < config.shingle_words else config
        )
        item_ids, texts = (group[name].combine_chunks() for name in ("item_id", "text"))
        store.put(
            f"{width}-{shard}", BenchmarkIndex(item_ids, texts, shard_config, weights)
        )
        return group.select(["width"])[:1]

    shards = (
        _assign_shards(items, config)
        .groupBy("width", "shard")
        .applyInArrow(write_shard, "width long")
    )
    return StoredBenchmark(
        store, dict(shards.groupBy("width").count().collect()), weights
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame | StoredBenchmark,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add ``matches``: the ``benchmark`` items (``item_id``, ``text``) found anywhere in each text.

    Each match has the ``item_id`` and the zero-based ``first_word``, ``n_words`` and ``similarity``
    of the most similar passage; ties go to the earliest. Verbatim copies are always found, even of
    single-word items. Null or empty documents and items never match, and either table may be empty.
    All rows and other columns of ``docs`` are preserved; an existing ``matches`` column is
    overwritten. Each text is processed whole and needs about 15 times its size in memory.
    """
    if isinstance(benchmark, DataFrame):
        benchmark = index_benchmark(benchmark, config)
    return docs.withColumn(
        "matches", tasks.apply_text_udf(benchmark.matches, MATCHES_SCHEMA)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame | StoredBenchmark,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_items`` finds no match."""
    with_matches = find_benchmark_items(frames.pack_rows(docs), benchmark, config)
    return frames.unpack_rows(with_matches.where(size("matches") == 0))


def _assign_shards(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Assign each item a shingle ``width`` and ``shard``, grouping by length to share windows."""
    min_load = ceil(config.index_words / config.index_items)
    capacity = config.index_words
    load = f"least(greatest(n_words, {min_load}), {capacity})"
    items = items.selectExpr("*", f"least(n_words, {config.shingle_words}) AS width")
    order = ["n_words", "item_id", "text"]
    is_skewed = has_large_group(items, ["width"])
    with_offsets = with_running_aggregates(
        items, ["width"], order, sliced=is_skewed, before=sum_before(load)
    )
    return with_offsets.selectExpr(
        "item_id", "text", "width", f"before DIV {capacity} AS shard"
    )


def _compute_shingle_weights(items: DataFrame, config: MatchConfig) -> ShardedWeights:
    """Count items per shingle and store weights for shingles that occur in multiple items."""
    spark = items.sparkSession
    store = SharedObjectStore(frames.new_shared_uri(spark, "shingle-weights"))

    def extract_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"key": shingle_keys(batch["text"], config.shingle_words)}
        )

    def write_shard(group: pa.Table) -> pa.Table:
        keys_and_counts = (
            group[name].drop_null().to_numpy() for name in ("key", "count")
        )
        store.put(group["shard"][0].as_py(), ShingleWeights(*keys_and_counts))
        return group.select(["shard"])[:1]

    counts = tasks.map_pieces(items, extract_keys, "key bigint").groupBy("key").count()
    shared = frames.materialize(counts.where(col("count") > 1), "shared-shingles")
    if n_shards := ceil(shared.count() / config.index_words):
        # Add a null-key placeholder row per shard so that empty shards are written too.
        placeholders = spark.range(n_shards).toDF("shard")
        shards = union_by_name(
            [shared.withColumn("shard", col("key") % n_shards), placeholders]
        )
        frames.materialize(
            shards.groupBy("shard").applyInArrow(write_shard, "shard long"),
            "weight-shards",
        )
    return ShardedWeights(n_shards, store.get)
