"""Count a corpus's n-grams for Kneser-Ney smoothing and store them as sorted hash arrays.

Orders are counted from highest to lowest. N-grams are pre-aggregated map-side, then shuffled in
compressed blocks to a *group* of a few shards. Each group's reducer splits it into shards, writes
their files and derives the input for the next lower order. Each task's fan-out is capped, so blocks
do not shrink as the corpus grows; if there are more groups, intermediate stages repartition them.

An n-gram is sharded by its shortest suffix that contains a rare word, or by the whole n-gram if
there is none. Frequent words and phrases therefore cause no skew, and most suffixes belong to the
shard that produced them and need no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from chalkline.llm import arrays, frames, tasks, words
from chalkline.llm.hash_arrays import write_hash_array
from chalkline.operators.rows import union_by_name
from chalkline.session import shuffle_partitions
from chalkline.sources.task_files import new_file, open_file
from chalkline.sources.workspace import scratch_folder

START, END = 0, 1

# The measures stored per n-gram. ``count`` is the raw count at the highest order and the number of
# distinct preceding words at lower orders. The rest describe the n-gram as a context: the ``total``
# count of its continuations, that total minus the number of continuations (``surplus``), and how
# many continuations have a count of two (``twos``) or above two (``more``).
MEASURES = ("occurrences", "count", "total", "surplus", "twos", "more")

# Stored hashes ignore the lowest bits, which lookups use to encode the shard within its group.
SHARDS_PER_GROUP = 16

_NGRAM_BATCH_SIZE = 1 << 19
_NGRAMS_PER_CACHE_BLOCK = 1 << 14
_SLOT_BITS = 17
_BLOCKS_SCHEMA = "shard int, block binary, summary array<bigint>"
_SUMMARY_FIELDS = (
    "ones",
    "twos",
    "threes",
    "fours",
    "n_grams",
    "total",
    "occurrences",
    "n_bytes",
)
_ESCAPE = (1 << 24) - 1
_OOV_FLAG = np.uint64(1 << 63)


@dataclass(frozen=True)
class TokenEncoder:
    """Encodes texts as token ids: small, compressible ids for frequent words, otherwise hashes."""

    frequent: arrays.IntMap
    order: int

    def tape(self, texts: pa.Array) -> np.ndarray:
        """Encode all texts as one flat token array.

        Each text is preceded by ``order - 1`` ``START`` tokens and followed by one ``END``.
        """
        tokenized = words.split_on_whitespace(texts)
        keys = _word_keys(tokenized)
        vocab_ids = self.frequent.get(keys)
        text_ends = tokenized.offsets[1:] + self.order * np.arange(1, len(texts) + 1)
        token_ids = np.full(len(keys) + self.order * len(texts), START, np.uint64)
        token_ids[text_ends - 1] = END
        n_words = np.diff(tokenized.offsets)
        token_ids[arrays.concat_ranges(text_ends - 1 - n_words, n_words)] = np.where(
            vocab_ids < 0, keys.view(np.uint64) | _OOV_FLAG, vocab_ids.view(np.uint64)
        )
        return token_ids


@dataclass(frozen=True)
class NgramCounts:
    """Storage layout of the counts. ``summaries[n - 1]`` holds the totals of order ``n`` by name.

    A token with an id above ``last_common`` is too rare to fill a quarter of a shard. The
    ``endings_folder`` holds temporary suffix blocks and exists only during counting.
    """

    tokens: TokenEncoder
    folder: str
    n_shards: int
    last_common: int
    max_fan_out: int = 512
    summaries: tuple[dict[str, int], ...] = ()
    endings_folder: str | None = None

    def path(self, order: int, shard: int) -> str:
        """Return the path of a shard's file."""
        return f"{self.folder}/{order}-grams/{shard}.arrow"

    def endings_path(self, order: int, shard: int) -> str:
        """Return the path of the shard-local suffix block written by the next higher order."""
        return f"{self.endings_folder}/{order}/{shard}.block"

    @property
    def group_shards(self) -> int:
        """Number of consecutive shards per group; lower for small models, to keep parallelism."""
        return min(SHARDS_PER_GROUP, ceil(sqrt(self.n_shards) / 3))

    def strides(self) -> list[int]:
        """Return the number of shards a block may span at each shuffle stage, down to one group."""
        n_groups = [ceil(self.n_shards / self.group_shards / self.max_fan_out)]
        while n_groups[-1] > 1:
            n_groups.append(ceil(n_groups[-1] / self.max_fan_out))
        return [n * self.group_shards for n in n_groups]

    def shards_of(self, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram. ``ngrams`` has one n-gram per column."""
        shard_keys = hashes.copy()
        for start in range(1, len(ngrams)):
            rare_idx = np.flatnonzero(ngrams[start] > self.last_common)
            shard_keys[rare_idx] = arrays.chain_hash(
                row[rare_idx] for row in ngrams[start:]
            )
        return self._shards_at(shard_keys)

    def windows(self, token_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram hashes and shards of each order, derived from the previous order's."""
        is_rare = has_rare = token_ids > self.last_common
        hashes = arrays.chain_hash([token_ids])
        shards = self._shards_at(hashes)
        yield hashes, shards
        for n in range(2, self.tokens.order + 1):
            hashes = arrays.chain_hash([token_ids[n - 1 :]], hashes[:-1])
            shards = np.where(has_rare[1:], shards[1:], self._shards_at(hashes))
            has_rare = has_rare[1:] | is_rare[: len(hashes)]
            yield hashes, shards

    def counted_piece(self, texts: pa.Array) -> pa.RecordBatch:
        """Pre-aggregate the texts' highest-order n-grams and partition them into shuffle blocks."""
        token_ids = self.tokens.tape(texts)
        order = self.tokens.order
        *_, (hashes, shards) = self.windows(token_ids)
        valid_starts = np.flatnonzero(token_ids[order - 1 :] != START)
        retained_idx, inverse = partially_deduplicate(hashes.take(valid_starts))
        starts = valid_starts.take(retained_idx)
        counts = np.bincount(inverse).view(np.uint64)
        matrix = np.stack(
            [*(token_ids[offset:].take(starts) for offset in range(order)), counts]
        )
        return _blocks_to_batch(
            _partition_into_blocks(matrix, shards.take(starts), self.strides()[0])
        )

    def _shards_at(self, shard_keys: np.ndarray) -> np.ndarray:
        """Return the keys modulo ``n_shards``, using division, which is faster in NumPy."""
        return (shard_keys - shard_keys // self.n_shards * self.n_shards).astype(
            np.uint32
        )


def count_ngrams(
    docs: DataFrame,
    folder: str,
    order: int,
    tokens_per_shard: int,
    listed_words: int = 500_000,
    max_fan_out: int = 512,
) -> NgramCounts:
    """Count all n-grams up to ``order`` in the ``text`` column and write them to ``folder``.

    ``folder`` must be an unused path on shared storage. Nothing is pruned. The last three
    parameters affect only performance.
    """
    spark = docs.sparkSession
    texts = docs.select(tasks.sanitize_text().alias("text"))
    vocabulary, n_tokens = _build_vocabulary(texts, listed_words)
    n_shards = max(1, ceil(n_tokens / tokens_per_shard))
    last_common = (
        END + 4 * n_shards if 4 * n_shards <= listed_words else np.iinfo(np.uint64).max
    )
    counts = NgramCounts(
        TokenEncoder(vocabulary, order), folder, n_shards, last_common, max_fan_out
    )
    with scratch_folder(spark, "ngram-endings") as suffix_folder:
        summaries = _write_orders(texts, replace(counts, endings_folder=suffix_folder))
    return replace(counts, summaries=summaries)


def _write_orders(texts: DataFrame, counts: NgramCounts) -> tuple[dict[str, int], ...]:
    """Write the shard files of every order, highest first, and return each order's summary."""
    spark = texts.sparkSession
    n_shards = counts.n_shards
    counts_bc = tasks.broadcast_model(spark, counts)

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield counts_bc.value.counted_piece(batch["text"])

    def combine(
        n: int, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _blocks_to_batch,
            _combine_and_repartition(counts_bc.value, n, batches, stride),
        )

    def reduce_group(
        n: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _reduce_group(counts_bc.value, n, batches)

    blocks = tasks.map_pieces(texts, count_batch, _BLOCKS_SCHEMA)
    summaries = []
    # One placeholder row per group, with no block, ensures that every shard's file is written.
    placeholders = spark.range(0, n_shards, counts.group_shards).selectExpr(
        "INT(id) AS shard"
    )
    n_groups = ceil(n_shards / counts.group_shards)
    group_id = expr(f"INT(shard DIV {counts.group_shards})")
    # A combiner need not see all blocks for its shards, so salt the key to spread them over tasks.
    salt = spark_partition_id() % ceil(shuffle_partitions(spark) / counts.max_fan_out)
    for n in range(counts.tokens.order, 0, -1):
        for stride in counts.strides()[1:]:
            shuffled = blocks.repartition("shard", salt).sortWithinPartitions("shard")
            blocks = shuffled.mapInArrow(partial(combine, n, stride), _BLOCKS_SCHEMA)
        groups = union_by_name([blocks, placeholders]).repartitionById(
            n_groups, group_id
        )
        reduced = groups.mapInArrow(partial(reduce_group, n), _BLOCKS_SCHEMA)
        blocks = frames.materialize(reduced, f"{n}-gram-counts")
        sums = [
            F.sum(col("summary")[i]).alias(name)
            for i, name in enumerate(_SUMMARY_FIELDS)
        ]
        summaries.insert(0, blocks.agg(*sums).first().asDict())
    counts_bc.unpersist()
    return tuple(summaries)


def partially_deduplicate(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop most duplicate hashes; return the retained indices and the inverse mapping onto them.

    The last hash written to each slot of a small table represents its duplicates. This needs no
    sort and fits in the CPU cache, yet on average leaves only a few copies of even the most
    frequent hash. Slots depend on the whole input, so collisions do not persist across calls.
    """
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slots = (hashes * (hashes.sum() | 1) >> 64 - _SLOT_BITS).view(np.int64)
    indices = np.arange(len(hashes), dtype=np.uint32)
    table = np.zeros(1 << _SLOT_BITS, np.uint32)
    table[slots] = indices
    canonical = np.where(
        hashes.take(table).take(slots) == hashes, table.take(slots), indices
    )
    retained_idx = np.flatnonzero(canonical == indices)
    inverse = np.empty(len(hashes), np.uint32)
    inverse[retained_idx] = indices[: len(retained_idx)]
    return retained_idx, inverse.take(canonical)


def pack(matrix: np.ndarray, *, ascending: bool = True) -> bytes:
    """Compress a matrix of mostly small unsigned integers.

    ``ascending`` delta-encodes the first row, which helps when that row is mostly sorted.
    """
    clipped = np.minimum(matrix, _ESCAPE).astype("<u4", order="C")
    overflow = matrix[clipped == _ESCAPE]
    if ascending:
        clipped[0, 1:] = np.diff(clipped[0]) & _ESCAPE
    byte_planes = np.stack(
        [(clipped >> shift).astype(np.uint8) for shift in (0, 8, 16)]
    ).ravel()
    header = np.array([*matrix.shape, len(overflow)], "<u4").tobytes()
    return header + overflow.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(block: bytes, *, ascending: bool = True) -> np.ndarray:
    """Decompress a block written by ``pack`` into the original matrix."""
    *shape, n_overflow = np.frombuffer(block, "<u4", 3).tolist()
    byte_planes = pa.decompress(
        block[12 + 8 * n_overflow :], 3 * shape[0] * shape[1], "zstd"
    )
    low, middle, high = (
        np.frombuffer(byte_planes, np.uint8).reshape(3, *shape).astype(np.uint32)
    )
    clipped = low | middle << 8 | high << 16
    if ascending:
        clipped[0] = np.cumsum(clipped[0]) & _ESCAPE
    matrix = clipped.astype(np.uint64)
    matrix[clipped == _ESCAPE] = np.frombuffer(block, "<u8", n_overflow, offset=12)
    return matrix


def _word_keys(tokenized: words.Words) -> np.ndarray:
    return (tokenized.hashes() >> np.uint64(1)).view(np.int64)


def _build_vocabulary(texts: DataFrame, listed_words: int) -> tuple[arrays.IntMap, int]:
    """Return a map from the most frequent words to small ids, and the total token count."""

    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenized = words.split_on_whitespace(batch["text"])
        keys, counts = np.unique(_word_keys(tokenized), return_counts=True)
        yield pa.record_batch({"key": keys[counts > 1], "n": counts[counts > 1]})
        yield pa.record_batch({"key": [-1], "n": [counts.sum() + len(batch)]})

    by_key = tasks.map_pieces(texts, count_words, "key bigint, n bigint").groupBy("key")
    # A few thousand frequency buckets are precise enough to select the top words without a sort.
    bucketed = frames.materialize(
        by_key.agg(F.sum("n").alias("n")), "word-counts"
    ).selectExpr("*", "16 * floor(32 * log2(n)) + (key & 15) AS grade")
    sizes = (
        bucketed.groupBy("grade").count().toArrow().sort_by([("grade", "descending")])
    )
    top_buckets = sizes["grade"].to_numpy()[
        np.cumsum(sizes["count"].to_numpy()) <= listed_words
    ]
    top = (
        bucketed.where(col("grade") >= int(top_buckets[-1:].sum()))
        .select("key", "n")
        .toArrow()
    )
    keys, counts = (
        c.to_numpy() for c in top.sort_by([("n", "descending"), ("key", "ascending")])
    )
    return arrays.IntMap(keys[1:], range(END + 1, END + len(keys))), int(
        counts[:1].sum()
    )


def _partition_into_blocks(
    matrix: np.ndarray, shards: np.ndarray, stride: int
) -> dict[int, bytes]:
    """Pack the columns of ``matrix`` into one block per ``stride`` shards, keyed by first shard."""
    first_words = np.minimum(matrix[0], _ESCAPE) << np.uint64(40)
    return {
        block_id
        * stride: pack(
            matrix.take(idx[arrays.argsort_hashes(first_words[idx])], axis=1)
        )
        for block_id, idx in arrays.indices_by_value(shards // stride)
    }


def _build_shuffle_batch(
    counts: NgramCounts, n: int, matrix: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    """Build the first-stage shuffle blocks for ``matrix``, whose first ``n`` rows hold n-grams."""
    return _blocks_to_batch(
        _partition_into_blocks(
            matrix, counts.shards_of(matrix[:n], hashes), counts.strides()[0]
        )
    )


def _read_shuffle_blocks(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[np.ndarray]:
    """Unpack the blocks and concatenate them into matrices of about ``target_size`` columns."""
    blocks = (
        unpack(block.as_py())
        for batch in batches
        for block in batch["block"].drop_null()
    )
    for first_block in blocks:
        buffer = [first_block]
        n_buffered = first_block.shape[1]
        while (
            n_buffered < target_size and (next_block := next(blocks, None)) is not None
        ):
            buffer.append(next_block)
            n_buffered += next_block.shape[1]
        yield np.hstack(buffer)


def _combine_and_repartition(
    counts: NgramCounts, n: int, batches: Iterable[pa.RecordBatch], stride: int
) -> Iterator[dict[int, bytes]]:
    """Aggregate incoming n-grams in bounded chunks and repartition them at a finer stride."""
    for chunk in _read_shuffle_blocks(batches, _NGRAM_BATCH_SIZE):
        hashes, matrix = _sum_by_ngram(chunk, n)
        yield _partition_into_blocks(
            matrix, counts.shards_of(matrix[:n], hashes), stride
        )


def _blocks_to_batch(
    blocks: dict[int, bytes], summary: list[int] | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(blocks, pa.int32()),
            "block": pa.array(blocks.values(), pa.binary()),
            "summary": pa.array([summary] * len(blocks), pa.list_(pa.int64())),
        }
    )


def _reduce_group(
    counts: NgramCounts, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a group's blocks by shard and reduce each shard, keeping it compressed until needed."""
    first_batch = next(batches)
    by_shard = defaultdict(list)
    first_shard = first_batch["shard"][0].as_py()
    for matrix in _read_shuffle_blocks(
        chain([first_batch], batches), _NGRAMS_PER_CACHE_BLOCK
    ):
        shards = counts.shards_of(matrix[:n], arrays.chain_hash(matrix[:n]))
        for shard, idx in arrays.indices_by_value(shards - first_shard):
            by_shard[first_shard + shard].append(pack(matrix.take(idx, axis=1)))
    for shard in range(
        first_shard, min(first_shard + counts.group_shards, counts.n_shards)
    ):
        yield from _reduce_shard(counts, n, shard, by_shard.pop(shard, []))


def _reduce_shard(
    counts: NgramCounts, n: int, shard: int, blocks: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write one shard of order ``n``; yield its summary and lower-order blocks."""
    is_highest = n == counts.tokens.order
    if not is_highest:
        with open_file(counts.endings_path(n, shard)) as file:
            blocks.append(file.read())
    empty = np.zeros((n + (1 if is_highest else len(MEASURES)), 0), np.uint64)
    hashes, matrix = _sum_by_ngram(
        np.hstack([empty, *map(unpack, filter(None, blocks))]), n
    )
    ngrams, measures = matrix[:n], matrix[n:]
    n_bytes = write_hash_array(
        counts.path(n, shard), hashes - hashes % SHARDS_PER_GROUP, measures
    )

    occurrences = measures[0]
    count = measures[0 if is_highest else 1]
    histogram = np.bincount(np.minimum(count, 5).view(np.int64), minlength=6)
    summary = [
        *histogram[1:5],
        histogram[1:].sum(),
        count.sum(),
        occurrences.sum(),
        n_bytes,
    ]
    yield _blocks_to_batch({shard: None}, [*map(int, summary)])
    if n > 1:
        n_continuations = count if is_highest else measures[2] - measures[3]
        suffixes, hashes = _suffix_contributions(
            ngrams, occurrences, count, n_continuations
        )
        shards = counts.shards_of(suffixes[: n - 1], hashes)
        local_idx = np.flatnonzero(shards == shard)
        remote_idx = np.flatnonzero(shards != shard)
        with new_file(counts.endings_path(n - 1, shard)) as file:
            file.write(
                _partition_into_blocks(
                    suffixes.take(local_idx, axis=1), shards[local_idx], 1
                ).get(shard, b"")
            )
        yield _build_shuffle_batch(
            counts, n - 1, suffixes.take(remote_idx, axis=1), hashes[remote_idx]
        )
        yield _build_shuffle_batch(
            counts, n - 1, *_context_contributions(ngrams, count)
        )


def _suffix_contributions(
    ngrams: np.ndarray,
    occurrences: np.ndarray,
    count: np.ndarray,
    n_continuations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams' contributions to their suffixes' ``MEASURES``, and the suffix hashes.

    This includes ``total``, the number of continuations of all n-grams that share the suffix.
    """
    observed = np.flatnonzero(count)
    measures = [
        occurrences[observed],
        np.ones(len(observed), np.uint64),
        n_continuations[observed],
    ]
    hashes, suffixes = _sum_by_ngram(
        np.stack([*ngrams[1:].take(observed, axis=1), *measures]), len(ngrams) - 1
    )
    return np.pad(suffixes, ((0, 3), (0, 0))), hashes


def _context_contributions(
    ngrams: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams' contributions to their contexts' ``MEASURES``, and the context hashes.

    Only the few repeated n-grams contribute, along with those whose context ends in ``START``.
    Such a context is never a suffix, so it gets its ``total`` here.
    """
    starts_text = ngrams[-2] == START
    contributing = np.flatnonzero((count > 1) | starts_text & (count > 0))
    count, n = count[contributing], len(ngrams) - 1
    measures = [
        count * starts_text[contributing],
        count - np.uint64(1),
        count == 2,
        count > 2,
    ]
    hashes, contexts = _sum_by_ngram(
        np.stack([*ngrams[:-1].take(contributing, axis=1), *measures]), n
    )
    return np.insert(contexts, [n, n], 0, axis=0), hashes


def _sum_by_ngram(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Group columns by the n-gram in the first ``n`` rows and sum their measures.

    Return the sorted distinct hashes and the aggregated matrix.
    """
    hashes = arrays.chain_hash(matrix[:n])
    sort_idx = arrays.argsort_hashes(hashes)
    hashes = hashes.take(sort_idx)
    is_first = np.ones(len(sort_idx), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    first_idx = np.flatnonzero(is_first)
    dup_idx = np.flatnonzero(~is_first)
    summed = matrix.take(sort_idx.take(first_idx), axis=1)
    sources = sort_idx.take(dup_idx)
    targets = dup_idx - np.arange(1, len(dup_idx) + 1)
    for row in range(n, len(matrix)):
        np.add.at(summed[row], targets, matrix[row].take(sources))
    return hashes.take(first_idx), summed
