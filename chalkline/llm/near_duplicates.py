"""Near-duplicate detection using SimHash, a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Each
fingerprint is indexed by (position, byte), the posting lists are scanned to count matching bytes
per pair, and the Hamming distance is computed only for pairs that reach that threshold.

With a single index, each posting list would hold 1/256 of the corpus. The distinct fingerprints are
therefore assigned to bounded-size shards, such that every near-duplicate pair shares a shard, and
each shard is indexed separately. Tasks emit only a spanning forest of the edges they find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from chalkline.functions.sql import agg_columns, recode
from chalkline.llm import arrays, frames, tasks, words
from chalkline.operators.graph import connected_components
from chalkline.operators.kernels import collapse_edges
from chalkline.operators.rows import union_by_name
from chalkline.session import shuffle_partitions

HASH_SEED = 42

_SHARD_KEY = ["mask", "bits"]
_CANDIDATE_BATCH_SIZE = 1 << 20


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full ``text`` value as a signed integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the space-joined shingles, including duplicates. A text with fewer
    than ``shingle_words`` words forms one shingle. Null texts and texts with no words hash to 0.
    """
    return tasks.apply_text_udf(
        partial(simhashes, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near-duplicate documents.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Returns
    one row per input row, with ``doc_id``, the text's ``digest``, ``fingerprint``, ``component_id``
    (the smallest id in the component) and ``is_first`` (whether the row sorts first in it).

    Null and empty texts are duplicates of each other. Rows with a null id are matched normally but
    sort last, and identical rows all get the same ``is_first`` value. ``shard_size`` bounds the size
    of each index and does not affect the result. Empty input gives empty output, and other columns
    are ignored. Each text is processed whole, which takes about 15 times its size in memory.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("fingerprints over 7 bits apart need not share a byte")
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints = frames.materialize(
        docs.select("doc_id", frames.text_digest(), fingerprint_col), "fingerprints"
    )
    sort_key = "struct(doc_id IS NULL AS is_nameless, doc_id, digest)"
    exact_groups = fingerprints.groupBy("fingerprint").agg(
        *agg_columns(first=f"min({sort_key})", size="count(*)")
    )
    exact_groups = frames.materialize(exact_groups, "classes")

    edges = find_spanning_edges(
        exact_groups.select("fingerprint"), max_distance, shard_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = frames.materialize(
        components.join(exact_groups, "fingerprint"), "linked"
    )
    representatives = components.groupBy("component").agg(
        *agg_columns(first="min(first)")
    )
    representatives = frames.materialize(representatives, "leaders")
    components = frames.look_up(
        components.drop("first"),
        representatives,
        ["component"],
        spread_by="fingerprint",
    )
    # Most documents are singletons and need no row in the lookup table.
    groups = union_by_name([exact_groups.where("size > 1"), components]).groupBy(
        "fingerprint"
    )
    groups = frames.materialize(groups.agg(*agg_columns(first="min(first)")), "groups")
    grouped = frames.look_up(
        fingerprints, groups, ["fingerprint"], spread_by="doc_id", how="left"
    )
    return grouped.selectExpr(
        "doc_id",
        "digest",
        "fingerprint",
        "coalesce(first.doc_id, doc_id) AS component_id",
        f"first IS NULL OR first = {sort_key} AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each ``group_near_duplicates`` group as is."""
    grouped = group_near_duplicates(docs, shingle_words, max_distance)
    row_counts = grouped.groupBy("doc_id", "digest", "is_first").count()
    duplicates = frames.materialize(
        row_counts.where("NOT is_first OR count > 1"), "copies"
    )
    unique_docs = frames.filter_documents(docs, duplicates, "left_anti")
    repeated_keys = duplicates.where("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = frames.filter_documents(docs, repeated_keys, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each near-duplicate component of distinct fingerprints.

    If the bits are split into ``max_distance + 1`` bands, a near-duplicate pair matches exactly in
    at least one. Each fingerprint is therefore assigned to one shard per band, keyed by the band's
    ``mask`` and the masked ``bits``. Oversized shards, such as those with many near-duplicates, are
    split recursively on their remaining bits.
    """
    spark = fingerprints.sparkSession
    pending, masks, shards = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        refined_masks = recode(
            "mask", {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        )
        sharded = pending.selectExpr(
            "fingerprint", f"explode(CAST({refined_masks} AS ARRAY<BIGINT>)) AS mask"
        )
        sharded = sharded.selectExpr(
            "mask", "fingerprint & mask AS bits", "fingerprint"
        )
        if shards:
            sharded = frames.materialize(sharded.distinct(), "crowded-members")
        # A shard with few unmasked bits cannot contain many distinct fingerprints.
        is_oversized = f"count > {shard_size} AND bit_count(~mask) > {max_distance}"
        oversized = (
            sharded.groupBy(*_SHARD_KEY).count().where(is_oversized).drop("count")
        )
        oversized = frames.materialize(oversized, "crowded-shards")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            join_oversized = partial(
                frames.look_up, sharded, oversized, _SHARD_KEY, spread_by="fingerprint"
            )
            pending = join_oversized(how="left_semi")
            sharded = join_oversized(how="left_anti")
        shards.append(sharded)
    members = reduce(DataFrame.unionByName, shards).repartition(
        shuffle_partitions(spark), *_SHARD_KEY
    )
    search = partial(_search_shards, max_distance=max_distance)
    forest = members.sortWithinPartitions(*_SHARD_KEY).mapInArrow(
        search, "node bigint, parent bigint"
    )
    return forest.toDF("a", "b")


def find_near_pairs(
    fingerprints: np.ndarray,
    masks: np.ndarray,
    shard_ids: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all same-shard pairs within ``max_distance`` bits.

    ``shard_ids`` gives each fingerprint's shard. Bytes fully covered by the shard's mask are equal
    across the shard, so they count as matches without being indexed.
    """
    is_implied = masks.view(np.uint8).reshape(-1, 8) == 0xFF
    # Keep implied matches below the threshold, or a near-duplicate pair might share no posting list.
    is_implied &= np.cumsum(is_implied, axis=1) < 8 - max_distance
    min_matches = 8 - max_distance - is_implied.sum(axis=1)
    row_idx, byte_idx = np.nonzero(~is_implied)
    index_keys = (shard_ids[row_idx] * 8 + byte_idx) * 256 + fingerprints.view(
        np.uint8
    )[row_idx * 8 + byte_idx]

    order = np.argsort(index_keys, kind="stable")
    postings = row_idx[order]
    posting_offsets = arrays.run_offsets(index_keys[order])
    scan_starts, scan_lengths = np.zeros((2, len(order)), np.int64)
    scan_starts[order] = np.arange(1, len(order) + 1)
    scan_lengths[order] = (
        np.repeat(posting_offsets[1:], np.diff(posting_offsets)) - scan_starts[order]
    )

    entry_offsets = arrays.lengths_to_offsets(8 - is_implied.sum(axis=1))
    for rows in arrays.bounded_slices(
        arrays.lengths_to_offsets(scan_lengths)[entry_offsets], _CANDIDATE_BATCH_SIZE
    ):
        entries = slice(entry_offsets[rows.start], entry_offsets[rows.stop])
        matched_rows = postings[
            arrays.concat_ranges(scan_starts[entries], scan_lengths[entries])
        ]
        pair_keys = (
            np.repeat(row_idx[entries], scan_lengths[entries]) * len(fingerprints)
            + matched_rows
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = match_counts >= min_matches[left]
        left = left[is_candidate]
        right = right[is_candidate]
        is_near = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_near], right[is_near]


def simhashes(texts: pa.Array, shingle_words: int = 3) -> pa.Array:
    """Compute the SimHash of each text, as described in ``fingerprint``."""
    tokens = words.split_on_whitespace(texts)
    data, byte_offsets = arrays.utf8_buffers(
        pc.binary_replace_slice(tokens.strings(), 0, 0, " ")
    )
    n_words = np.diff(tokens.offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = arrays.concat_ranges(tokens.offsets[:-1], n_shingles)
    starts = byte_offsets[first_words] + 1
    ends = byte_offsets[first_words + np.repeat(width, n_shingles)]
    shingles = map(data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(first_words)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    offsets = arrays.lengths_to_offsets(n_shingles)
    for bit in map(np.uint64, range(32)):
        # Count two bit positions at once, one in each 32-bit half of a uint64.
        counts = arrays.segment_sums(
            hashes >> bit & np.uint64(1 << 32 | 1), offsets
        ).view(np.uint32)
        is_majority = counts > np.repeat(n_shingles // 2, 2)
        fingerprints |= is_majority.astype(np.uint32).view(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits evenly into bands and return ``mask | band`` for each, as signed ints."""
    unset_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    )
    return [
        mask | int(band.sum().view(np.int64))
        for band in np.array_split(unset_bits, n_bands)
    ]


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in tasks.rebatch_by_key(batches, _SHARD_KEY):
        masks, bits, fingerprints = (
            batch[name].to_numpy() for name in (*_SHARD_KEY, "fingerprint")
        )
        shard_ids = arrays.segment_ids(arrays.run_offsets(masks, bits))
        forest = []
        for left, right in find_near_pairs(
            fingerprints, masks, shard_ids, max_distance
        ):
            edges = pa.record_batch(
                {"node": fingerprints[left], "parent": fingerprints[right]}
            )
            forest = list(collapse_edges(iter([*forest, edges])))
        yield from forest
