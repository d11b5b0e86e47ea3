"""Deduplication of numbered rows that shuffles only candidate duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns
from chalkline.operators.rows import repartition_by_size
from chalkline.operators.sieve import split_by_bloom_filter
from chalkline.sources.workspace import materialize_parquet, materialize


def deduplicate_rows(
    df: DataFrame, group_keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the distinct rows of a table whose integer ``position_col`` rarely repeats within a group.

    Each block of 64 positions is aggregated into a bitmap and a row count. Only blocks with more
    rows than set bits can contain duplicates, so only their rows need to be compared. ``df`` is
    materialized once, eagerly.
    """
    block_keys = [*group_keys, "_block"]
    bitmask = f"shiftleft(1L, INT({position_col} & 63))"
    df = materialize_parquet(df, "numbered-rows")
    df = df.selectExpr("*", f"shiftright({position_col}, 6) AS _block")
    aggregates = agg_columns(
        _n_rows="count(*)", _n_positions=f"coalesce(bit_count(bit_or({bitmask})), 0)"
    )
    candidate_blocks = materialize(
        df.groupBy(*block_keys).agg(*aggregates).where("_n_rows > _n_positions")
    )
    (n_candidates,) = candidate_blocks.selectExpr("coalesce(sum(_n_rows), 0)").first()
    candidates, unique = split_by_bloom_filter(df, candidate_blocks, block_keys)
    return unique.unionByName(
        repartition_by_size(candidates, block_keys, n_candidates).distinct()
    ).drop("_block")
