"""Joins for data with skewed join keys.

A salted join splits a key's rows into salt buckets by hashing a ``spread_by`` expression, and
replicates the other side once per bucket. ``join_salted`` salts every key, which needs no extra
pass and works well when the other side is small. ``join_hot_salted`` counts rows first and salts
only the hot keys, and ``join_tiled`` salts both sides. None forces a broadcast of either input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns
from chalkline.session import (
    min_parallel_tasks,
    join_salts,
    max_group_rows,
    shuffle_partitions,
    partitions_for_rows,
)

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

_MIN_ROWS_PER_PART = 1000
_MIN_TILE_SIDE = 100
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_salted(
    rows: DataFrame,
    summary: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Salt every key to join ``rows`` to a much smaller ``summary`` that still grows with the data.

    Salting also forces a separate shuffle on both sides. Adaptive query execution needs that to
    split a skewed partition further, and a summary that was just grouped by the same key would not
    otherwise be reshuffled.
    """
    n_salts = str(join_salts(rows.sparkSession))
    return _join_on_salt(
        _add_salt(rows, spread_by, n_salts), summary, key, n_salts, how
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` of the hottest keys with the number of salts each one needs."""
    spark = rows.sparkSession
    rows_per_salt = min(_MIN_ROWS_PER_PART, max_group_rows(spark))
    n_salts = f"least(ceil(_size / {rows_per_salt}), {shuffle_partitions(spark)})"
    key_counts = (
        rows.groupBy(*key)
        .agg(*agg_columns(_size="count(*)"))
        .where(f"_size > {rows_per_salt}")
    )
    # Break ties by key so that both sides of a join see the same keys, even on a retry.
    hot_keys = key_counts.orderBy("_size", *key, ascending=False).limit(MAX_HOT_KEYS)
    return hot_keys.selectExpr(*key, f"CAST({n_salts} AS INT) AS _parts")


def join_hot_salted(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    fans_out: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Salt only the hot keys to join skewed ``rows`` to a table too large to replicate in full.

    Finding the hot keys takes an extra scan of ``rows``. If a smaller table has the same hot keys,
    pass its ``find_hot_keys`` result as ``hot``; it may cover a subset of the key columns. Spark
    sizes tasks by their input, so set ``fans_out`` to prevent partition coalescing when the join
    outputs far more rows than it reads. Set ``distinct`` to deduplicate ``rows`` without an extra
    shuffle.
    """
    spark = rows.sparkSession
    n_rows = rows.count() if distinct else 0
    hot = (find_hot_keys(rows, key) if hot is None else hot).hint("broadcast")
    rows, other = (side.join(hot, hot.columns[:-1], "left") for side in (rows, other))
    n_salts = "coalesce(_parts, 1)"
    salted = _add_salt(rows, spread_by, n_salts)
    if distinct:
        n_partitions = max(
            partitions_for_rows(spark, n_rows), min_parallel_tasks(spark)
        )
        salted = salted.repartition(n_partitions, *key, "_salt").distinct()
    if fans_out:
        salted = salted.repartition(shuffle_partitions(spark), *key, "_salt")
    return _join_on_salt(salted, other, key, n_salts, how).drop("_parts")


def join_tiled(
    left: DataFrame, right: DataFrame, key: Sequence[str], *, spread_by: tuple[str, str]
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    The cross product of each hot key is split into a grid of square tiles, and each input row is
    replicated across one grid row or column. ``spread_by`` gives the left and right expressions
    that distinguish rows with the same key.
    """
    n_partitions = shuffle_partitions(left.sparkSession)
    key_counts = [left.groupBy(*key).agg(*agg_columns(_n_left="count(*)"))]
    key_counts.append(right.groupBy(*key).agg(*agg_columns(_n_right="count(*)")))
    pair_counts = (
        key_counts[0]
        .join(key_counts[1], list(key))
        .selectExpr("*", "DOUBLE(_n_left) * _n_right AS _n")
    )
    hot_keys = pair_counts.where(f"_n > {_MIN_TILE_SIDE**2}").orderBy(
        "_n", *key, ascending=False
    )
    # Use several tiles per partition to smooth out uneven hash distribution.
    n_tiles = 8 * n_partitions
    tile_side = f"greatest({_MIN_TILE_SIDE}, sqrt(_n / {n_tiles}), (_n_left + _n_right) / {n_tiles})"
    grid = hot_keys.limit(MAX_HOT_KEYS).selectExpr(
        *key,
        *(
            f"INT(ceil(_n_{side} / {tile_side})) AS _{side}_parts"
            for side in ("left", "right")
        ),
    )

    def assign_tiles(
        rows: DataFrame, side: str, other: str, salt_source: str
    ) -> DataFrame:
        replicated = rows.join(grid.hint("broadcast"), list(key), "left").selectExpr(
            "* EXCEPT (_left_parts, _right_parts)",
            f"INT(pmod(xxhash64({salt_source}), coalesce(_{side}_parts, 1))) AS _{side}",
            f"explode(sequence(0, coalesce(_{other}_parts, 1) - 1)) AS _{other}",
        )
        return replicated.repartition(n_partitions, *key, "_left", "_right")

    left = assign_tiles(left, "left", "right", spread_by[0])
    right = assign_tiles(right, "right", "left", spread_by[1])
    return left.join(right, [*key, "_left", "_right"]).drop("_left", "_right")


def _add_salt(rows: DataFrame, spread_by: str, n_salts: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"CAST(pmod(xxhash64({spread_by}), {n_salts}) AS INT) AS _salt"
    )


def _join_on_salt(
    salted: DataFrame, other: DataFrame, key: Sequence[str], n_salts: str, how: str
) -> DataFrame:
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"a salted {how} join would repeat the other side's unmatched rows"
        )
    replicated = other.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt")
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
