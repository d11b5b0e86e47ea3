"""Row operators for repartitioning, top-N selection, deduplication, validation and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from chalkline.functions.sql import first_matching_label, agg_columns, alias_exprs
from chalkline.operators.joins import join_salted
from chalkline.operators.sieve import split_by_bloom_filter
from chalkline.session import min_parallel_tasks, partitions_for_rows
from chalkline.sources.workspace import materialize


def repartition_by_size(
    df: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``key`` to bound partition sizes before a high-cardinality aggregation.

    Spark runs a partial aggregation in each scan task and sizes that task by compressed bytes, so
    with mostly unique keys it would hold tens of millions of groups without reducing the data. If
    the grouping includes ``key``, the aggregation reuses this shuffle. Triggers a count unless
    ``n_rows`` provides an estimate.
    """
    spark = df.sparkSession
    n_partitions = partitions_for_rows(spark, df.count() if n_rows is None else n_rows)
    return (
        df.repartition(max(n_partitions, min_parallel_tasks(spark)), *key)
        if n_partitions > 1
        else df
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order`` and ranked from 1.

    Spark also applies a small ``row_number`` limit before the shuffle, so a hot key shuffles at
    most ``limit`` rows from each input partition.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.where(f"{rank_column} <= {limit}")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``."""
    return top_per_key(df, key, order, 1, "_place").drop("_place")


def flag_duplicates(
    df: DataFrame, key: Sequence[str], position: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, marking rows whose key also occurs at a lower ``position``.

    Rows with a null in any key column are never flagged.
    """
    non_null_df = df.where(" AND ".join(f"{column} IS NOT NULL" for column in key))
    duplicate_keys = materialize(
        repartition_by_size(non_null_df, key, df.count())
        .groupBy(*key)
        .agg(*agg_columns(_first=f"min({position})", _last=f"max({position})"))
        .where("_first < _last")
    )
    candidates, unmatched = split_by_bloom_filter(df, duplicate_keys, key)
    combined = union_by_name(
        [
            join_salted(
                candidates, duplicate_keys, key, spread_by=position, how="left"
            ),
            unmatched,
        ]
    )
    return combined.selectExpr(
        *df.columns, f"({position} > _first) IS TRUE AS {flag_column}"
    )


def find_invalid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that fail validation, with the first failing rule's label as ``reason``.

    ``rules`` maps each label to a SQL condition that is true for invalid rows.
    """
    return df.selectExpr("*", *alias_exprs(reason=first_matching_label(rules))).where(
        "reason IS NOT NULL"
    )


def distinct_invalid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the deduplicated result of ``find_invalid_rows``."""
    return find_invalid_rows(df, rules).distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
