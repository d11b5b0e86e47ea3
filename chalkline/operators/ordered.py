"""Running sums, lag/lead values and exact quantiles within groups of any size.

A window function sorts a whole group in one task, which fails when one section or market holds a
third of the data. These operators first check the size of the largest group. If it is small, they
use plain window functions. Otherwise, the rows are range-partitioned into slices of equal size; the
window runs within each slice, and one summary row per slice carries totals and lag/lead values
across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chalkline.functions.numeric import interpolate
from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.session import max_group_rows, shuffle_partitions
from chalkline.sources.workspace import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates for a window aggregate over an ordered group.

    ``window`` is evaluated within each slice, and again over the per-slice ``summary`` values;
    ``merge`` combines the two results.
    """

    value: str
    window: str
    summary: str = "sum({value})"
    merge: str = "{inside} + {outside}"


def sum_before(value: str) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, defaulting to 0."""
    return RunningAggregate(
        value,
        f"coalesce(sum({{value}}) OVER ({{ascending}} {_PRECEDING_ROWS_FRAME}), 0)",
    )


def sum_after(value: str) -> RunningAggregate:
    """Sum ``value`` over the group's following rows, defaulting to 0."""
    return RunningAggregate(
        value,
        f"coalesce(sum({{value}}) OVER ({{descending}} {_PRECEDING_ROWS_FRAME}), 0)",
    )


def group_sum(value: str) -> RunningAggregate:
    """Sum ``value`` over the whole group."""
    return RunningAggregate(value, "sum({value}) OVER ({whole})", merge="{outside}")


def previous(value: str) -> RunningAggregate:
    """Select the previous non-null ``value`` in the group."""
    return RunningAggregate(
        value,
        "lag({value}) IGNORE NULLS OVER ({ascending})",
        "max_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)",
        "coalesce({inside}, {outside})",
    )


def following(value: str) -> RunningAggregate:
    """Select the next non-null ``value`` in the group."""
    return RunningAggregate(
        value,
        "lead({value}) IGNORE NULLS OVER ({ascending})",
        "min_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)",
        "coalesce({inside}, {outside})",
    )


def has_large_group(df: DataFrame, group: Sequence[str]) -> bool:
    """Check whether any group is too large to sort in one task. Triggers a job to count the rows."""
    group_sizes = df.groupBy(*group).agg(*agg_columns(_size="count(*)"))
    return not group_sizes.where(f"_size > {max_group_rows(df.sparkSession)}").isEmpty()


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    sliced: bool | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of the ``aggregates``, computed within ``group`` in ascending ``order``.

    The ``order`` columns must uniquely identify a row within its group; nulls sort first. Callers
    that can bound the group sizes more cheaply should pass ``sliced``, usually from
    ``has_large_group``. Otherwise the input is materialised and its group sizes are counted here.
    """
    if sliced is None:
        df = materialize(df)
        sliced = has_large_group(df, group)
    values = {name: agg.value for name, agg in aggregates.items()}
    if not sliced:
        return df.selectExpr(
            "*", *alias_exprs(**_windows(aggregates, values, group, order))
        )

    # Range boundaries are sampled, so materialise to shared storage to give both plans the same slices.
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *group, *order
    )
    slices = materialize(partitioned.selectExpr("*", "spark_partition_id() AS _slice"))
    # Wrap the group columns in a struct to make the join to the summaries null-safe.
    slices = slices.selectExpr("*", f"struct({', '.join(group)}) AS _group")
    slice_key = ["_group", "_slice"]

    sort_key = f"struct({', '.join(order)})"
    carry_columns = {name: f"_outside_{name}" for name in aggregates}
    summary_exprs = {
        carry_columns[name]: agg.summary.format(value=agg.value, place=sort_key)
        for name, agg in aggregates.items()
    }
    carry_exprs = _windows(aggregates, carry_columns, ["_group"], ["_slice"])
    cross_slice = slices.groupBy(*slice_key).agg(*agg_columns(**summary_exprs))
    cross_slice = cross_slice.selectExpr(
        *slice_key,
        *alias_exprs(**{carry_columns[name]: carry_exprs[name] for name in aggregates}),
    )

    within_slice = slices.selectExpr(
        "*", *alias_exprs(**_windows(aggregates, values, slice_key, order))
    )
    merge_exprs = {
        name: agg.merge.format(inside=name, outside=carry_columns[name])
        for name, agg in aggregates.items()
    }
    return within_slice.join(cross_slice, slice_key).selectExpr(
        *df.columns, *alias_exprs(**merge_exprs)
    )


def distribution(
    df: DataFrame, group: Sequence[str], value: str, *, sliced: bool | None = None
) -> DataFrame:
    """Build each group's frequency distribution of ``value``, for aggregation with ``quantile``.

    ``n_rows`` is the row count of each distinct value, including null. ``n_lower`` counts the
    group's rows with a lower value, and ``n_values`` counts its rows with a non-null value.
    """
    counts = df.groupBy(*group, value).agg(*agg_columns(n_rows="count(*)"))
    non_null_count = f"IF({value} IS NULL, 0, n_rows)"
    return with_running_aggregates(
        counts,
        group,
        [value],
        sliced=sliced,
        n_lower=sum_before(non_null_count),
        n_values=group_sum(non_null_count),
    )


def quantile(value: str, fraction: float) -> str:
    """Build a SQL aggregate for the exact, interpolated quantile of a ``distribution`` result."""
    position = f"{fraction}D * (n_values - 1)"
    return interpolate(
        f"max({value}) FILTER (WHERE n_lower <= floor({position}))",
        f"max({value}) FILTER (WHERE n_lower <= ceil({position}))",
        f"max({position} - floor({position}))",
    )


def _windows(
    aggregates: dict[str, RunningAggregate],
    values: dict[str, str],
    group: Sequence[str],
    order: Sequence[str],
) -> dict[str, str]:
    partition_by = f"PARTITION BY {', '.join(group)}"
    clauses = {
        "whole": partition_by,
        "ascending": f"{partition_by} ORDER BY {', '.join(order)}",
        "descending": f"{partition_by} ORDER BY {', '.join(f'{column} DESC' for column in order)}",
    }
    return {
        name: agg.window.format(value=values[name], **clauses)
        for name, agg in aggregates.items()
    }
