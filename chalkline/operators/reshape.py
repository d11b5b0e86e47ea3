"""Column selection and reordering, and reshaping between wide and long formats."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, quoted


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a case-insensitive match for the regex ``pattern``."""
    return [
        column for column in df.columns if re.search(pattern, column, re.IGNORECASE)
    ]


def relocate(df: DataFrame, columns: Sequence[str], *, after: str) -> DataFrame:
    """Move ``columns`` so that they immediately follow the column ``after``."""
    other_columns = [column for column in df.columns if column not in columns]
    insert_at = other_columns.index(after) + 1
    return df.selectExpr(
        *map(quoted, [*other_columns[:insert_at], *columns, *other_columns[insert_at:]])
    )


def unpivot(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, including nulls, with ``item`` and ``item_ord``.

    Unlike ``DataFrame.unpivot``, this records the column order, which is later used to break ties.
    """
    exploded = df.selectExpr(
        *key, f"posexplode({array(map(quoted, columns))}) AS (_place, _cell)"
    )
    output_exprs = {
        "item": f"{literal(list(columns))}[_place]",
        "item_ord": "_place + 1",
        value_column: "_cell",
    }
    return exploded.selectExpr(*key, *alias_exprs(**output_exprs))


def pivot_means(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    *,
    by: str,
    choices: Sequence[Any],
    name: str,
) -> DataFrame:
    """Pivot on ``by``, averaging ``value`` into one column per choice, named by the template ``name``.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    mean_exprs = {
        name.format(c): f"avg({value}) FILTER (WHERE {by} = {literal(c)})"
        for c in choices
    }
    return df.groupBy(*key).agg(*agg_columns(**mean_exprs))
