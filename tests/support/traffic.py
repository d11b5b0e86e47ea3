"""Helpers for inspecting the rows a job shuffles or holds in memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from chalkline.session import TASK_ROWS


@contextmanager
def calls_of(spark: SparkSession, method: str) -> Iterator[list[tuple]]:
    """Spy on a DataFrame method, recording each call in the context as ``(df, *args)``."""
    df_class, calls = type(spark.range(0)), []
    original_method = getattr(df_class, method)

    def record_call(*args, **kwargs):
        calls.append(args)
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, method, record_call)
        yield calls


def get_left_join_input_counts(join_calls: list[tuple], *key_columns: str) -> list[int]:
    """Return the left-side row count of each join whose join key includes ``key_columns``."""
    return [
        left_df.count()
        for left_df, _, on, *_ in join_calls
        if set(key_columns) <= set(on)
    ]


def with_rows_per_task(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a new session configured to target ``n_rows`` rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, n_rows)
    return session


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.selectExpr("spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())
