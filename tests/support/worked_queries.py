"""Helpers for running a registered query on small inputs and checking hand-calculated results."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from chalkline.plans import all_queries
from tests.support.tables import Rows, write_data_folder


def answer(spark: SparkSession, folder: Path, query: str, **tables: Rows) -> DataFrame:
    """Run the named query on the given tables and the default catalog."""
    return all_queries()[query](spark, write_data_folder(folder / query, tables))


def assert_rows(result_df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the space-separated ``columns`` match ``expected``, given in ascending order."""
    actual = result_df.select(columns.split()).orderBy(columns.split()).collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]
