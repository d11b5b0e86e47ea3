"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.sql import build_standalone_sql
from chalkline.sources.store import StoredTable


def run_duckdb_query(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def expected_table(folder: str, query_name: str) -> pa.Table:
    """Return the result of running the named reference SQL query against a data folder."""
    return run_duckdb_query(folder, build_standalone_sql(query_name))


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, query_name: str
) -> None:
    """Assert that ``result`` matches the output of the named reference SQL query."""
    assert_same_rows(result, expected_table(folder, query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for column in actual.column_names:
        actual_values, expected_values = (
            table[column].to_numpy() for table in (actual, expected)
        )
        actual_nulls, expected_nulls = (
            table[column].is_null().to_numpy() for table in (actual, expected)
        )
        if pa.types.is_floating(actual[column].type):
            matches = np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-12)
        else:
            matches = actual_values == expected_values
        for row_index in np.flatnonzero(~(matches | (actual_nulls & expected_nulls)))[
            :1
        ]:
            rows = [
                table.slice(row_index, 1).to_pylist()[0] for table in (actual, expected)
            ]
            raise AssertionError(
                f"{column} differs:\n  got      {rows[0]}\n  expected {rows[1]}"
            )


def rows_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by key, which must be unique. Only composite keys are tuples."""
    rows = df.collect()
    by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} does not identify the rows"
    return by_key


def read_stored_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read a stored table from a job's output folder."""
    return StoredTable.open(spark, f"{output}/{table}").read()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
