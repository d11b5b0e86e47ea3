"""Build input tables from plain Python rows. Each row is a dict, and omitted columns are null."""

from __future__ import annotations

import uuid
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook.book import Gradebook
from chalkline.sources.tables import CELL_TYPES, SCHEMAS

Rows = list[dict[str, Any]]
Tables = dict[str, Rows]

CLASS_DAYS = [f"c{cycle}d{day}" for cycle in range(1, 11) for day in range(1, 6)]
HOMEWORK_DAYS = [f"c{cycle}d{day}" for cycle in range(1, 11) for day in range(1, 4)]
REVIEWS = ["testrev1", "testrev2", "testrev3"]
CHAPTERS = [f"ch_{chapter}" for chapter in range(5, 12)]
SCORE_COLUMNS_BY_TABLE = {
    "classwork_sheets": CLASS_DAYS,
    "homework_sheets": HOMEWORK_DAYS + REVIEWS + CHAPTERS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def as_rows(columns: str, *values: tuple) -> Rows:
    """Convert tuples to row dicts keyed by the space-separated ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


CATALOG = as_rows(
    "tab term category item_ord quarter_no weight",
    ("Wants, Needs Quiz", 1, "quiz", 1, 1, 1.0),
    ("Sellers' Quiz", 1, "quiz", 2, 1, 1.0),
    ("Café Quiz", 1, "quiz", 3, 2, 1.0),
    ("${price} Quiz", 1, "quiz", 4, 2, 1.0),
    ("Rent/Wage Test", 1, "test", 1, 1, 1.0),
    ("100% Test", 1, "test", 2, 2, 1.0),
    ("Back\\slash Test", 1, "test", 3, 2, 1.0),
    ("First Exam", 1, "exam", 1, None, 1.0),
    ("Pt. A Quiz", 2, "quiz", 1, 3, 1.0),
    ("Pt. A & B Test", 2, "quiz", 2, 3, 2.0),
    ("Pt. C Quiz", 2, "quiz", 3, 3, 1.0),
    ("Pt. D Quiz", 2, "quiz", 4, 4, 1.0),
    ("Pt. E Quiz", 2, "quiz", 5, 4, 1.0),
    ("Pt. F Quiz", 2, "quiz", 6, 4, 1.0),
    ("Second Exam", 2, "exam", 1, None, 1.0),
)
TABS = [item["tab"] for item in CATALOG]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema, adding any score columns for wide sheets."""
    columns = dict(SCHEMAS[table_name])
    if table_name in SCORE_COLUMNS_BY_TABLE:
        candidate_columns = [
            *SCORE_COLUMNS_BY_TABLE[table_name],
            *(column for row in rows for column in row),
        ]
        columns |= {
            column: CELL_TYPES[table_name]
            for column in candidate_columns
            if column not in columns
        }
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame for the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df_with_schema(
    spark: SparkSession, schema: str, values: list[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples and a flat DDL ``schema`` without starting Python workers."""
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(as_rows(" ".join(fields), *values), arrow_schema)
    )


def make_gradebook(spark: SparkSession, **tables: Rows) -> Gradebook:
    """Build a gradebook with the default catalog. Omitted tables are empty."""
    rows_by_table = {"assessment_catalog": CATALOG, **tables}
    return Gradebook(
        lambda table_name: make_input_df(
            spark, table_name, rows_by_table.get(table_name, [])
        )
    )


def append_table_file(folder: str | Path, table_name: str, rows: Rows) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_data_folder(folder: Path, tables: Tables, n_files: int = 1) -> str:
    """Write a data folder with the default catalog and return its path. Omitted tables are empty."""
    tables = {"assessment_catalog": CATALOG, **tables}
    for table_name in SCHEMAS:
        for file_index in range(n_files):
            append_table_file(
                folder, table_name, tables.get(table_name, [])[file_index::n_files]
            )
    return str(folder)
