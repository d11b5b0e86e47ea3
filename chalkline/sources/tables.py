"""Declared schemas and batch and streaming readers for the input tables.

A data folder stores each table as ``<name>.parquet``, either a single file or a directory. Tables
committed together by an import take precedence over existing tables with the same names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import quoted
from chalkline.sources.editions import Publication
from chalkline.sources.workspace import Files

SHEET_ROW_SCHEMA = {
    "section_id": "bigint",
    "row_no": "bigint",
    "student_name": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "assessment_catalog": {
        "tab": "string",
        "term": "int",
        "category": "string",
        "item_ord": "int",
        "quarter_no": "int",
        "weight": "double",
    },
    "assessment_rows": {
        "section_id": "bigint",
        "tab": "string",
        "row_no": "bigint",
        "student_name": "string",
        "points": "double",
        "score": "double",
        "remark": "string",
    },
    "classwork_sheets": SHEET_ROW_SCHEMA,
    "homework_sheets": SHEET_ROW_SCHEMA,
    "student_exceptions": {
        "section_id": "bigint",
        "student_name": "string",
        "list_kind": "string",
    },
    "score_edits": {
        "edit_id": "bigint",
        "section_id": "bigint",
        "tab": "string",
        "column_label": "string",
        "student_name": "string",
        "new_value": "double",
        "is_removal": "boolean",
        "editor_id": "bigint",
        "edited_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "schedule_points": {
        "point_id": "bigint",
        "market_id": "bigint",
        "participant_id": "bigint",
        "segment": "string",
        "side": "string",
        "income": "double",
        "price": "double",
        "quantity": "double",
        "submitted_at": "timestamp_ntz",
    },
    "linear_curves": {
        "curve_id": "bigint",
        "market_id": "bigint",
        "segment": "string",
        "side": "string",
        "curve_form": "string",
        "intercept": "double",
        "slope": "double",
    },
    "market_observations": {
        "report_id": "bigint",
        "market_id": "bigint",
        "period_no": "int",
        "price": "double",
        "quantity": "double",
        "reported_at": "timestamp_ntz",
    },
    "market_shocks": {
        "shock_id": "bigint",
        "market_id": "bigint",
        "driver": "string",
        "direction": "int",
        "occurred_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "headline": "string",
    },
    "market_links": {
        "market_id": "bigint",
        "related_market_id": "bigint",
        "link_kind": "string",
    },
    "price_changes": {
        "change_id": "bigint",
        "market_id": "bigint",
        "period_no": "int",
        "old_price": "double",
        "new_price": "double",
        "short_run_elasticity": "double",
        "long_run_elasticity": "double",
        "reported_change": "double",
    },
}

# The wide sheets gain a column per class day, so only their cell type is declared.
CELL_TYPES = {"classwork_sheets": "double", "homework_sheets": "string"}


class SchemaError(ValueError):
    """Raised when an input table does not match its expected schema."""


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


class DataFolder:
    """A snapshot of a data folder at construction time; later imports are not visible."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._imported = Publication(spark, path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains the named table."""
        return Files(self._spark, self._path).has(self._place_of(name))

    def path_of(self, name: str) -> str:
        """Return the path to a table's Parquet files."""
        return f"{self._path}/{self._place_of(name)}"

    def read(self, name: str, *, checked: bool = False) -> DataFrame:
        """Read one input table with its declared schema.

        The Parquet reader fills missing columns with nulls. With ``checked``, a missing column or
        type mismatch raises ``SchemaError`` instead, at the cost of reading the file footers.
        """
        path, expected, is_wide = (
            self.path_of(name),
            dict(SCHEMAS[name]),
            name in CELL_TYPES,
        )
        if checked or is_wide:
            actual = dict(self._spark.read.parquet(path, mergeSchema=is_wide).dtypes)
            if is_wide:
                expected |= {
                    col: CELL_TYPES[name] for col in actual if col not in expected
                }
            if checked:
                _check_columns(name, expected, actual)
        return self._spark.read.schema(schema_ddl(expected)).parquet(path)

    def publish(self, version_path: str, names: Iterable[str]) -> None:
        """Atomically replace the previous import with the named tables of a completed version."""
        self._imported.supersede(
            {name: f"{version_path}/{name}.parquet" for name in names}
        )

    def _place_of(self, name: str) -> str:
        return (self._imported.marker or {}).get(name, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, *, checked: bool = False
) -> DataFrame:
    """Read one input table from a data folder. See ``DataFolder.read``."""
    return DataFolder(spark, folder).read(name, checked=checked)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    if f"{name}.parquet" not in Files(spark, folder).names():
        raise FileNotFoundError(f"no feed at {folder}/{name}.parquet")
    reader = spark.readStream.schema(schema_ddl(SCHEMAS[name]))
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    pattern = f"{folder}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def _check_columns(
    name: str, expected: Mapping[str, str], actual: Mapping[str, str]
) -> None:
    errors = [
        f"{name}.{column} should be {expected_type} but is {actual.get(column, 'absent')}"
        for column, expected_type in expected.items()
        if actual.get(column) != expected_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
