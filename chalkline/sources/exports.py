"""Lossless CSV export and import of score sheets."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, alias_exprs, is_in, quoted
from chalkline.sources.tables import SCHEMAS, SHEET_ROW_SCHEMA, schema_ddl

# Escape quotes by doubling and keep whitespace. A fixed lineSep preserves embedded carriage returns.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: str, filed_by: str | None = None, **options: object
) -> None:
    """Write CSV files with a header to a new folder, optionally partitioned by ``filed_by``."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).options(
        **options
    )
    (writer.partitionBy(filed_by) if filed_by else writer).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: Mapping[str, str]) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header or type mismatch."""
    # An unquoted empty field is always null. Use a null token that appears in no file so that
    # quoted empty strings are not also read as null.
    options = {"multiLine": True, "nullValue": uuid.uuid4().hex, "enforceSchema": False}
    reader = spark.read.options(**_CSV_OPTIONS, **options, mode="FAILFAST")
    return reader.schema(schema_ddl(schema)).csv(folder)


def read_manual_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a manually edited CSV with any line endings, failing on a header or type mismatch."""
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema_ddl(schema)).csv(path)


def write_tabs(df: DataFrame, folder: str, **options: object) -> None:
    """Export rows as CSV with one partition per ``tab`` title."""
    output_df = df.selectExpr("*", *alias_exprs(title=_folder_name("tab")))
    write_csv(output_df, folder, filed_by="title", **options)


def read_assessment_tabs(
    spark: SparkSession, folder: str, tabs: Sequence[str] | None = None
) -> DataFrame:
    """Read exported assessment rows, pruning partitions to ``tabs`` if given."""
    df = read_csv(spark, folder, {**SCHEMAS["assessment_rows"], "title": "string"})
    if tabs:
        partition_values = ", ".join(_folder_name(literal(tab)) for tab in tabs)
        df = df.where(f"title IN ({partition_values}) AND {is_in('tab', tabs)}")
    return df.drop("title")


def write_sheet(sheet_df: DataFrame, folder: str, headers: Mapping[str, str]) -> None:
    """Export a wide sheet, renaming its cell columns using ``headers`` (column to header)."""
    header_exprs = {header: quoted(column) for column, header in headers.items()}
    write_csv(
        sheet_df.selectExpr(*SHEET_ROW_SCHEMA, *alias_exprs(**header_exprs)), folder
    )


def csv_headers(spark: SparkSession, folder: str) -> list[str]:
    """Return the header row shared by the CSV files in a folder."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(folder).columns


def sheet_headers(spark: SparkSession, folder: str) -> list[str]:
    """Return the headers of an exported sheet's cell columns."""
    return [
        header
        for header in csv_headers(spark, folder)
        if header not in SHEET_ROW_SCHEMA
    ]


def read_sheet(
    spark: SparkSession, folder: str, null_tokens: Mapping[str, str]
) -> DataFrame:
    """Read an exported sheet with string cells, given the null token for each cell header.

    The tokens apply only to cell columns. With the reader's ``nullValue`` option, ``0`` would also
    nullify row number 0, and ``NA`` would nullify the name of a student called NA.
    """
    df = read_csv(
        spark, folder, {**SHEET_ROW_SCHEMA, **dict.fromkeys(null_tokens, "string")}
    )
    cell_exprs = {
        header: f"IF({is_in(quoted(header), ['', token])}, NULL, {quoted(header)})"
        for header, token in null_tokens.items()
    }
    return df.selectExpr(*SHEET_ROW_SCHEMA, *alias_exprs(**cell_exprs))


def _folder_name(tab_expr: str) -> str:
    """Build SQL for a readable, filesystem-safe folder name; the files keep the exact title."""
    slug_expr = f"left(regexp_replace({tab_expr}, '[^A-Za-z0-9]+', '-'), 60)"
    return f"concat({slug_expr}, '_', hex(xxhash64({tab_expr})))"
