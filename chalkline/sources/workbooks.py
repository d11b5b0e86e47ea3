"""CSV workbook I/O for the bulk and single-tab layouts.

A bulk export combines tabs from many sections under ``assessments/`` and ``coursework/``, with
the columns ``section_id``, ``tab`` and ``row_no``. Tasks read each file's header, and Spark's CSV
reader then loads all files with the same header in one scan. Bulk files may be compressed as
``.csv.gz``; they are not splittable either way, because cells may contain line breaks.

A spreadsheet application exports one file per tab, ``<section_id>/<tab title>.csv``, with invalid
file name characters percent-encoded, as in ``A%2FB.csv``. Headers may vary by file and rows are
numbered by position, neither of which Spark's reader supports. These small files are parsed whole.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import sys
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from pathlib import PurePosixPath
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.functions.sql import literal, agg_columns, alias_exprs, is_in
from chalkline.sources.exports import write_tabs
from chalkline.sources.tables import SchemaError
from chalkline.sources.task_files import open_file
from chalkline.sources.workspace import materialize

# Pickle this module by value with task closures, so executors need only Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME_HEADER = "name"
ASSESSMENT_WORKBOOK = "assessments"

# Imports fail above these limits, because each header or column adds to the query plan.
MAX_BULK_HEADERS = MAX_SHEET_COLUMNS = 1000

_ROWS_PER_FILE = 100_000
_ROW_KEY = ("section_id", "tab", "row_no")
_HEADER_SCHEMA = pa.schema(
    {"path": pa.string(), "headers": pa.list_(pa.string()), "title": pa.string()}
)
_ROW_SCHEMA = pa.schema(
    {
        "section_id": pa.int64(),
        "tab": pa.string(),
        "row_no": pa.int64(),
        "student_name": pa.string(),
        "cells": pa.map_(pa.string(), pa.string()),
    }
)


@dataclass(frozen=True)
class BulkTabs:
    """Rows from bulk files that share ``headers``, with one string column per header."""

    rows: DataFrame
    headers: Sequence[str]

    def has(self, header: str) -> str:
        """Return a SQL predicate for whether a row's tab has this column."""
        return literal(header in self.headers)

    def cell(self, header: str) -> str:
        """Return SQL for the cell text under ``header``, which is null if empty or missing."""
        return (
            f"cell_{self.headers.index(header)}"
            if header in self.headers
            else "STRING(NULL)"
        )


@dataclass(frozen=True)
class SingleTabs:
    """Rows from single-tab files, with a ``cells`` map. A file may have only some ``headers``."""

    rows: DataFrame
    headers: Sequence[str] = ()

    def has(self, header: str) -> str:
        """Return a SQL predicate for whether a row's tab has this column."""
        return f"map_contains_key(cells, {literal(header)})"

    def cell(self, header: str) -> str:
        """Return SQL for the cell text under ``header``, which is null if empty or missing."""
        return f"cells[{literal(header)}]"


Tabs = BulkTabs | SingleTabs


def write_workbook(rows: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write rows with ``section_id``, ``tab``, ``row_no`` and ``student_name`` as a bulk export."""
    rows = rows.withColumnRenamed("student_name", NAME_HEADER)
    codec = "gzip" if compressed else "none"
    write_tabs(
        rows, folder, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE, compression=codec
    )


def read_workbooks(
    spark: SparkSession, folder: str, coursework_titles: Collection[str]
) -> dict[str | None, list[Tabs]]:
    """Read tabs grouped by coursework title. All other tabs are assessments, keyed by None.

    Rows have ``section_id``, ``tab``, ``row_no`` and ``student_name`` (null if empty). Blank rows
    are dropped.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{csv,csv.gz}"
    )
    files = reader.load(f"{folder}/*/*", format="binaryFile")
    tabs = defaultdict(list)
    groups = _group_by_header(files)
    for group in groups:
        if group.headers:
            title = group.title if group.title in coursework_titles else None
            tabs[title].append(_read_bulk_tabs(spark, group))
        else:
            bulk_paths = [path for other in groups for path in other.paths]
            tab_files = files.where(
                f"endswith(path, '.csv') AND NOT {is_in('path', bulk_paths)}"
            )
            for title, single_tabs in _read_single_tabs(
                tab_files, coursework_titles
            ).items():
                tabs[title].append(single_tabs)
    return {title: tabs[title] for title in (None, *coursework_titles)}


def _group_by_header(files: DataFrame) -> list[Row]:
    """Collect bulk file ``paths`` grouped by ``headers`` and coursework ``title``.

    The paths are a subset of the listing Spark already holds. All other files form one empty group.
    """
    headers = files.select("path").mapInArrow(_heads, from_arrow_schema(_HEADER_SCHEMA))
    groups = headers.groupBy("headers", "title").agg(
        *agg_columns(paths="collect_list(path)")
    )
    groups = groups.take(MAX_BULK_HEADERS + 1)
    if len(groups) > MAX_BULK_HEADERS:
        raise SchemaError(
            f"the bulk files have over {MAX_BULK_HEADERS} different header rows"
        )
    return groups


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_read_header(path.as_py()) for path in batch["path"]], _HEADER_SCHEMA
        )


def _read_header(path: str) -> dict[str, object]:
    is_compressed = path.endswith(".gz")
    open_text = partial(gzip.open, mode="rt") if is_compressed else io.TextIOWrapper
    with open_file(path) as file, open_text(
        file, encoding="utf-8-sig", newline=""
    ) as text:
        reader = csv.reader(text)
        headers = next(reader, [])
        column_names = list(filter(None, headers))
        if NAME_HEADER not in column_names or len(set(column_names)) < len(
            column_names
        ):
            raise ValueError(
                f"{path} must have a {NAME_HEADER!r} column and no header twice"
            )
        if not set(_ROW_KEY) <= set(headers):
            return {}
        is_assessment = ASSESSMENT_WORKBOOK in PurePosixPath(path).parts[-3:-1]
        first_row = dict(zip(headers, next(filter(any, reader), []), strict=False))
    title = None if is_assessment else first_row.get("tab")
    return {"path": path, "headers": headers, "title": title}


def _read_bulk_tabs(spark: SparkSession, group: Row) -> BulkTabs:
    """Read bulk files by column position, since Spark conflates headers differing only in case."""
    fields = [f"field_{i}" for i in range(len(group.headers))]
    field_map = dict(zip(group.headers, fields, strict=True))
    section_id, tab, row_no, name = (
        field_map.pop(header) for header in (*_ROW_KEY, NAME_HEADER)
    )
    field_map.pop("", None)

    def error_expr(message: str) -> str:
        return f"raise_error(_metadata.file_path || {literal(f' has {message}')})"

    def cast_to_bigint(field: str) -> str:
        return f"coalesce(try_cast({field} AS BIGINT), {error_expr('a row without a section or number')})"

    tab = f"coalesce({tab}, '')"
    if group.title is not None:
        tab = f"IF({tab} = {literal(group.title)}, {tab}, {error_expr('two coursework titles')})"
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in group.paths]
    rows = reader.csv(paths, ", ".join(f"{field} string" for field in fields))
    rows = rows.where(
        f"IF(coalesce({', '.join(fields)}) IS NULL, false, {tab} IS NOT NULL)"
    )
    rows = rows.selectExpr(
        *alias_exprs(
            section_id=cast_to_bigint(section_id),
            tab=tab,
            row_no=cast_to_bigint(row_no),
        ),
        f"{name} AS student_name",
        *(f"{field} AS cell_{i}" for i, field in enumerate(field_map.values())),
    )
    return BulkTabs(rows, list(field_map))


def _read_single_tabs(
    files: DataFrame, titles: Collection[str]
) -> dict[str | None, SingleTabs]:
    rows = files.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(_ROW_SCHEMA)
    )
    rows = materialize(rows)
    tabs = {None: SingleTabs(rows.where(f"NOT {is_in('tab', titles)}"))}
    for title in titles:
        sheet = rows.where(f"tab = {literal(title)}")
        keys = (
            sheet.selectExpr("explode(map_keys(cells))")
            .distinct()
            .take(MAX_SHEET_COLUMNS + 1)
        )
        if len(keys) > MAX_SHEET_COLUMNS:
            raise SchemaError(
                f"the {title!r} tabs have over {MAX_SHEET_COLUMNS} different headers"
            )
        tabs[title] = SingleTabs(sheet, [header for (header,) in keys])
    return tabs


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            yield _parse_tab(
                PurePosixPath(path.as_py()), content.as_py().decode("utf-8-sig")
            )


def _parse_tab(path: PurePosixPath, text: str) -> pa.RecordBatch:
    reader = csv.reader(io.StringIO(text, newline=""))
    named_columns = [
        column for column in zip_longest(*reader, fillvalue="") if column[0]
    ]
    columns = {column[0]: pa.array(column[1:], pa.string()) for column in named_columns}
    n_rows = len(named_columns[0]) - 1
    is_non_empty = np.any(
        [pc.not_equal(column, "") for column in columns.values()], axis=0
    )
    path_columns = [
        pa.repeat(value, n_rows) for value in (path.parent.name, unquote(path.stem))
    ]
    student_names, *values = (
        pc.if_else(pc.equal(column, ""), None, column)
        for column in (columns.pop(NAME_HEADER), *columns.values())
    )
    row, column = np.indices((n_rows, len(columns))).reshape(2, -1)
    cells = pa.MapArray.from_arrays(
        pa.array(len(columns) * np.arange(n_rows + 1), pa.int32()),
        pa.array(list(columns), pa.string()).take(column),
        pa.chunked_array(values, pa.string())
        .combine_chunks()
        .take(column * n_rows + row),
    )
    arrays = [*path_columns, np.arange(2, n_rows + 2), student_names, cells]
    return (
        pa.record_batch(arrays, names=_ROW_SCHEMA.names)
        .filter(is_non_empty)
        .cast(_ROW_SCHEMA)
    )
