"""Parse exported workbook tabs into typed sheet tables and detect changes between imports."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.scores import typed_number, zero_if_missing
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    alias_exprs,
    quoted,
    recode,
)
from chalkline.gradebook.audits import SHEET_KINDS, SHEET_ROW_KEY, keyed_sheet_rows
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.syllabus import (
    MISSING_TOKENS,
    STANDARD_SYLLABUS,
    SheetItem,
    column_of,
    column_to_header,
)
from chalkline.operators.rows import union_by_name
from chalkline.sources.tables import CELL_TYPES, SCHEMAS, SHEET_ROW_SCHEMA, SchemaError
from chalkline.sources.workbooks import Tabs, read_workbooks

SHEET_TABLES = ("assessment_rows", "classwork_sheets", "homework_sheets")

# Matches exported numbers: plain decimals, with an exponent for very large or small values.
_EXPORTED_NUMBER = r"\A-?[0-9]+([.][0-9]+)?(E[-+]?[0-9]+)?\z"


def read_sheet_tables(
    spark: SparkSession,
    folder: str,
    titles: Mapping[str, str],
    chapters: Collection[int] = (),
    with_copies: bool = False,
) -> dict[str, DataFrame]:
    """Read and deduplicate the ``SHEET_TABLES`` from a folder of exported workbooks.

    ``titles`` maps ``classwork`` and ``homework`` to their tab titles. Any input that would lose
    scores fails the import. Unrecognized coursework headers fail immediately. Non-numeric values,
    an assessment without a score column, or a homework tab missing one of the ``chapters`` fail
    lazily when the rows are evaluated, with the section, tab and row in the error message.

    Set ``with_copies`` to keep duplicate rows if the caller deduplicates on write.
    """
    if titles["classwork"] == titles["homework"]:
        raise SchemaError(
            "the classwork and the homework tab cannot have the same title"
        )
    tabs = read_workbooks(spark, folder, titles.values())
    required = {column_to_header(f"ch_{chapter}") for chapter in chapters}
    tables = (
        _union_or_empty(
            spark,
            SCHEMAS["assessment_rows"],
            [*map(_parse_assessment_rows, tabs[None])],
        ),
        _build_wide_sheet(
            spark, "classwork", tabs[titles["classwork"]], required=set()
        ),
        _build_wide_sheet(spark, "homework", tabs[titles["homework"]], required),
    )
    output_tables = (df if with_copies else df.distinct() for df in tables)
    return dict(zip(SHEET_TABLES, output_tables, strict=True))


def control_totals(book: Gradebook, titles: Mapping[str, str]) -> DataFrame:
    """Count and sum each sheet row's non-null cells, to reconcile an import with its source.

    ``titles`` maps ``classwork`` and ``homework`` to their tab titles.
    """

    def compute_totals(kind: str) -> DataFrame:
        total_exprs = alias_exprs(**_control_total_exprs(book, kind))
        return keyed_sheet_rows(book, kind).selectExpr(
            *SHEET_ROW_KEY, "student_name", *total_exprs
        )

    return _with_tab_titles(union_by_name(map(compute_totals, SHEET_KINDS)), titles)


def diff_sheet_rows(
    old_book: Gradebook, new_book: Gradebook, titles: Mapping[str, str]
) -> DataFrame:
    """Return every row in either gradebook with its ``change_kind`` and new ``control_totals``.

    A row is ``added``, ``removed``, ``changed`` (its name or a cell differs) or ``same``. Remarks
    are ignored, and a column missing from one gradebook is treated as null there.
    """

    def diff_sheet(kind: str) -> DataFrame:
        """Diff one sheet kind. Derived columns are added after the join to avoid shuffling them."""
        old_columns, new_columns = (
            ["student_name", *_cell_columns(book, kind)]
            for book in (old_book, new_book)
        )
        join_keys = ["section_id", "row_no", *(["tab"] if kind == "assessment" else [])]
        old_aliases = alias_exprs(
            **{f"old_{column}": quoted(column) for column in old_columns}
        )
        before = keyed_sheet_rows(old_book, kind).selectExpr(
            *join_keys, *old_aliases, "true AS in_old"
        )
        after = keyed_sheet_rows(new_book, kind).selectExpr(
            *join_keys, *map(quoted, new_columns), "true AS in_new"
        )

        def is_changed_expr(column: str) -> str:
            old_value = quoted(f"old_{column}") if column in old_columns else "NULL"
            return f"{old_value} IS DISTINCT FROM {quoted(column) if column in new_columns else 'NULL'}"

        change_rules = {
            "added": "in_old IS NULL",
            "removed": "in_new IS NULL",
            "changed": " OR ".join(
                map(is_changed_expr, sorted({*old_columns, *new_columns}))
            ),
        }
        total_exprs = {
            name: f"IF(in_new, {expr}, NULL)"
            for name, expr in _control_total_exprs(new_book, kind).items()
        }
        return after.join(before, join_keys, "full").selectExpr(
            "section_id",
            *alias_exprs(
                sheet_kind=literal(kind),
                tab="tab" if "tab" in join_keys else literal(kind),
            ),
            "row_no",
            *alias_exprs(
                change_kind=first_matching_label(change_rules, otherwise="same")
            ),
            "student_name",
            *alias_exprs(**total_exprs),
        )

    return _with_tab_titles(union_by_name(map(diff_sheet, SHEET_KINDS)), titles)


def _cell_columns(book: Gradebook, kind: str) -> list[str]:
    return (
        ["points", "score"]
        if kind == "assessment"
        else [item.column for item in book.columns(kind)]
    )


def _control_total_exprs(book: Gradebook, kind: str) -> dict[str, str]:
    """Build expressions for the count and sum of non-null cells in a row of this sheet kind."""
    cells = [*map(quoted, _cell_columns(book, kind))]
    numeric_cells = map(typed_number, cells) if kind == "homework" else cells
    return {
        "n_filled": " + ".join(["0", *(f"INT({cell} IS NOT NULL)" for cell in cells)]),
        "cell_sum": " + ".join(["0D", *map(zero_if_missing, numeric_cells)]),
    }


def _with_tab_titles(rows: DataFrame, titles: Mapping[str, str]) -> DataFrame:
    title_expr = recode("sheet_kind", titles, otherwise="tab")
    return rows.selectExpr(
        *(f"{title_expr} AS tab" if name == "tab" else name for name in rows.columns)
    )


def _union_or_empty(
    spark: SparkSession, schema: Mapping[str, str], dfs: list[DataFrame]
) -> DataFrame:
    """Union ``dfs``, or return an empty DataFrame with ``schema`` if there are none."""
    null_columns = alias_exprs(
        **{name: f"CAST(NULL AS {data_type})" for name, data_type in schema.items()}
    )
    return union_by_name(dfs) if dfs else spark.range(0).selectExpr(*null_columns)


def _parse_assessment_rows(tabs: Tabs) -> DataFrame:
    points = tabs.cell("points")
    value_exprs = alias_exprs(
        points=f"IF({points} RLIKE {literal(_EXPORTED_NUMBER)}, double({points}), NULL)",
        score=_require_column(tabs, "score", _parse_number(tabs, "score")),
        remark=tabs.cell("remark"),
    )
    return tabs.rows.selectExpr(
        "section_id", "tab", "row_no", "student_name", *value_exprs
    )


def _build_wide_sheet(
    spark: SparkSession, kind: str, tab_groups: list[Tabs], required: set[str]
) -> DataFrame:
    """Build a wide coursework table. Homework cells stay raw strings; classwork must be numeric."""
    items = _sort_in_course_order(
        kind, required.union(*(tabs.headers for tabs in tab_groups))
    )

    def cell_expr(tabs: Tabs, header: str) -> str:
        value_expr = (
            tabs.cell(header) if kind == "homework" else _parse_number(tabs, header)
        )
        return (
            _require_column(tabs, header, value_expr)
            if header in required
            else value_expr
        )

    def parse_rows(tabs: Tabs) -> DataFrame:
        cells = {item.column: cell_expr(tabs, item.header) for item in items}
        return tabs.rows.selectExpr(*SHEET_ROW_SCHEMA, *alias_exprs(**cells))

    schema = SHEET_ROW_SCHEMA | {
        item.column: CELL_TYPES[f"{kind}_sheets"] for item in items
    }
    return _union_or_empty(spark, schema, [*map(parse_rows, tab_groups)])


def _sort_in_course_order(sheet_kind: str, headers: set[str]) -> list[SheetItem]:
    items = STANDARD_SYLLABUS.items(sheet_kind, map(column_of, headers))
    if invalid_headers := headers - {item.header for item in items}:
        raise SchemaError(
            f"{sheet_kind} headers are misspelt: {sorted(invalid_headers)}"
        )
    return sorted(
        items,
        key=lambda item: (
            item.term,
            item.chapter_no,
            item.cycle_no,
            item.day_no,
            item.column,
        ),
    )


def _require_column(tabs: Tabs, header: str, value_expr: str) -> str:
    return f"IF({tabs.has(header)}, {value_expr}, {_raise_error_expr(f'there is no {header} column')})"


def _parse_number(tabs: Tabs, header: str) -> str:
    """Build an expression that parses a cell as a double, or null if it is blank.

    Non-numeric text fails the import, as it would otherwise silently count as missing work.
    """
    cell = tabs.cell(header)
    is_blank = f"{cell} IS NULL OR {cell} = {literal(MISSING_TOKENS[1])}"
    null_or_error = (
        f"IF({is_blank}, DOUBLE(NULL), {_raise_error_expr(f'{header} is no number')})"
    )
    return (
        f"IF({cell} RLIKE {literal(_EXPORTED_NUMBER)}, double({cell}), {null_or_error})"
    )


def _raise_error_expr(reason: str) -> str:
    message = literal(f"section %s, tab '%s', row %s: {reason}")
    return f"raise_error(format_string({message}, section_id, tab, row_no))"
