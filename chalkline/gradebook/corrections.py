"""Validate the change feed of cell corrections and apply it to scores.

Edits are applied in order of ``edited_at``, then ``edit_id``, regardless of arrival order. Rows
with the same ``edit_id`` are duplicate deliveries of one edit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from chalkline.functions.numeric import near
from chalkline.functions.scores import cap_score, to_decimal_string
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
    is_in,
    quoted,
)
from chalkline.gradebook.assessments import counted_scores, filter_student_rows
from chalkline.gradebook.book import (
    IS_ASSESSED_STUDENT,
    IS_SHEET_STUDENT,
    SCORE_KEY,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.gradebook.catalog import Assessment, Catalog
from chalkline.gradebook.policy import CURRENT_POLICY
from chalkline.gradebook.syllabus import SheetItem, Syllabus
from chalkline.operators import ordered
from chalkline.operators.joins import join_hot_salted
from chalkline.operators.rows import first_per_key, distinct_invalid_rows
from chalkline.sources.workspace import materialize

# Tab names of the two coursework sheets in the feed. Any other tab is treated as an assessment.
SHEET_TABS = {"classwork": "Classwork", "homework": "Homework"}

TERM1_CLOSE = datetime(2025, 2, 1)

NEW_VALUE = "IF(is_removal, NULL, new_value)"

_IS_COURSEWORK_EDIT = is_in("tab", SHEET_TABS.values())

# Homework cells are strings, and only plain decimals are parsed as points.
_NEW_CELL = {"classwork": NEW_VALUE, "homework": to_decimal_string(NEW_VALUE)}


def parse_column_labels(edits: DataFrame, syllabus: Syllabus) -> DataFrame:
    """Parse each coursework edit's ``column_label`` into kind, cycle, day, chapter and quarter."""
    labels = (
        edits.where(_IS_COURSEWORK_EDIT)
        .selectExpr("edit_id", "column_label")
        .distinct()
    )
    return labels.selectExpr(
        "edit_id", *alias_exprs(**syllabus.label_fields("column_label"))
    )


def mislabelled_edits(edits: DataFrame, syllabus: Syllabus) -> DataFrame:
    """The coursework edits whose ``column_label`` is no day, review or chapter."""
    label_kind = syllabus.label_fields("column_label")["label_kind"]
    return distinct_invalid_rows(
        edits.where(_IS_COURSEWORK_EDIT), {"invalid_label": f"{label_kind} = 'invalid'"}
    )


def assessment_edits(
    edits: DataFrame,
    items: Sequence[Assessment],
    cap: float | None = CURRENT_POLICY.score_cap,
) -> DataFrame:
    """Return valid student score edits for the given tabs, each with its resulting ``score``."""
    valid_edits = filter_student_rows(edits, items).where("column_label = 'score'")
    passthrough_columns = (
        *SCORE_KEY,
        "edit_id",
        "edited_at",
        "received_at",
        "is_removal",
    )
    return valid_edits.selectExpr(
        *passthrough_columns, *alias_exprs(score=cap_score(NEW_VALUE, cap))
    )


def unusable_assessment_edits(edits: DataFrame, catalog: Catalog) -> DataFrame:
    """Return non-coursework edits that fail validation, each with a rejection ``reason``."""
    rejection_rules = {
        "unknown_tab": f"NOT {is_in('tab', [item.tab for item in catalog])}",
        "unknown_column": "column_label IS DISTINCT FROM 'score'",
        "no_student": f"({IS_ASSESSED_STUDENT}) IS NOT TRUE",
    }
    return distinct_invalid_rows(
        edits.where(f"NOT {_IS_COURSEWORK_EDIT}"), rejection_rules
    )


def cell_edits(edits: DataFrame, book: Gradebook, sheet_kind: str) -> DataFrame:
    """Return valid classwork or homework edits, each with its resulting ``cell`` value."""
    sheet_edits = edits.where(f"tab = {literal(SHEET_TABS[sheet_kind])}")
    valid_edits = sheet_edits.where(
        f"{_is_known_column(book, sheet_kind)} AND {IS_SHEET_STUDENT}"
    )
    return valid_edits.selectExpr(
        *STUDENT_KEY,
        "column_label",
        "edit_id",
        "edited_at",
        *alias_exprs(cell=_NEW_CELL[sheet_kind]),
    )


def invalid_cell_edits(edits: DataFrame, book: Gradebook, sheet_kind: str) -> DataFrame:
    """Return a coursework sheet's edits that fail validation, each with a rejection ``reason``."""
    rejection_rules = {
        "unknown_column": f"{_is_known_column(book, sheet_kind)} IS NOT TRUE",
        "no_student": f"({IS_SHEET_STUDENT}) IS NOT TRUE",
    }
    return distinct_invalid_rows(
        edits.where(f"tab = {literal(SHEET_TABS[sheet_kind])}"), rejection_rules
    )


def get_latest_edits(edits: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest edit for each key, breaking ties by highest ``edit_id``."""
    return first_per_key(edits, key_columns, ["edited_at DESC", "edit_id DESC"])


def build_patches(latest_edits: DataFrame) -> DataFrame:
    """Aggregate each student's edits into a ``patch`` map from header to new cell value.

    ``latest_edits`` must have at most one edit per student and column, so a patch is no larger
    than a sheet row.
    """
    patch_expr = "map_from_entries(collect_list(struct(column_label, cell)))"
    return latest_edits.groupBy(*STUDENT_KEY).agg(*agg_columns(patch=patch_expr))


def patched_cells(items: Sequence[SheetItem]) -> list[str]:
    """Build expressions that apply ``patch`` to a sheet row. The row or the patch may be absent."""

    def patched_cell_expr(item: SheetItem) -> str:
        header = literal(item.header)
        return f"IF(map_contains_key(patch, {header}), patch[{header}], {quoted(item.column)})"

    return alias_exprs(**{item.column: patched_cell_expr(item) for item in items})


def build_score_history(events: DataFrame, *, sliced: bool | None = None) -> DataFrame:
    """Build an SCD Type 2 history of each score, with version numbers and validity intervals.

    ``events`` holds each score's distinct edits plus its original sheet row, which has a null
    ``edited_at``. Events that leave the score unchanged do not create a version.
    """
    order_by = ["edited_at", "edit_id"]
    with_previous = ordered.with_running_aggregates(
        events,
        SCORE_KEY,
        order_by,
        sliced=sliced,
        before=ordered.previous("struct(score)"),
    )
    versions = ordered.with_running_aggregates(
        with_previous.where(
            "before IS NULL OR before.score IS DISTINCT FROM score"
        ).drop("before"),
        SCORE_KEY,
        order_by,
        sliced=sliced,
        n_earlier=ordered.sum_before("1"),
        valid_to=ordered.following("edited_at"),
    )
    return versions.selectExpr(
        *SCORE_KEY,
        "CAST(n_earlier + 1 AS INT) AS version_no",
        "score",
        "edited_at AS valid_from",
        "valid_to",
    )


def changes_since(
    book: Gradebook, edits: DataFrame, term: int, close: datetime
) -> DataFrame:
    """Return a term's scores whose current value differs from the value known as of ``close``."""
    items = book.catalog.of(term)
    latest_edit = "max(struct(edited_at, edit_id, score))"
    edited_scores = (
        assessment_edits(edits, items)
        .distinct()
        .groupBy(*SCORE_KEY)
        .agg(
            *agg_columns(
                at_close=f"{latest_edit} FILTER (WHERE received_at < {literal(close)})",
                score_now=f"{latest_edit}.score",
                n_edits_after=f"count_if(received_at >= {literal(close)})",
            )
        )
        .where("n_edits_after > 0")
    )
    return (
        edited_scores.join(
            counted_scores(book.assessment_rows, items), list(SCORE_KEY), "left"
        )
        .selectExpr(
            *SCORE_KEY,
            "IF(at_close IS NULL, score, at_close.score) AS score_at_close",
            "score_now",
            "n_edits_after",
        )
        .where("score_at_close IS DISTINCT FROM score_now")
    )


def apply_assessment_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply uncapped ``assessment_edits`` to assessment rows as upserts and deletes."""
    latest_edits = get_latest_edits(edits, SCORE_KEY)
    unedited = join_hot_salted(
        rows, latest_edits, SCORE_KEY, spread_by="row_no", how="left_anti"
    )
    upserts = latest_edits.where("NOT is_removal").selectExpr(
        *SCORE_KEY, "0L AS row_no", "score"
    )
    return unedited.selectExpr(*upserts.columns).unionByName(upserts)


def apply_sheet_edits(book: Gradebook, edits: DataFrame, sheet_kind: str) -> DataFrame:
    """Deduplicate a coursework sheet to each student's first row and upsert the latest edits."""
    latest_edits = get_latest_edits(
        cell_edits(edits, book, sheet_kind), [*STUDENT_KEY, "column_label"]
    )
    named_rows = book.sheet(sheet_kind).where("student_name IS NOT NULL")
    rows = first_per_key(named_rows, STUDENT_KEY, ["row_no"]).join(
        build_patches(latest_edits), [*STUDENT_KEY], "full"
    )
    cell_exprs = patched_cells(book.columns(sheet_kind))
    return rows.selectExpr(*STUDENT_KEY, "coalesce(row_no, 0) AS row_no", *cell_exprs)


def apply_gradebook_edits(book: Gradebook, edits: DataFrame) -> Gradebook:
    """Return the gradebook with all valid edits applied, for use in any report or audit.

    For a point-in-time view, pass only the edits received by that time.
    """
    score_edits = assessment_edits(edits, list(book.catalog), cap=None)
    return book.amended(
        assessment_rows=apply_assessment_edits(book.assessment_rows, score_edits),
        classwork_sheets=apply_sheet_edits(book, edits, "classwork"),
        # Materialize because reports read this sheet three times: for totals and once per term.
        homework_sheets=materialize(apply_sheet_edits(book, edits, "homework")),
    )


def grade_changes(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return students added, removed or graded differently between two first-term reports."""
    before = old_report.selectExpr(
        *STUDENT_KEY, "true AS in_old", "ytd_overall AS old_overall"
    )
    after = new_report.selectExpr(
        *STUDENT_KEY, "true AS in_new", "ytd_overall AS new_overall"
    )
    is_unchanged = (
        f"coalesce({near('old_overall', 'new_overall')}, old_overall <=> new_overall)"
    )
    change_rules = {
        "added": "in_old IS NULL",
        "removed": "in_new IS NULL",
        "changed": f"NOT {is_unchanged}",
    }
    return (
        before.join(after, list(STUDENT_KEY), "full")
        .selectExpr(
            *STUDENT_KEY,
            *alias_exprs(change_kind=first_matching_label(change_rules)),
            "old_overall",
            "new_overall",
        )
        .where("change_kind IS NOT NULL")
    )


def _is_known_column(book: Gradebook, sheet_kind: str) -> str:
    return is_in("column_label", [item.header for item in book.columns(sheet_kind)])
