"""Intermediate steps from raw sheets to scores, exposed as tables for tracing data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.scores import score_fraction, typed_number, zero_if_missing
from chalkline.functions.sql import literal, alias_exprs, is_in, quoted
from chalkline.functions.text import has_two_parts
from chalkline.gradebook import assessments, facts, reports, sheets
from chalkline.gradebook.book import (
    IS_ASSESSED_STUDENT,
    IS_TOTALS_ROW,
    SCORE_KEY,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.jobs.ingest import export_assessments
from chalkline.operators.reshape import columns_matching, unpivot
from chalkline.operators.rows import union_by_name
from chalkline.sources.exports import read_assessment_tabs
from chalkline.sources.tables import SHEET_ROW_SCHEMA
from chalkline.sources.workspace import new_folder


def scan_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Export all assessment tabs as CSV and read back the year's first quiz by its tab title."""
    export_dir = new_folder(spark, "tabs")
    export_assessments(spark, folder, export_dir)
    title = Gradebook.read(spark, folder).catalog.first(1, "quiz").tab
    return read_assessment_tabs(spark, export_dir, tabs=[title])


def exclude_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Filter bookkeeping labels out of the assessment rows, keeping rows with a null name."""
    assessments_df = Gradebook.read(spark, folder).assessment_rows
    return assessments_df.where(f"({IS_ASSESSED_STUDENT}) IS NOT FALSE").drop(
        "points", "remark"
    )


def cap_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated assessment scores before and after capping."""
    book = Gradebook.read(spark, folder)
    scores_df = assessments.counted_scores(book.assessment_rows, list(book.catalog))
    return scores_df.selectExpr(*SCORE_KEY, "raw_score", "score")


def split_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Split assessed students' names into first and last, flagging those with exactly two parts."""
    book = Gradebook.read(spark, folder)
    students_df = assessments.filter_student_rows(
        book.assessment_rows, list(book.catalog)
    )
    names_df = reports.with_split_names(students_df.selectExpr(*STUDENT_KEY).distinct())
    return names_df.selectExpr(
        "*", *alias_exprs(has_two_parts=has_two_parts("student_name"))
    )


def select_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Select the row identifiers and ``ch_``-prefixed chapter columns of the homework sheets."""
    homework_df = Gradebook.read(spark, folder).sheet("homework")
    return homework_df.selectExpr(
        *SHEET_ROW_SCHEMA, *map(quoted, columns_matching(homework_df, "^ch_"))
    )


def split_totals_row(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each homework row with a non-null name as a totals row or a student row."""
    homework_df = (
        Gradebook.read(spark, folder)
        .sheet("homework")
        .where("student_name IS NOT NULL")
    )
    return homework_df.selectExpr(
        *SHEET_ROW_SCHEMA, f"IF({IS_TOTALS_ROW}, 'totals', 'student') AS row_kind"
    )


def distinct_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct possible points in the totals rows per section, cycle and day."""
    book = Gradebook.read(spark, folder)
    items = book.items("homework", term=1)
    cycle_day_exprs = {
        field: sheets.item_field(items, field) for field in ("cycle_no", "day_no")
    }
    return (
        book.sheet("homework")
        .where(IS_TOTALS_ROW)
        .selectExpr(
            "section_id",
            f"posexplode({sheets.parse_homework_points(items)}) AS (place, possible)",
        )
        .selectExpr("section_id", *alias_exprs(**cycle_day_exprs), "possible")
        .distinct()
    )


def unpivot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the classwork sheets to long format, preserving blank cells and column order."""
    book = Gradebook.read(spark, folder)
    day_cols = [item.column for item in book.items("classwork")]
    return unpivot(
        sheets.deduplicate_student_rows(book.sheet("classwork")),
        STUDENT_KEY,
        day_cols,
        "points",
    )


def extract_cycle_day(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the cycle and day from each classwork cell's header, failing on invalid headers."""
    return sheets.classwork_cells(
        Gradebook.read(spark, folder), "header", "cycle_no", "day_no"
    )


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each classwork cell with a score derived from its points."""
    book = Gradebook.read(spark, folder)
    score_expr = score_fraction("points", literal(book.syllabus.classwork_points))
    return sheets.classwork_cells(book, "cycle_no", "day_no").selectExpr(
        "*", *alias_exprs(score=score_expr)
    )


def flag_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the classwork cells that the syllabus allows to be dropped."""
    book = Gradebook.read(spark, folder)
    droppable_headers = [
        item.header
        for item in book.items("classwork")
        if book.syllabus.forgives_classwork(item)
    ]
    cells_df = sheets.classwork_cells(book, "header")
    return cells_df.selectExpr(
        "*", *alias_exprs(droppable=is_in("header", droppable_headers))
    )


def lookup_possible_points(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the possible points for each first-term homework cell by section and column."""
    return sheets.homework_cells(Gradebook.read(spark, folder), "header")


def recode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map each first-term homework cell to a cycle and day; test reviews get cycle 0, day 0."""
    cells_df = sheets.homework_cells(
        Gradebook.read(spark, folder), "header", "cycle_no", "day_no"
    )
    return cells_df.drop("possible")


def normalize_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each first-term homework cell to a fraction of its possible points."""
    return facts.homework_facts(Gradebook.read(spark, folder)).select(
        *STUDENT_KEY, "item", "score"
    )


def extract_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw chapter cell with the chapter number parsed from its header."""
    return sheets.chapter_cells(Gradebook.read(spark, folder), "header", "chapter_no")


def fill_missing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw chapter cell with its points, using 0 for missing or non-numeric values."""
    cells_df = sheets.chapter_cells(Gradebook.read(spark, folder), "chapter_no")
    return cells_df.selectExpr(
        "*", *alias_exprs(points=zero_if_missing(typed_number("cell")))
    )


def assign_period(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each chapter score to its term and quarter."""
    return facts.chapter_facts(Gradebook.read(spark, folder)).drop("category")


def union_coursework(spark: SparkSession, folder: str) -> DataFrame:
    """Union classwork and homework scores, which are pooled for the first term."""
    book = Gradebook.read(spark, folder)
    return union_by_name(
        [facts.classwork_facts(book), facts.homework_facts(book)]
    ).drop("term")
