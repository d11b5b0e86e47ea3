"""Jobs that import teachers' workbooks into a data folder's gradebook tables and export them.

An import stages all its tables in a new versioned directory (an edition) and publishes them
atomically with one commit marker. Readers see either the previous import or the new one, and an
interrupted or failed import is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, alias_exprs, quoted
from chalkline.gradebook import assessments, imports, reports
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.gradebook.corrections import SHEET_TABS
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.syllabus import (
    STANDARD_SYLLABUS,
    Syllabus,
    SyllabusError,
    column_to_header,
)
from chalkline.operators.copies import deduplicate_rows
from chalkline.operators.ordered import has_large_group
from chalkline.operators.rows import union_by_name
from chalkline.session import run_concurrently
from chalkline.sources.editions import new_version_path
from chalkline.sources.exports import read_manual_csv
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import SCHEMAS, SHEET_ROW_SCHEMA, DataFolder
from chalkline.sources.workbooks import ASSESSMENT_WORKBOOK, write_workbook
from chalkline.sources.workspace import Files

_REFERENCE_TABLES = ("assessment_catalog", "student_exceptions")
_CHANGES_TABLE = "sheet_changes"


def export_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    classwork_title: str = SHEET_TABS["classwork"],
    homework_title: str = SHEET_TABS["homework"],
    compressed: bool = False,
) -> None:
    """Export all sections' sheets as CSV files to a new folder, organised by workbook and title.

    With ``compressed``, files are gzipped. They are much smaller and can be imported the same way.
    """
    titles = _tab_titles(classwork_title, homework_title)
    export_gradebook(Gradebook.read(spark, source), output, titles, compressed)


def export_gradebook(
    book: Gradebook, folder: str, titles: Mapping[str, str], compressed: bool = False
) -> None:
    """Export a gradebook as CSV files, using the given ``classwork`` and ``homework`` titles."""

    def export_sheet(kind: str, title: str) -> None:
        df = book.sheet(kind)
        item_exprs = {
            column_to_header(name): quoted(name)
            for name in df.columns
            if name not in SHEET_ROW_SCHEMA
        }
        export_df = df.selectExpr(
            *SHEET_ROW_SCHEMA, *alias_exprs(tab=literal(title), **item_exprs)
        )
        write_workbook(export_df, f"{folder}/coursework/{kind}", compressed)

    assessments_df = book.assessment_rows
    run_concurrently(
        assessments_df.sparkSession,
        partial(
            write_workbook,
            assessments_df,
            f"{folder}/{ASSESSMENT_WORKBOOK}",
            compressed,
        ),
        *(partial(export_sheet, kind, title) for kind, title in titles.items()),
    )


def import_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    classwork_title: str = SHEET_TABS["classwork"],
    homework_title: str = SHEET_TABS["homework"],
    chapters: Collection[int] = (),
) -> DataFolder:
    """Load exported tabs into a data folder's gradebook tables, replacing the previous import.

    ``source`` contains one file per tab at ``<section_id>/<tab title>.csv``, bulk exports, or both.
    Every tab has a ``name`` column. The two coursework tabs have one column per item, and all other
    tabs have a ``score`` column. Homework tabs must include the given ``chapters``.
    ``assessment_catalog.csv`` and ``student_exceptions.csv`` are also imported if present. Rows are
    deduplicated.
    """
    folder = DataFolder(spark, output)
    titles = _tab_titles(classwork_title, homework_title)
    folder.publish(*_write_edition(spark, source, output, titles, chapters))
    return folder


def refresh_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    classwork_title: str = SHEET_TABS["classwork"],
    homework_title: str = SHEET_TABS["homework"],
) -> DataFrame:
    """Reimport the workbooks and return the sheet rows that were added, removed or changed.

    The diff is published atomically with the tables as ``sheet_changes``, so an interrupted run
    cannot leave it missing or stale. If the folder has no sheets yet, every row counts as added.
    """
    folder = DataFolder(spark, output)
    titles = _tab_titles(classwork_title, homework_title)
    edition, table_names = _write_edition(spark, source, output, titles)
    staging = DataFolder(spark, f"{output}/{edition}")

    def read_previous(name: str) -> DataFrame:
        return (
            folder.read(name) if folder.has(name) else staging.read(name).where("false")
        )

    changes_df = imports.diff_sheet_rows(
        Gradebook(read_previous), Gradebook(staging.read), titles
    )
    changes_df.write.parquet(staging.path_of(_CHANGES_TABLE))
    folder.publish(edition, [*table_names, _CHANGES_TABLE])
    return spark.read.parquet(folder.path_of(_CHANGES_TABLE))


def grade_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    syllabi: Sequence[Syllabus] = (STANDARD_SYLLABUS,),
    policy: Policy = CURRENT_POLICY,
    classwork_title: str = SHEET_TABS["classwork"],
    homework_title: str = SHEET_TABS["homework"],
    lists_from: str | None = None,
) -> DataFrame:
    """Grade the exported workbooks and overwrite the stored year reports, one per syllabus.

    If a homework tab is missing a syllabus chapter, the job fails before overwriting anything,
    because students would otherwise score 0 for it. The files are read once, into the ``sheets``
    data folder. The assessment catalog and student exceptions come from the ``lists_from`` data
    folder if given, and otherwise from the CSV files next to the workbooks.
    """
    names = [syllabus.name for syllabus in syllabi]
    if not names or len(set(names)) < len(names):
        raise SyllabusError(f"grading needs syllabi with different names: {names}")
    chapters = {chapter for syllabus in syllabi for chapter in syllabus.chapters}
    titles = classwork_title, homework_title
    sheets = import_workbooks(spark, source, f"{output}/sheets", *titles, chapters)
    ref_data = DataFolder(spark, lists_from) if lists_from else sheets
    book = Gradebook(
        lambda name: (ref_data if name in _REFERENCE_TABLES else sheets).read(name)
    )
    # List order depends on student names, not grades, so it is the same for every syllabus.
    roster_df = assessments.roster_rows(book, term=1)
    order_df = reports.in_list_order(
        roster_df.distinct(), has_large_group(roster_df, ["section_id"])
    )

    def build_report(syllabus: Syllabus) -> DataFrame:
        df = order_df.join(
            reports.year_grades(book.under(syllabus), policy), list(STUDENT_KEY)
        )
        name_expr = f"{literal(syllabus.name)} AS syllabus_name"
        return df.selectExpr(
            *STUDENT_KEY, name_expr, f"* EXCEPT ({', '.join(STUDENT_KEY)})"
        )

    return year_reports_table(spark, output).replace(
        union_by_name(map(build_report, syllabi))
    )


def year_reports_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table written by ``grade_workbooks``. Use ``lookup`` to read a single section."""
    key = [*STUDENT_KEY, "syllabus_name"]
    return StoredTable(spark, f"{output}/year_reports", key, bucket_by="section_id")


def _tab_titles(classwork: str, homework: str) -> dict[str, str]:
    return {"classwork": classwork, "homework": homework}


def _write_edition(
    spark: SparkSession,
    source: str,
    output: str,
    titles: Mapping[str, str],
    chapters: Collection[int] = (),
) -> tuple[str, list[str]]:
    """Stage the tables in an unpublished edition and return its relative path and table names."""
    tables = imports.read_sheet_tables(
        spark, source, titles, chapters, with_copies=True
    )
    edition = new_version_path()
    for name in _REFERENCE_TABLES:
        if Files(spark, source).has(f"{name}.csv"):
            tables[name] = read_manual_csv(
                spark, f"{source}/{name}.csv", SCHEMAS[name]
            ).distinct()

    def write_table(name: str) -> None:
        df = tables[name]
        if name in imports.SHEET_TABLES:
            sheet_key = [
                column for column in ("section_id", "tab") if column in df.columns
            ]
            df = deduplicate_rows(df, sheet_key, "row_no")
        df.write.parquet(f"{output}/{edition}/{name}.parquet")

    run_concurrently(spark, *(partial(write_table, name) for name in tables))
    return edition, list(tables)
