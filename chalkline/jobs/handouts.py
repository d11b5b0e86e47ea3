"""Jobs that export published reports as per-section CSV files for teachers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, alias_exprs
from chalkline.jobs.school import OVERALL_COLUMN, manifest_table, read_published_report
from chalkline.operators.rows import union_by_name
from chalkline.session import run_concurrently
from chalkline.sources.section_files import read_section_files, write_section_files
from chalkline.sources.workspace import Files

_RECORD_SCHEMA = "section_id bigint, report_kind string, record_no int, student_name string, overall double"


def export_section_reports(
    spark: SparkSession,
    source: str,
    output: str,
    section: int | None = None,
    report: str | None = None,
) -> None:
    """Export the reports published by ``all-sections`` to ``<output>/<report>/<section>.csv``.

    Grades are not recomputed, and a rerun overwrites the files. Rows are sorted by ``list_no``, or by
    name for the first term. ``section`` and ``report`` filter to one section and one report kind.
    """

    def export_report(kind: str) -> None:
        manifest = (
            manifest_table(spark, source).read().where(f"report_kind = {literal(kind)}")
        )
        if section is not None:
            manifest = manifest.where(f"section_id = {literal(section)}")
        elif manifest.isEmpty():
            return
        report_df = read_published_report(spark, source, kind, section)
        sort_col = "student_name" if kind == "term1" else "list_no"
        write_section_files(
            report_df, manifest.select("section_id"), sort_col, f"{output}/{kind}"
        )

    kinds = [report] if report else OVERALL_COLUMN
    run_concurrently(spark, *(partial(export_report, kind) for kind in kinds))


def read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every exported record with its position in the file, student name and overall grade."""

    def read_records(kind: str) -> DataFrame:
        columns = ["section_id", "student_name", OVERALL_COLUMN[kind]]
        return read_section_files(spark, f"{folder}/{kind}", columns).selectExpr(
            *alias_exprs(section_id="BIGINT(section_id)", report_kind=literal(kind)),
            "record_no",
            "nullif(student_name, '') AS student_name",
            f"DOUBLE(nullif({OVERALL_COLUMN[kind]}, '')) AS overall",
        )

    kinds = [kind for kind in Files(spark, folder).names() if kind in OVERALL_COLUMN]
    return (
        union_by_name(map(read_records, kinds))
        if kinds
        else spark.createDataFrame([], _RECORD_SCHEMA)
    )
