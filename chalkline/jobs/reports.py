"""Jobs that publish the term and year reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook import assessments, audits, reports, revisions
from chalkline.gradebook.book import SCORE_KEY, STUDENT_KEY, Gradebook
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.syllabus import STANDARD_SYLLABUS, Syllabus
from chalkline.session import max_group_rows, run_concurrently
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize_parquet

_TERM1_TABLES = ("assessment_rows", "classwork_sheets", "homework_sheets")
_TERM2_TABLES = ("assessment_rows", "homework_sheets", "student_exceptions")


class IrregularNameError(ValueError):
    """Raised when a student's name does not consist of exactly a first and a last name."""


def report_table(spark: SparkSession, output: str, report_kind: str) -> StoredTable:
    """Return the ``term1``, ``term2`` or ``year`` report table. Use ``lookup`` to read one section."""
    return StoredTable(
        spark, f"{output}/{report_kind}_report", STUDENT_KEY, bucket_by="section_id"
    )


def quarantine_rows(book: Gradebook, path: str, sheet_kinds: Sequence[str]) -> None:
    """Write the location of each sheet row excluded from grading, with the reason."""
    ignored_rows = audits.ignored_rows(book, sheet_kinds)
    StoredTable(ignored_rows.sparkSession, path, audits.ISSUE_KEY).replace(ignored_rows)


def publish_term1(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
) -> DataFrame:
    """Compute first-term grades, then overwrite and return the stored report."""
    book = Gradebook.read(spark, source, syllabus, checked=True, ahead=_TERM1_TABLES)
    grades = reports.term1_grades(book, policy)
    report, _ = run_concurrently(
        spark,
        lambda: report_table(spark, output, "term1").replace(grades),
        lambda: quarantine_rows(
            book, f"{output}/term1_ignored_rows", audits.SHEET_KINDS
        ),
    )
    return report


def publish_term2(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
    strict_names: bool = False,
) -> DataFrame:
    """Compute second-term grades, then overwrite and return the stored report.

    Names without exactly two parts are written to a separate table. With ``strict_names`` they also
    fail the job before the report is overwritten.
    """
    book = Gradebook.read(spark, source, syllabus, checked=True, ahead=_TERM2_TABLES)
    roster = assessments.roster_rows(book, term=2)

    def publish_report() -> DataFrame:
        grades, has_large_section = run_concurrently(
            spark,
            lambda: reports.term2_grades(book, policy),
            lambda: _validate_roster(
                roster, f"{output}/term2_irregular_names", strict_names
            ),
        )
        return report_table(spark, output, "term2").replace(
            reports.in_list_order(grades, has_large_section)
        )

    report, _ = run_concurrently(
        spark,
        publish_report,
        lambda: quarantine_rows(
            book, f"{output}/term2_ignored_rows", ["assessment", "homework"]
        ),
    )
    return report


def publish_year(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
    strict_names: bool = False,
    term1_from: str | None = None,
) -> DataFrame:
    """Compute grades for both terms, then overwrite and return the stored year report.

    The first-term report is also written. If ``term1_from`` is the output directory of an earlier
    run, that run's first-term report is reused instead of being recomputed.
    """
    tables = _TERM2_TABLES if term1_from else (*_TERM2_TABLES, "classwork_sheets")
    book = Gradebook.read(spark, source, syllabus, checked=True, ahead=tables)

    def get_term1_grades() -> DataFrame:
        if term1_from:
            return report_table(spark, term1_from, "term1").read()
        return reports.term1_grades(book, policy)

    grades, term2 = run_concurrently(
        spark, get_term1_grades, lambda: reports.term2_grades(book, policy)
    )
    roster = grades if term1_from else assessments.roster_rows(book, term=1)
    term1, has_large_section = run_concurrently(
        spark,
        lambda: (
            grades
            if term1_from
            else report_table(spark, output, "term1").replace(grades)
        ),
        lambda: _validate_roster(
            roster, f"{output}/year_irregular_names", strict_names
        ),
    )
    ordered_grades = reports.in_list_order(
        reports.join_terms(term1, term2), has_large_section
    )
    return report_table(spark, output, "year").replace(ordered_grades)


def publish_revision_credit(
    spark: SparkSession,
    source: str,
    output: str,
    syllabus: Syllabus = STANDARD_SYLLABUS,
) -> DataFrame:
    """Write the credit each student could recover by correcting each second-term quiz."""
    credit = revisions.revision_credit(
        Gradebook.read(spark, source, syllabus, checked=True)
    )
    table = StoredTable(
        spark, f"{output}/revision_credit", SCORE_KEY, bucket_by="section_id"
    )
    return table.replace(credit)


def _validate_roster(roster: DataFrame, path: str, strict: bool) -> bool:
    """Write the irregular names, and return whether any section is too large to sort in one task.

    Both checks share one scan of the roster, so the grades are computed only once, when written.
    """
    spark = roster.sparkSession
    row_counts = materialize_parquet(reports.count_roster_rows(roster), "roster")
    names = row_counts.where("student_name IS NOT NULL").selectExpr(*STUDENT_KEY)
    irregular_names, has_large_section = run_concurrently(
        spark,
        lambda: StoredTable(spark, path, STUDENT_KEY).replace(names),
        lambda: not row_counts.where(f"n_rows > {max_group_rows(spark)}").isEmpty(),
    )
    if strict and not irregular_names.isEmpty():
        raise IrregularNameError(
            f"names without exactly two parts are listed in {path}"
        )
    return has_large_section
