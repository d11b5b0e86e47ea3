"""Queries for grades and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook import assessments, coursework, reports, revisions, scenarios
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.syllabus import load_bundled_syllabi
from chalkline.jobs import handouts
from chalkline.jobs.reports import publish_term1, publish_term2, publish_year
from chalkline.jobs.school import publish_all_sections
from chalkline.sources.workspace import new_folder


def term1_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every section's first-term report of category, exam, quarter and term grades."""
    return publish_term1(spark, folder, new_folder(spark, "term1"))


def term2_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the second-term report by last name; a higher exam grade replaces Q4 coursework."""
    return publish_term2(spark, folder, new_folder(spark, "term2"))


def year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both terms' grades and the year grade for students on the first-term roster."""
    return publish_year(spark, folder, new_folder(spark, "year"))


def all_sections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all three reports for every section and return the output manifest."""
    return publish_all_sections(spark, folder, new_folder(spark, "school"))


def export_section_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all reports, export CSV files per section, and return the exported records."""
    output_dir = new_folder(spark, "handouts")
    publish_all_sections(spark, folder, f"{output_dir}/published")
    handouts.export_section_reports(
        spark, f"{output_dir}/published", f"{output_dir}/files"
    )
    return handouts.read_exported_records(spark, f"{output_dir}/files")


def grade_by_syllabus(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the year's overall grades under the standard and revised syllabi."""
    syllabi = load_bundled_syllabi("standard", "revised")
    return scenarios.compare_syllabi(Gradebook.read(spark, folder), syllabi)


def term1_quiz(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-term quiz grades, dropping a low first quiz score."""
    return assessments.term1_quiz(Gradebook.read(spark, folder))


def term1_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-term test grades, which are null if a test is missing."""
    return assessments.term1_test(Gradebook.read(spark, folder))


def term1_coursework(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-term classwork and homework grades after dropping eligible low scores."""
    return coursework.term1_coursework(Gradebook.read(spark, folder))


def term2_quiz(spark: SparkSession, folder: str) -> DataFrame:
    """Compute second-term quiz grades using the catalog weights."""
    return assessments.term2_quiz(Gradebook.read(spark, folder))


def term2_coursework(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chapter homework grades, counting missing work as zero."""
    return coursework.term2_coursework(Gradebook.read(spark, folder))


def period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute strict and null-skipping quiz and test means by quarter, term and year."""
    return assessments.period_rollup(Gradebook.read(spark, folder))


def revision_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Rank second-term quizzes by the points that a revision could recover."""
    return revisions.revision_credit(Gradebook.read(spark, folder))


def q4_revision_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the Q4 quizzes that each student should revise."""
    return revisions.revision_plan(revision_credit(spark, folder), quarter_no=4)


def flag_lowest(spark: SparkSession, folder: str) -> DataFrame:
    """Rank homework within each cycle and flag the score that is eligible to be dropped."""
    return coursework.flag_lowest(Gradebook.read(spark, folder))


def drop_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Report which eligible scores were dropped, in which pass and against which mean."""
    return coursework.explain_drops(Gradebook.read(spark, folder))


def drop_convergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each section's coursework means converge over the drop passes."""
    return coursework.convergence_by_pass(Gradebook.read(spark, folder))


def quiz_drop_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each first quiz was dropped, and the grade if a missing quiz did not force a drop."""
    return assessments.compare_quiz_drop_rules(Gradebook.read(spark, folder))


def exam_replacement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the final exam replaced each student's Q4 coursework, and why."""
    return reports.exam_replacements(Gradebook.read(spark, folder))
