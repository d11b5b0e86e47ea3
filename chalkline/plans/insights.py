"""Analyses of grades and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook import progress, scenarios, standings, statistics
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.policy import ALTERNATIVE_POLICIES, CURRENT_POLICY
from chalkline.gradebook.reports import term1_grades, year_grades


def provisional_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-term grades from the available components and list the missing ones."""
    return scenarios.provisional_grades(term1_grades(Gradebook.read(spark, folder)))


def compare_grading_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each student's first-term grade under the current and alternative policies."""
    return scenarios.compare_policies(
        Gradebook.read(spark, folder), CURRENT_POLICY, ALTERNATIVE_POLICIES
    )


def exam_score_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exam score each student needs to reach 70, 80 and 90 percent."""
    return scenarios.exam_targets(term1_grades(Gradebook.read(spark, folder)))


def section_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each section's grade distribution by quarter, term and year."""
    return standings.grade_summary(year_grades(Gradebook.read(spark, folder)))


def student_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank students by year grade, within their section and across all sections."""
    return standings.ranks(year_grades(Gradebook.read(spark, folder)))


def quarter_declines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three students per section with the largest quarter-over-quarter grade drop."""
    return standings.steepest_declines(year_grades(Gradebook.read(spark, folder)))


def assessment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each section with the rest per assessment and report how often scores are capped."""
    return statistics.compare_section_results(Gradebook.read(spark, folder))


def score_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find score outliers per student and term, which are likely data entry errors."""
    return statistics.find_outliers(Gradebook.read(spark, folder))


def tab_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise score correlations between assessments."""
    return statistics.assessment_correlations(Gradebook.read(spark, folder))


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score percentiles per assessment across all sections."""
    return statistics.percentiles(Gradebook.read(spark, folder))


def missing_work_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more class days on which a student submitted no work."""
    return progress.missing_work_streaks(Gradebook.read(spark, folder))


def coursework_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each student's coursework mean with the section mean by cycle."""
    return progress.progress_by_cycle(Gradebook.read(spark, folder))
