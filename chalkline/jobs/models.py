"""Jobs that train models on a source directory. Each saves its model and returns its predictions.

Set ``model_from`` to the output directory of an earlier run to reuse its model without retraining.
This lets last year's model score this year's students, whose outcomes are not known yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.reports import term1_grades, year_grades
from chalkline.gradebook.syllabus import STANDARD_SYLLABUS, Syllabus
from chalkline.models import forecasts, headlines, imputation, profiles
from chalkline.sources.tables import read_table


def forecast_exams(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
    model_from: str | None = None,
) -> DataFrame:
    """Train a model on the term's coursework, and predict every student's exam score."""
    term1 = term1_grades(Gradebook.read(spark, source, syllabus), policy)
    return forecasts.forecast_exams(term1, output, model_from)


def forecast_risk(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
    model_from: str | None = None,
) -> DataFrame:
    """Train a model on first-quarter results, and predict every student's risk of a low year grade."""
    grades = year_grades(Gradebook.read(spark, source, syllabus), policy)
    return forecasts.forecast_risk(grades, output, model_from)


def impute_scores(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Impute scores for the assessments that students missed."""
    return imputation.impute_scores(Gradebook.read(spark, source), output)


def profile_students(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
) -> DataFrame:
    """Cluster students with complete first-term grades into performance profiles."""
    term1 = term1_grades(Gradebook.read(spark, source, syllabus), policy)
    return profiles.assign_profiles(term1, output)


def label_headlines(
    spark: SparkSession, source: str, output: str, model_from: str | None = None
) -> DataFrame:
    """Train a headline classifier on analysts' labels, and predict a label for every event."""
    return headlines.label_headlines(
        read_table(spark, source, "market_shocks"), output, model_from
    )
