"""Streaming queries, each returning its output table after the entire feed is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs import live
from chalkline.sources.workspace import new_folder


def stream_current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest correction for each cell, handling late and duplicate events."""
    return live.current_cells(spark, folder, new_folder(spark, "current-cells"))


def stream_quiz_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's first-term quiz grade with all corrections applied."""
    return live.quiz_standings(spark, folder, new_folder(spark, "quiz-standings"))


def stream_edit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and late-arriving corrections per section and day."""
    return live.edit_activity(spark, folder, new_folder(spark, "edit-activity"))


def stream_marking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each grader's corrections into sessions."""
    return live.marking_sessions(spark, folder, new_folder(spark, "marking-sessions"))


def stream_market_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's clearing price from the schedules submitted so far."""
    return live.equilibria(spark, folder, new_folder(spark, "equilibria"))


def stream_shock_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's price and quantity outlook over a four-week sliding window."""
    return live.outlooks(spark, folder, new_folder(spark, "outlooks"))


def stream_observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's monthly observations after upserting all revisions."""
    return live.monthly_figures(spark, folder, new_folder(spark, "monthly-figures"))


def stream_shock_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the first subsequent report for the same market and month."""
    return live.first_reports(spark, folder, new_folder(spark, "first-reports"))
