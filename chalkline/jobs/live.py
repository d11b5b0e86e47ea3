"""Streaming jobs that read from a source directory.

Each job processes the files added since its last run and returns its table, or keeps running if
``every`` sets a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook.book import Gradebook
from chalkline.sources.tables import stream_table
from chalkline.streaming import edits, markets


def current_cells(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest correction for each cell, handling late and duplicate events."""
    return edits.maintain_current_cells(
        stream_table(spark, source, "score_edits"), output, every
    )


def quiz_standings(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each student's first-term quiz grade with all corrections applied."""
    edit_stream = stream_table(spark, source, "score_edits")
    return edits.maintain_quiz_standings(
        Gradebook.read(spark, source), edit_stream, output, every
    )


def edit_activity(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain correction counts per section and day, including late-arrival counts."""
    return edits.maintain_edit_activity(
        stream_table(spark, source, "score_edits"), output, every
    )


def marking_sessions(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Sessionize each grader's corrections."""
    return edits.maintain_marking_sessions(
        stream_table(spark, source, "score_edits"), output, every
    )


def equilibria(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each market's clearing price from the schedules submitted so far."""
    return markets.maintain_equilibria(
        stream_table(spark, source, "schedule_points"), output, every
    )


def outlooks(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each market's price and quantity outlook over a four-week sliding window."""
    return markets.maintain_outlooks(
        stream_table(spark, source, "market_shocks"), output, every
    )


def monthly_figures(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each market's current monthly figures with all revisions applied."""
    reports = stream_table(spark, source, "market_observations")
    return markets.maintain_monthly_figures(reports, output, every)


def first_reports(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> DataFrame:
    """Join each event to the first subsequent report for the same market and month."""
    events = stream_table(spark, source, "market_shocks")
    reports = stream_table(spark, source, "market_observations")
    return markets.maintain_first_reports(events, reports, output, every)
