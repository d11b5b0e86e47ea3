"""Streaming tables derived from score corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chalkline.functions.calendar import minute_of_day
from chalkline.functions.sql import literal, agg_columns, alias_exprs
from chalkline.gradebook import assessments, corrections
from chalkline.gradebook.book import SCORE_KEY, STUDENT_KEY, Gradebook
from chalkline.gradebook.catalog import Catalog
from chalkline.operators.rows import union_by_name
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize
from chalkline.streaming.runner import Flow, quarantine_flow, run_flows
from chalkline.streaming.state import updated_groups

CELL_KEY = ("section_id", "tab", "column_label", "student_name")
LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
SESSION_GAP_MINUTES = 30


def maintain_current_cells(
    edits: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest correction for each cell, deleting the cell if it is a removal."""
    cells = StoredTable(
        edits.sparkSession, f"{output}/current_cells", CELL_KEY, bucket_by=STUDENT_KEY
    )
    latest = (
        edits.where("student_name IS NOT NULL AND column_label IS NOT NULL")
        .dropDuplicates(["edit_id"])
        .groupBy(*CELL_KEY)
        .agg(
            *agg_columns(
                last="max(struct(edited_at, edit_id, new_value, is_removal))",
                n_edits="count(*)",
            )
        )
        .selectExpr(
            *CELL_KEY,
            "last.new_value",
            "last.edited_at",
            "last.edit_id",
            "n_edits",
            "last.is_removal",
        )
    )
    reject_rules = {
        "no_student": "student_name IS NULL",
        "no_column": "column_label IS NULL",
    }
    run_flows(
        output,
        Flow(
            "current_cells",
            latest,
            lambda batch: cells.upsert(batch, delete_flag="is_removal"),
        ),
        quarantine_flow(edits, reject_rules, output, "rejected_edits", "edit_id"),
        every=every,
    )
    return cells.read()


def maintain_quiz_standings(
    gradebook: Gradebook, edits: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each student's first-term quiz grade, seeded from the sheets.

    Sheet scores enter the stream once with a null timestamp, so any edit takes precedence. State
    holds each student's latest entry per quiz, so a batch regrades only the affected students.
    """
    spark = edits.sparkSession
    quizzes = gradebook.catalog.of(1, "quiz")
    standings = StoredTable(
        spark, f"{output}/quiz_standings", STUDENT_KEY, bucket_by=STUDENT_KEY
    )
    seed_table = StoredTable(spark, f"{output}/starting_scores", SCORE_KEY)
    if not seed_table.exists():
        scores = assessments.counted_scores(gradebook.assessment_rows, quizzes)
        seed_table.replace(scores.select(*SCORE_KEY, "score"))

    latest_entry_exprs, score_exprs = {}, {}
    for quiz in quizzes:
        col = f"entry_{quiz.slot}"
        latest_entry_exprs[col] = (
            "max(struct(edited_at, edit_id, score, is_removal))"
            f" FILTER (WHERE tab = {literal(quiz.tab)})"
        )
        score_exprs |= {
            quiz.score: f"{col}.score",
            quiz.row_no: f"IF(NOT {col}.is_removal, 0, NULL)",
        }
    seed_scores = seed_table.read_stream().selectExpr("*", "false AS is_removal")
    pivoted_scores = (
        union_by_name([corrections.assessment_edits(edits, quizzes), seed_scores])
        .groupBy(*STUDENT_KEY)
        .agg(*agg_columns(**latest_entry_exprs))
        .selectExpr(*STUDENT_KEY, *alias_exprs(**score_exprs))
    )
    upsert_batch = partial(standings.upsert, delete_flag="is_off")
    updated_standings = _quiz_standings(pivoted_scores, gradebook.catalog)
    run_flows(
        output, Flow("quiz_standings", updated_standings, upsert_batch), every=every
    )
    return standings.read()


def maintain_edit_activity(
    edits: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of edits, removals, affected students and late arrivals per section.

    Streaming does not support distinct counts, so each edit is expanded into an edit row and a
    student-day row. A single pass deduplicates both before aggregation.
    """
    spark = edits.sparkSession
    daily_key = ["section_id", "edit_date"]
    activity = StoredTable(
        spark, f"{output}/edit_activity", daily_key, bucket_by="edit_date"
    )
    stack_expr = f"""stack(2,
        edit_id, NULL, is_removal, received_at - edited_at > {LATE_ARRIVAL_THRESHOLD},
        NULL, student_name, false, false
    ) AS (edit_id, student_name, is_removal, is_late)"""
    counts = (
        edits.selectExpr(
            "section_id", "CAST(edited_at AS DATE) AS edit_date", stack_expr
        )
        .dropDuplicates([*daily_key, "edit_id", "student_name"])
        .groupBy(*daily_key)
        .agg(
            *agg_columns(
                n_edits="count(edit_id)",
                n_removals="count_if(is_removal)",
                n_students="count(student_name)",
                n_late="count_if(is_late)",
            )
        )
    )
    run_flows(output, Flow("edit_activity", counts, activity.upsert), every=every)
    return activity.read()


def maintain_marking_sessions(
    edits: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each editor's sessions, split on gaps longer than ``SESSION_GAP_MINUTES``.

    Spark's session windows emit a session only after a watermark closes it to late edits. Instead,
    edits are counted in tumbling windows as long as the gap, so no window spans two sessions. Each
    editor's windows are kept in map state, which is bounded by elapsed time rather than edit count,
    and each micro-batch re-sessionizes the windows of the affected editors.
    """
    spark = edits.sparkSession
    window_key = ["edit_date", "slot_no"]
    sessions = StoredTable(
        spark,
        f"{output}/marking_sessions",
        ["editor_id", "started_at"],
        bucket_by="editor_id",
    )
    counts = (
        edits.where("editor_id IS NOT NULL")
        .selectExpr("edit_id", "editor_id", "edited_at", "is_removal")
        .dropDuplicates(["edit_id"])
        .selectExpr(
            "*",
            "CAST(edited_at AS DATE) AS edit_date",
            f"{minute_of_day('edited_at')} DIV {SESSION_GAP_MINUTES} AS slot_no",
        )
        .groupBy("editor_id", *window_key)
        .agg(
            *agg_columns(
                started_at="min(edited_at)",
                ended_at="max(edited_at)",
                n_edits="count(*)",
                n_removals="count_if(is_removal)",
            )
        )
    )

    def rebuild_sessions(batch: DataFrame) -> None:
        batch = materialize(batch)
        sessions.replace_within(
            batch.select("editor_id").distinct(), _sessionize(batch)
        )

    windows = updated_groups(counts, ["editor_id"], window_key)
    run_flows(output, Flow("marking_sessions", windows, rebuild_sessions), every=every)
    return sessions.read()


def _quiz_standings(pivoted_scores: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute standings from pivoted scores; ``is_off`` flags students not on the roster."""
    return pivoted_scores.selectExpr(
        *STUDENT_KEY,
        *alias_exprs(
            first_dropped=assessments.is_first_quiz_dropped(catalog),
            ytd_quiz=assessments.term1_quiz_means(catalog)["ytd_quiz"],
            is_off=f"NOT {catalog.first(1, 'quiz').listed}",
        ),
    )


def _sessionize(windows: DataFrame) -> DataFrame:
    over = "OVER (PARTITION BY editor_id ORDER BY started_at)"
    is_same_session = (
        f"started_at - lag(ended_at) {over} <= INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    return (
        windows.selectExpr("*", f"IF({is_same_session}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) {over} AS session_no")
        .groupBy("editor_id", "session_no")
        .agg(
            *agg_columns(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                n_edits="sum(n_edits)",
                n_removals="sum(n_removals)",
            )
        )
        .drop("session_no")
    )
