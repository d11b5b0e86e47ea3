"""Jobs that apply the corrections feed to stored tables.

Every job is safe to restart and to rerun as the feed grows: each step writes absolute values by
key, so it is idempotent, and an older edit never overwrites a newer one. The tables are bucketed
by student, so a batch rewrites only the affected students' buckets, and a large section is
distributed across many buckets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, alias_exprs, quoted
from chalkline.gradebook import assessments, corrections, reports, sheets
from chalkline.gradebook.book import (
    IS_SHEET_STUDENT,
    IS_TOTALS_ROW,
    SCORE_KEY,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.syllabus import STANDARD_SYLLABUS, Syllabus
from chalkline.jobs.reports import report_table
from chalkline.operators.ordered import has_large_group
from chalkline.operators.rows import union_by_name
from chalkline.session import run_concurrently
from chalkline.sources.store import StoredTable, arrival_ordered_table
from chalkline.sources.tables import read_table
from chalkline.sources.workspace import materialize

_NULL_TIMESTAMP = "CAST(NULL AS TIMESTAMP_NTZ)"


def incremental_batches(
    edits: DataFrame, n_batches: int, last_bookmark: str | None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (bookmark, batch) pairs of edits received after ``last_bookmark``, in equal time intervals.

    A bookmark holds a high-water mark and a checksum of the edits received up to it. If that part of
    the feed has changed, the checksum no longer matches and all edits are reprocessed.
    """

    def build_bookmark(cutoff: str) -> str:
        received_edits = edits.where(f"received_at <= {cutoff}")
        return json.dumps(
            [
                cutoff,
                *received_edits.selectExpr("count(*)", "sum(hash(edit_id))").first(),
            ]
        )

    is_new = "true"
    if (
        last_bookmark
        and build_bookmark(high_water_mark := json.loads(last_bookmark)[0])
        == last_bookmark
    ):
        is_new = f"received_at > {high_water_mark}"
    min_ts, max_ts = (
        edits.where(is_new).selectExpr("min(received_at)", "max(received_at)").first()
    )
    if min_ts is None:
        return
    batch_ends = {
        max_ts - (max_ts - min_ts) * remaining / n_batches
        for remaining in range(n_batches)
    }
    for batch_end in map(literal, sorted(batch_ends)):
        yield build_bookmark(batch_end), edits.where(
            f"{is_new} AND received_at <= {batch_end}"
        )
        is_new = f"received_at > {batch_end}"


def merge_assessment_edits(
    spark: SparkSession, source: str, output: str, n_batches: int = 3
) -> DataFrame:
    """Merge regrades, late entries and withdrawals into the stored assessment scores."""
    book = Gradebook.read(spark, source)
    edits = read_table(spark, source, "score_edits")
    items = list(book.catalog)
    scores = _student_bucketed_table(spark, f"{output}/corrected_scores", SCORE_KEY)
    edit_state = _student_bucketed_table(spark, f"{output}/last_score_edits", SCORE_KEY)
    quarantine = arrival_ordered_table(
        spark, f"{output}/unusable_assessment_edits", "edit_id"
    )

    def merge_batches() -> None:
        if not scores.exists():
            null_edit_id = "CAST(NULL AS BIGINT) AS last_edit_id"
            initial_scores = assessments.counted_scores(book.assessment_rows, items)
            scores.replace(initial_scores.selectExpr(*SCORE_KEY, "score", null_edit_id))
        for bookmark, batch in incremental_batches(edits, n_batches, scores.bookmark()):
            latest_edits = _upsert_latest_edits(
                edit_state, corrections.assessment_edits(batch, items)
            )
            changes = latest_edits.selectExpr(
                *SCORE_KEY, "score", "edit_id last_edit_id", "is_removal"
            )
            scores.upsert(changes, delete_flag="is_removal", bookmark=bookmark)

    invalid_edits = corrections.unusable_assessment_edits(edits, book.catalog)
    run_concurrently(spark, merge_batches, lambda: quarantine.upsert(invalid_edits))
    return scores.read()


def merge_classwork_edits(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply cell corrections to the stored wide classwork sheets, inserting rows for new students."""
    return _merge_cell_edits(spark, source, output, "classwork")


def merge_homework_edits(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply cell corrections to the stored wide homework sheets, inserting rows for new students."""
    return _merge_cell_edits(spark, source, output, "homework")


def regrade_edited_students(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
) -> DataFrame:
    """Apply assessment edits to the stored first-term report and return the grade changes.

    A grade depends only on the student's own rows and the section's homework totals, so only
    students with an edit are regraded. ``policy`` and ``syllabus`` must match the stored report's.
    ``grade_changes`` retains every run's changes under the ``report_version`` they were diffed against.
    """
    book = Gradebook.read(spark, source, syllabus)
    raw_edits = read_table(spark, source, "score_edits")
    edits = corrections.assessment_edits(raw_edits, book.catalog.of(1), cap=None)
    edited_students = materialize(edits.select(*STUDENT_KEY).distinct())
    report = report_table(spark, output, "term1")

    def filter_to_edited(df: DataFrame) -> DataFrame:
        return df.join(edited_students, list(STUDENT_KEY), "left_semi")

    def load_or_init_grades() -> DataFrame:
        if not report.exists():
            report.replace(reports.term1_grades(book, policy))
        return report.read_within(edited_students)

    def recompute_grades() -> DataFrame:
        homework = book.sheet("homework")
        corrected_book = book.amended(
            assessment_rows=corrections.apply_assessment_edits(
                filter_to_edited(book.assessment_rows), edits
            ),
            classwork_sheets=filter_to_edited(book.sheet("classwork")),
            homework_sheets=union_by_name(
                [
                    homework.where(IS_TOTALS_ROW),
                    filter_to_edited(homework.where(IS_SHEET_STUDENT)),
                ]
            ),
        )
        return materialize(reports.term1_grades(corrected_book, policy))

    old_grades, new_grades = run_concurrently(
        spark, load_or_init_grades, recompute_grades
    )
    change_log = StoredTable(
        spark,
        f"{output}/grade_changes",
        [*STUDENT_KEY, "report_version"],
        bucket_by="report_version",
    )
    changes = corrections.grade_changes(old_grades, new_grades)
    changes = change_log.upsert(
        changes.selectExpr("*", f"{report.version()}L AS report_version")
    )
    report.replace_within(edited_students, new_grades)
    return changes.drop("report_version")


def keep_score_history(
    spark: SparkSession, source: str, output: str, n_batches: int = 2
) -> DataFrame:
    """Maintain the SCD Type 2 history of assessment scores, handling late-arriving edits.

    A no-op edit can become a change once a late edit is inserted before it, so all edits are kept
    in a log, from which each batch rebuilds the affected scores. Adding an edit never reduces a
    score's version count, so upserting the rebuilt versions overwrites all the old ones.
    """
    book = Gradebook.read(spark, source)
    edits = read_table(spark, source, "score_edits")
    items = list(book.catalog)
    history = _student_bucketed_table(
        spark, f"{output}/score_history", [*SCORE_KEY, "version_no"]
    )
    edit_log = _student_bucketed_table(
        spark, f"{output}/edit_ledger", [*SCORE_KEY, "edit_id"]
    )
    if not history.exists():
        initial_scores = assessments.counted_scores(book.assessment_rows, items)
        unbounded_validity = alias_exprs(
            valid_from=_NULL_TIMESTAMP, valid_to=_NULL_TIMESTAMP
        )
        history.replace(
            initial_scores.selectExpr(
                *SCORE_KEY, "1 AS version_no", "score", *unbounded_validity
            )
        )

    for bookmark, batch in incremental_batches(edits, n_batches, history.bookmark()):
        valid_edits = corrections.assessment_edits(batch, items).drop(
            "received_at", "is_removal"
        )
        edited_keys = (
            edit_log.upsert(valid_edits.distinct()).select(*SCORE_KEY).distinct()
        )
        base_versions = history.read_within(edited_keys).where("valid_from IS NULL")
        entries = union_by_name(
            [
                edit_log.read_within(edited_keys),
                base_versions.select(*SCORE_KEY, "score"),
            ]
        )
        entries = materialize(entries)
        versions = corrections.build_score_history(
            entries, sliced=has_large_group(entries, SCORE_KEY)
        )
        history.upsert(versions, bookmark=bookmark)
    return history.read()


def _student_bucketed_table(
    spark: SparkSession, path: str, key: Sequence[str]
) -> StoredTable:
    return StoredTable(spark, path, key, bucket_by=STUDENT_KEY)


def _upsert_latest_edits(edit_state: StoredTable, edits: DataFrame) -> DataFrame:
    """Upsert and return the latest edit seen so far for each key in ``edits``.

    Deletes are kept as tombstones, so an older, late-arriving edit cannot overwrite or restore a row.
    """
    if edit_state.exists():
        edits = union_by_name(
            [edits, edit_state.read_within(edits.select(*edit_state.key).distinct())]
        )
    return edit_state.upsert(corrections.get_latest_edits(edits, edit_state.key))


def _merge_cell_edits(
    spark: SparkSession, source: str, output: str, sheet_kind: str
) -> DataFrame:
    book = Gradebook.read(spark, source)
    edits = read_table(spark, source, "score_edits")
    items = book.columns(sheet_kind)
    sheet = _student_bucketed_table(
        spark, f"{output}/corrected_{sheet_kind}", STUDENT_KEY
    )
    edit_state = _student_bucketed_table(
        spark, f"{output}/last_{sheet_kind}_edits", [*STUDENT_KEY, "column_label"]
    )
    quarantine = arrival_ordered_table(
        spark, f"{output}/unusable_{sheet_kind}_edits", "edit_id"
    )

    def merge_batches() -> None:
        if not sheet.exists():
            score_cols = [quoted(item.column) for item in items]
            students = sheets.deduplicate_student_rows(book.sheet(sheet_kind))
            sheet.replace(
                students.selectExpr(*STUDENT_KEY, "false AS is_new", *score_cols)
            )
        patch_exprs = [
            "coalesce(is_new, true) AS is_new",
            *corrections.patched_cells(items),
        ]
        for bookmark, batch in incremental_batches(edits, 1, sheet.bookmark()):
            latest_edits = _upsert_latest_edits(
                edit_state, corrections.cell_edits(batch, book, sheet_kind)
            )
            existing_rows = sheet.read_within(latest_edits.select(*STUDENT_KEY))
            joined = corrections.build_patches(latest_edits).join(
                existing_rows, list(STUDENT_KEY), "left"
            )
            sheet.upsert(
                joined.selectExpr(*STUDENT_KEY, *patch_exprs), bookmark=bookmark
            )

    invalid_edits = corrections.invalid_cell_edits(edits, book, sheet_kind)
    run_concurrently(spark, merge_batches, lambda: quarantine.upsert(invalid_edits))
    return sheet.read()
