"""Score sheet ingestion, validation and correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook import audits, identities, imports, reports
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.corrections import (
    TERM1_CLOSE,
    changes_since,
    apply_gradebook_edits,
)
from chalkline.jobs import corrections, ingest, workbooks
from chalkline.sources.tables import read_table
from chalkline.sources.workspace import new_folder


def scan_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Export the assessment tabs as CSV and load them into one clean table of capped scores."""
    output_dir = new_folder(spark, "assessments")
    ingest.export_assessments(spark, folder, f"{output_dir}/tabs")
    return ingest.load_assessments(
        spark, folder, output_dir, exported=f"{output_dir}/tabs"
    )


def scan_null_token(spark: SparkSession, folder: str) -> DataFrame:
    """Export homework as CSV and profile its columns using each term's null token."""
    export_dir = new_folder(spark, "homework")
    ingest.export_homework(spark, folder, export_dir)
    return ingest.profile_homework(spark, export_dir)


def import_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all workbooks with custom sheet titles and compute per-row control totals."""
    output_dir = new_folder(spark, "workbooks")
    titles = {"classwork": "In-class Work", "homework": "Practice/Home"}
    workbooks.export_workbooks(
        spark, folder, f"{output_dir}/files", *titles.values(), compressed=True
    )
    workbooks.import_workbooks(
        spark, f"{output_dir}/files", f"{output_dir}/tables", *titles.values()
    )
    return imports.control_totals(Gradebook.read(spark, f"{output_dir}/tables"), titles)


def score_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish normalized scores from all narrow and wide sheets as one long-format fact table."""
    return ingest.publish_score_facts(spark, folder, new_folder(spark, "facts"))


def validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sheet row that would break or distort grading, with the reason."""
    return ingest.publish_sheet_issues(spark, folder, new_folder(spark, "issues"))


def parse_column_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the column headers in coursework edits into cycle, day, chapter and quarter."""
    return ingest.parse_edit_labels(spark, folder, new_folder(spark, "labels"))


def audit_homework_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, conflicting or zero totals per section and the homework left unscored."""
    return audits.homework_totals(Gradebook.read(spark, folder))


def reconcile_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Find assessment scores that do not match the raw points, such as capped percentages."""
    return audits.find_unreconciled_scores(Gradebook.read(spark, folder))


def roster_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find students excluded by the roster rule and rostered students with a missing score."""
    return audits.roster_gaps(Gradebook.read(spark, folder))


def term_roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find students who left or joined between terms."""
    return audits.find_roster_changes(Gradebook.read(spark, folder))


def match_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Match each misspelled name to a student on the roster."""
    return identities.find_name_variants(Gradebook.read(spark, folder))


def resolve_student_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stable student IDs to rows, merging misspellings and separating same-name students."""
    return identities.assign_student_ids(Gradebook.read(spark, folder))


def year_grades_by_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year grades by student ID, recovering scores lost to typos and name collisions."""
    return identities.year_grades_by_id(Gradebook.read(spark, folder))


def merge_assessment_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge regrades, late entries and withdrawals into the stored assessment scores."""
    return corrections.merge_assessment_edits(
        spark, folder, new_folder(spark, "scores")
    )


def merge_classwork_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge cell corrections into the stored wide-format classwork sheets."""
    return corrections.merge_classwork_edits(
        spark, folder, new_folder(spark, "classwork")
    )


def merge_homework_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge cell corrections into the stored wide-format homework sheets."""
    return corrections.merge_homework_edits(
        spark, folder, new_folder(spark, "homework")
    )


def corrected_year_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year grades with all assessment, classwork and homework corrections applied."""
    edits_df = read_table(spark, folder, "score_edits")
    return reports.year_grades(
        apply_gradebook_edits(Gradebook.read(spark, folder), edits_df)
    )


def incremental_regrade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the students whose stored first-term grade changes when edits are applied."""
    return corrections.regrade_edited_students(
        spark, folder, new_folder(spark, "regrade")
    )


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each assessment score with its validity interval (SCD Type 2)."""
    return corrections.keep_score_history(spark, folder, new_folder(spark, "history"))


def changes_after_close(spark: SparkSession, folder: str) -> DataFrame:
    """Find first-term scores that differ from their values as of term close."""
    edits_df = read_table(spark, folder, "score_edits")
    return changes_since(
        Gradebook.read(spark, folder), edits_df, term=1, close=TERM1_CLOSE
    )
