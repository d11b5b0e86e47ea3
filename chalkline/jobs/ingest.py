"""Jobs that export, load, unpivot and validate score sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.gradebook import audits, corrections, facts
from chalkline.gradebook.book import SCORE_KEY, Gradebook
from chalkline.gradebook.syllabus import (
    MISSING_TOKENS,
    STANDARD_SYLLABUS,
    Syllabus,
    column_of,
)
from chalkline.jobs.reports import quarantine_rows
from chalkline.session import run_concurrently
from chalkline.sources import exports
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import read_table
from chalkline.sources.workspace import materialize


def export_assessments(spark: SparkSession, source: str, output: str) -> None:
    """Write all assessment rows to a new directory as CSV files, partitioned by tab title."""
    exports.write_tabs(read_table(spark, source, "assessment_rows"), output)


def export_homework(spark: SparkSession, source: str, output: str) -> None:
    """Write the homework sheets to a new directory as CSV files with the source sheet headers."""
    book = Gradebook.read(spark, source)
    headers = {item.column: item.header for item in book.columns("homework")}
    exports.write_sheet(book.sheet("homework"), output, headers)


def load_assessments(
    spark: SparkSession, source: str, output: str, exported: str
) -> DataFrame:
    """Load the CSV tabs in ``exported`` into one stored table of capped scores.

    ``source`` supplies the catalog. Unknown tabs and ignored rows are written to separate tables.
    """
    rows = exports.read_assessment_tabs(spark, exported).drop("points", "remark")
    book = Gradebook.read(spark, source).replacing(assessment_rows=materialize(rows))
    rows, catalog = book.assessment_rows, book.catalog
    scores = StoredTable(spark, f"{output}/assessment_scores", SCORE_KEY)
    unknown_tabs = StoredTable(spark, f"{output}/unknown_tabs", ["section_id", "tab"])
    loaded_scores, *_ = run_concurrently(
        spark,
        lambda: scores.replace(facts.assessment_scores(rows, catalog)),
        lambda: unknown_tabs.replace(audits.unknown_tabs(rows, catalog)),
        lambda: quarantine_rows(book, f"{output}/ignored_rows", ["assessment"]),
    )
    return loaded_scores


def profile_homework(spark: SparkSession, exported: str) -> DataFrame:
    """Read exported homework with each term's missing-value token, and profile every column."""
    headers = exports.sheet_headers(spark, exported)
    items = STANDARD_SYLLABUS.items("homework", map(column_of, headers))
    missing_tokens = {
        h: MISSING_TOKENS[item.term] for h, item in zip(headers, items, strict=True)
    }
    sheet = exports.read_sheet(spark, exported, missing_tokens)
    return audits.profile_cells(sheet.toDF(*map(column_of, sheet.columns)), items)


def facts_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the score fact table, partitioned by term. Use ``lookup`` to read one section."""
    path = f"{output}/score_facts"
    return StoredTable(
        spark, path, facts.FACT_KEY, partition_by=["term"], bucket_by="section_id"
    )


def publish_score_facts(
    spark: SparkSession,
    source: str,
    output: str,
    syllabus: Syllabus = STANDARD_SYLLABUS,
) -> DataFrame:
    """Write the scores from all sheets to one long-format fact table."""
    book = Gradebook.read(spark, source, syllabus, checked=True)
    return facts_table(spark, output).replace(facts.score_facts(book))


def publish_sheet_issues(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate the table schemas, then write every invalid row with its failure reasons."""
    issues = audits.find_sheet_issues(Gradebook.read(spark, source, checked=True))
    return StoredTable(spark, f"{output}/sheet_issues", audits.ISSUE_KEY).replace(
        issues
    )


def parse_edit_labels(
    spark: SparkSession,
    source: str,
    output: str,
    syllabus: Syllabus = STANDARD_SYLLABUS,
) -> DataFrame:
    """Parse the column labels of coursework edits, and quarantine edits with a malformed label."""
    edits = read_table(spark, source, "score_edits")
    quarantine = StoredTable(spark, f"{output}/mislabelled_edits", ["edit_id"])
    quarantine.replace(corrections.mislabelled_edits(edits, syllabus))
    return corrections.parse_column_labels(edits, syllabus)
