"""Resumable batch job that grades every section of a school.

Sections are graded in batches (waves). Each wave writes its three reports to a new versioned
directory (an edition), then commits by pointing its sections at that edition in the manifest.
Readers only see committed editions, so they never read a partially written report, and a restarted
run skips the sections already in the manifest.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, agg_columns, alias_exprs
from chalkline.gradebook import assessments, audits, reports
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.gradebook.syllabus import STANDARD_SYLLABUS, Syllabus
from chalkline.jobs.reports import quarantine_rows, report_table
from chalkline.operators import ordered
from chalkline.operators.joins import join_salted
from chalkline.operators.rows import union_by_name
from chalkline.session import max_group_rows, run_concurrently
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize

OVERALL_COLUMN = {
    "term1": "ytd_overall",
    "term2": "sem2_overall",
    "year": "ytd_overall",
}

# Each wave scans the sheets for its section range, so default to few waves regardless of data size.
DEFAULT_WAVES = 3


class NotPublishedError(LookupError):
    """Raised when the requested report is not in the manifest."""


def publish_all_sections(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = CURRENT_POLICY,
    syllabus: Syllabus = STANDARD_SYLLABUS,
    regrade: Sequence[int] = (),
    sections_per_wave: int | None = None,
) -> DataFrame:
    """Grade sections not yet published under this policy and syllabus, and return the manifest.

    If ``regrade`` lists section ids, only those are recomputed. An interrupted run loses at most
    one wave: ``sections_per_wave`` sections, or a third of the pending sections by default.
    """
    book = Gradebook.read(spark, source, syllabus, checked=True)
    manifest = manifest_table(spark, output)
    is_first_run = not manifest.exists() and not regrade
    if regrade:
        regrade_expr = (
            f"explode(CAST({literal(sorted(set(regrade)))} AS ARRAY<BIGINT>))"
        )
        pending_df = spark.range(1).selectExpr(*alias_exprs(section_id=regrade_expr))
    elif is_first_run:
        pending_df = _distinct_sections(book)
    else:
        published_df = manifest.read().where(
            f"policy_id = {literal(_rules_hash(book, policy))}"
        )
        pending_df = _distinct_sections(book).join(
            published_df, "section_id", "left_anti"
        )
    pending_df = materialize(pending_df)

    predicates = wave_predicates(pending_df, sections_per_wave)
    for predicate in predicates or (["true"] if is_first_run else []):
        wave_df = pending_df.where(predicate)
        wave_book = _filter_gradebook(
            book, predicate, None if is_first_run else wave_df
        )
        manifest.replace_within(wave_df, _publish_edition(wave_book, output, policy))
    return manifest.read().drop("edition", "policy_id")


def read_published_report(
    spark: SparkSession, output: str, report_kind: str, section_id: int | None = None
) -> DataFrame:
    """Read the published ``term1``, ``term2`` or ``year`` report, optionally for one section."""
    entries = (
        manifest_table(spark, output)
        .read()
        .where(f"report_kind = {literal(report_kind)}")
    )
    if section_id is not None:
        entries = entries.where(f"section_id = {literal(section_id)}")
    editions = [row.edition for row in entries.select("edition").distinct().collect()]
    if not editions:
        raise NotPublishedError(
            f"no such {report_kind} report is published in {output}"
        )

    def read_current_rows(edition: str) -> DataFrame:
        table = report_table(spark, f"{output}/editions/{edition}", report_kind)
        if section_id is not None:
            return table.lookup(section_id)
        sections_df = entries.where(f"edition = {literal(edition)}").select(
            "section_id"
        )
        return _filter_by_sections(table.read(), sections_df, spread_by="student_name")

    return union_by_name(map(read_current_rows, editions))


def manifest_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the manifest table, which maps each section and report kind to its current edition.

    Adjacent section ids share a bucket, so a wave rewrites only the buckets covering its range.
    """
    key = ["section_id", "report_kind"]
    return StoredTable(
        spark, f"{output}/manifest", key, bucket_by="section_id DIV 4096"
    )


def wave_predicates(sections_df: DataFrame, sections_per_wave: int | None) -> list[str]:
    """Return one section id range predicate per wave, which scans can push down to skip files."""
    n_sections = sections_df.count()
    wave_size = sections_per_wave or math.ceil(n_sections / DEFAULT_WAVES) or 1
    numbered_df = ordered.with_running_aggregates(
        sections_df.selectExpr("*", "section_id IS NOT NULL AS is_section"),
        ["is_section"],
        ["section_id"],
        sliced=n_sections > max_group_rows(sections_df.sparkSession),
        n_ahead=ordered.sum_before("1"),
    )
    waves = numbered_df.groupBy(*agg_columns(wave=f"n_ahead DIV {int(wave_size)}"))
    ranges = waves.agg(
        *agg_columns(first="min(section_id)", last="max(section_id)")
    ).collect()
    return [
        f"section_id BETWEEN {first} AND {last}" for _, first, last in sorted(ranges)
    ]


def _rules_hash(book: Gradebook, policy: Policy) -> str:
    return hashlib.sha256(repr((policy, book.syllabus)).encode()).hexdigest()


def _distinct_sections(book: Gradebook) -> DataFrame:
    sheets = (audits.keyed_sheet_rows(book, kind) for kind in audits.SHEET_KINDS)
    return union_by_name(df.select("section_id") for df in sheets).distinct()


def _filter_by_sections(
    df: DataFrame, sections_df: DataFrame, spread_by: str
) -> DataFrame:
    return join_salted(
        df, sections_df, ["section_id"], spread_by=spread_by, how="left_semi"
    )


def _filter_gradebook(
    book: Gradebook, predicate: str, sections_df: DataFrame | None
) -> Gradebook:
    filtered = book.narrowed(lambda df: df.where(predicate))
    if sections_df is None:
        return filtered
    return filtered.narrowed(
        lambda df: _filter_by_sections(df, sections_df, spread_by="student_name")
    )


def _publish_edition(book: Gradebook, output: str, policy: Policy) -> DataFrame:
    """Write the gradebook's three reports as a new edition and return its manifest rows."""
    spark = book.assessment_rows.sparkSession
    edition = uuid.uuid4().hex
    rules_hash = _rules_hash(book, policy)
    edition_dir = f"{output}/editions/{edition}"
    tables = {kind: report_table(spark, edition_dir, kind) for kind in OVERALL_COLUMN}
    term2_grades_df = reports.term2_grades(book, policy)

    def write_in_list_order(
        kind: str, grades_df: DataFrame, roster_df: DataFrame
    ) -> DataFrame:
        has_large_section = ordered.has_large_group(roster_df, ["section_id"])
        return tables[kind].replace(reports.in_list_order(grades_df, has_large_section))

    term1_df, term2_df, sections_df, _ = run_concurrently(
        spark,
        lambda: tables["term1"].replace(reports.term1_grades(book, policy)),
        lambda: write_in_list_order(
            "term2", term2_grades_df, assessments.roster_rows(book, term=2)
        ),
        lambda: materialize(_distinct_sections(book)),
        lambda: quarantine_rows(
            book, f"{edition_dir}/ignored_rows", audits.SHEET_KINDS
        ),
    )
    year_df = write_in_list_order(
        "year", reports.join_terms(term1_df, term2_df), term1_df
    )

    grade_dfs = [
        report_df.selectExpr(
            "section_id",
            "student_name",
            *alias_exprs(report_kind=literal(kind), overall=OVERALL_COLUMN[kind]),
        )
        for kind, report_df in {
            "term1": term1_df,
            "term2": term2_df,
            "year": year_df,
        }.items()
    ]
    placeholder_df = sections_df.selectExpr(
        "*", f"explode({literal(list(tables))}) AS report_kind"
    )
    return (
        union_by_name([*grade_dfs, placeholder_df])
        .groupBy("section_id", "report_kind")
        .agg(
            *agg_columns(
                n_students="count(student_name)",
                n_graded="count(overall)",
                mean_overall="avg(overall)",
            )
        )
        .selectExpr(
            "*", *alias_exprs(edition=literal(edition), policy_id=literal(rules_hash))
        )
    )
