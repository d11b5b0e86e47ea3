"""Tests for report publishing: output tables, quarantined rows and reruns."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from chalkline.gradebook.policy import Policy
from chalkline.gradebook.reports import count_roster_rows
from chalkline.jobs import handouts, reports, school
from chalkline.sources.tables import SchemaError
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_by_key,
    read_stored_table,
)
from tests.support.crashes import crash
from tests.support.tables import TABS, append_table_file, write_data_folder
from tests.support.worked_class import make_assessment_rows, make_example_class_tables


@pytest.fixture
def source(tmp_path):
    tables = make_example_class_tables(1, 2, 3)
    base_row = {"section_id": 2, "tab": TABS[8], "score": 0.0}
    tables["assessment_rows"] += [
        base_row | {"row_no": 50, "student_name": None},
        base_row | {"row_no": 51, "student_name": "Ada One"},
        base_row | {"row_no": 52, "student_name": "Mia van Berg"},
    ]
    return write_data_folder(tmp_path / "source", tables)


def test_term1_report_is_stored_by_section_and_overwritten_on_rerun(
    spark, source, output
):
    reports.publish_term1(spark, source, output, Policy(participation=0.0))
    report_df = reports.publish_term1(spark, source, output)
    table = reports.report_table(spark, output, "term1")
    assert_matches_sql(table.read(), source, "term1_report")
    assert_same_rows(table.lookup(2), report_df.where("section_id = 2"))
    ignored_df = read_stored_table(spark, output, "term1_ignored_rows").select(
        "section_id", "row_no", "issue"
    )
    assert sorted(ignored_df.collect()) == [
        (2, 50, "blank_name"),
        (2, 51, "repeated_name"),
    ]


def test_unknown_column_fails_job_before_writing(spark, source, output):
    append_table_file(
        source, "homework_sheets", [{"section_id": 1, "row_no": 90, "notes": "see me"}]
    )
    with pytest.raises(SchemaError, match="notes"):
        reports.publish_term1(spark, source, output)
    assert not Path(output).exists()


def test_strict_names_fails_term2_and_records_irregular_names(spark, source, output):
    with pytest.raises(reports.IrregularNameError):
        reports.publish_term2(spark, source, output, strict_names=True)
    assert read_stored_table(spark, output, "term2_irregular_names").collect() == [
        (2, "Mia van Berg")
    ]
    assert not reports.report_table(spark, output, "term2").exists()


def test_roster_counts_include_section_sizes_and_irregular_names(spark):
    roster = [
        (1, "Ada One"),
        (1, "Mia van Berg"),
        (1, "Mia van Berg"),
        (2, "Cy"),
        (3, "Bo Two"),
    ]
    counts_df = count_roster_rows(
        spark.createDataFrame(roster, "section_id long, student_name string")
    )
    sizes = {(1, None, 3), (2, None, 1), (3, None, 1)}
    assert set(counts_df.collect()) == sizes | {(1, "Mia van Berg", 2), (2, "Cy", 1)}


def test_year_report_can_reuse_stored_term1_report(spark, source, output, tmp_path):
    reports.publish_year(spark, source, output)
    without_classwork = make_example_class_tables(1, 2, 3) | {"classwork_sheets": []}
    updated_source = write_data_folder(tmp_path / "later", without_classwork)
    year_df = reports.publish_year(
        spark, updated_source, f"{output}-again", term1_from=output
    )
    assert_matches_sql(year_df, source, "year_report")


def test_publish_all_sections_resumes_after_crash_and_is_noop_once_complete(
    spark, source, output
):
    with crash("replace_within", "manifest", call_no=2, after_writing=False):
        school.publish_all_sections(spark, source, output, sections_per_wave=2)
    published_sections_df = (
        school.read_published_report(spark, output, "year")
        .select("section_id")
        .distinct()
    )
    assert sorted(published_sections_df.collect()) == [(1,), (2,)]
    committed_entries = set(read_stored_table(spark, output, "manifest").collect())

    manifest_df = school.publish_all_sections(
        spark, source, output, sections_per_wave=2
    )
    assert committed_entries < set(
        read_stored_table(spark, output, "manifest").collect()
    )
    assert_matches_sql(manifest_df, source, "all_sections_report")
    for kind in school.OVERALL_COLUMN:
        assert_matches_sql(
            school.read_published_report(spark, output, kind), source, f"{kind}_report"
        )

    files = set(Path(output).rglob("*"))
    assert_same_rows(school.publish_all_sections(spark, source, output), manifest_df)
    assert set(Path(output).rglob("*")) == files


def test_crash_with_default_settings_loses_only_one_batch(spark, source, output):
    with crash("replace_within", "manifest", call_no=3, after_writing=False):
        school.publish_all_sections(spark, source, output)
    committed_entries = set(read_stored_table(spark, output, "manifest").collect())
    assert {entry.section_id for entry in committed_entries} == {1, 2}
    school.publish_all_sections(spark, source, output)
    assert committed_entries < set(
        read_stored_table(spark, output, "manifest").collect()
    )


def test_wave_predicates_split_sections_into_batches_of_requested_size(cramped):
    sections_df = cramped.range(0, 2199, 3).toDF("section_id")
    predicates = school.wave_predicates(sections_df, sections_per_wave=10)
    ranges = [(first, min(first + 27, 2196)) for first in range(0, 2199, 30)]
    assert predicates == [
        f"section_id BETWEEN {first} AND {last}" for first, last in ranges
    ]


def test_export_writes_files_per_section_and_overwrites_on_rerun(spark, source, output):
    special_chars_name = ' Zoé "Z",\r\nZed '
    append_table_file(
        source,
        "assessment_rows",
        make_assessment_rows(TABS[:1], {special_chars_name: [1]}, section=4),
    )
    school.publish_all_sections(spark, source, output, sections_per_wave=4)
    export_dir = Path(f"{output}-files")

    def read_name_column(file: str) -> list[str]:
        with (export_dir / file).open(encoding="utf-8", newline="") as csv_file:
            return [row[1] for row in csv.reader(csv_file)]

    handouts.export_section_reports(
        spark, output, str(export_dir), section=2, report="year"
    )
    assert [str(file.relative_to(export_dir)) for file in export_dir.rglob("*.*")] == [
        "year/2.csv"
    ]
    (export_dir / "year/2.csv").write_text("outdated")
    handouts.export_section_reports(spark, output, str(export_dir))
    assert len(list(export_dir.glob("*/*"))) == 12
    assert read_name_column("year/2.csv") == [
        "student_name",
        "Di Four",
        "Ada One",
        "Cy Three",
        "Bo Two",
    ]
    assert read_name_column("term1/4.csv") == ["student_name", special_chars_name]
    assert read_name_column("term2/4.csv") == ["student_name"]
    records_df = handouts.read_exported_records(spark, str(export_dir))
    assert_matches_sql(records_df, source, "export_section_reports")


def test_regrading_one_section_leaves_other_sections_unchanged(
    spark, source, output, tmp_path
):
    school.publish_all_sections(spark, source, output)
    tables = make_example_class_tables(1, 2, 3)
    tables["assessment_rows"] = [
        r for r in tables["assessment_rows"] if r["row_no"] != 0
    ]
    source_without_ada = write_data_folder(tmp_path / "later", tables)

    manifest_df = school.publish_all_sections(
        spark, source_without_ada, output, regrade=[2]
    )
    year_entries = rows_by_key(manifest_df.where("report_kind = 'year'"), "section_id")
    assert {section: row.n_students for section, row in year_entries.items()} == {
        1: 4,
        2: 3,
        3: 4,
    }
    assert school.read_published_report(spark, output, "year").count() == 11
    assert (
        school.read_published_report(spark, output, "term1", section_id=2).count() == 3
    )
    with pytest.raises(LookupError):
        school.read_published_report(spark, output, "year", section_id=4)
