"""Tests for the side outputs written by the ingestion and market jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from chalkline.jobs import ingest, markets
from tests.support.compare import (
    assert_same_rows,
    expected_table,
    rows_by_key,
    read_stored_table,
)
from tests.support.tables import append_table_file, write_data_folder
from tests.support.worked_class import make_example_class_tables


def test_load_records_unknown_tabs_and_ignored_rows(spark, messy_data, output):
    ingest.export_assessments(spark, messy_data, f"{output}/tabs")
    ingest.load_assessments(spark, messy_data, output, exported=f"{output}/tabs")
    unknown_tabs = read_stored_table(spark, output, "unknown_tabs").collect()
    assert {row.tab for row in unknown_tabs} == {"classwork", "Old 50%"}

    issues_df = spark.createDataFrame(expected_table(messy_data, "validate_sheets"))
    ignored_df = issues_df.where(
        "sheet_kind = 'assessment' AND issue IN ('blank_name', 'repeated_name')"
    )
    assert_same_rows(read_stored_table(spark, output, "ignored_rows"), ignored_df)


def test_new_classwork_column_appears_in_fact_lookup_by_section(
    spark, tmp_path, output
):
    source = write_data_folder(tmp_path / "source", make_example_class_tables(1, 2))
    late_row = {"section_id": 2, "row_no": 9, "student_name": "Ed Five", "c11d1": 3.0}
    append_table_file(source, "classwork_sheets", [late_row])
    ingest.publish_score_facts(spark, source, output)
    facts_df = (
        ingest.facts_table(spark, output).lookup(2).where("term = 1 AND item = 'c11d1'")
    )
    actual = rows_by_key(facts_df, "student_name")
    assert actual["Ed Five"] == (2, "Ed Five", "classwork", "c11d1", 1, 2, 0.75)
    assert actual["Ada One"].score is None


def test_fact_files_are_sorted_by_section_for_data_skipping(spark, messy_data, output):
    ingest.publish_score_facts(spark, messy_data, output)
    files = [pq.ParquetFile(file) for file in Path(output).rglob("*.parquet")]
    section_ids_per_file = [file.read(["section_id"])[0].to_pylist() for file in files]
    assert max(len(set(section_ids)) for section_ids in section_ids_per_file) > 1
    assert all(
        section_ids == sorted(section_ids) for section_ids in section_ids_per_file
    )


def test_edits_with_malformed_labels_are_quarantined(spark, messy_data, output):
    invalid_df = ingest.parse_edit_labels(spark, messy_data, output).where(
        "label_kind = 'invalid'"
    )
    quarantined_df = read_stored_table(spark, output, "mislabelled_edits")
    assert_same_rows(quarantined_df.select("edit_id"), invalid_df.select("edit_id"))


def test_every_schedule_point_is_aggregated_or_quarantined(
    spark, messy, messy_data, output
):
    report_df = markets.publish_clearing_report(spark, messy_data, output)
    assert_same_rows(read_stored_table(spark, output, "clearing_report"), report_df)
    n_aggregated = sum(
        row.n_points
        for row in read_stored_table(spark, output, "market_schedules").collect()
    )
    quarantined = rows_by_key(
        read_stored_table(spark, output, "invalid_points"), "point_id"
    )
    assert n_aggregated + len(quarantined) == len(
        {row["point_id"] for row in messy["schedule_points"]}
    )
    assert len({row.reason for row in quarantined.values()}) == 5


def test_every_curve_is_aggregated_or_quarantined(spark, messy, messy_data, output):
    aggregated = markets.sum_market_curves(spark, messy_data, output).collect()
    n_quarantined = read_stored_table(spark, output, "unusable_curves").count()
    assert sum(row.n_curves for row in aggregated) + n_quarantined == len(
        messy["linear_curves"]
    )
