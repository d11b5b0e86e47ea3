"""Check that correction merges are unaffected by batching, arrival order, reruns and crashes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from chalkline.functions.scores import typed_number
from chalkline.gradebook.corrections import cell_edits
from chalkline.gradebook.policy import Policy
from chalkline.gradebook.syllabus import column_to_header
from chalkline.jobs import corrections
from chalkline.jobs.reports import report_table
from chalkline.plans.sheets import corrected_year_grades
from tests.support.compare import assert_matches_sql, expected_table, read_stored_table
from tests.support.crashes import crash
from tests.support.tables import (
    SCORE_COLUMNS_BY_TABLE,
    TABS,
    Tables,
    append_table_file,
    make_input_df,
    make_gradebook,
    write_data_folder,
)
from tests.support.worked_class import make_example_class_tables

COURSEWORK_TABLES = {"Classwork": "classwork_sheets", "Homework": "homework_sheets"}


def sort_edits(edits):
    return sorted(edits, key=lambda edit: (edit["edited_at"], edit["edit_id"]))


def apply_edits_sequentially(tables: Tables, tabs: list[str]) -> Tables:
    """Return the tables with edits to the given tabs applied in chronological order."""
    sheets = {}
    for name in ("assessment_rows", *COURSEWORK_TABLES.values()):
        rows_desc = sorted(tables[name], key=lambda row: -row["row_no"])
        sheets[name] = {
            (row["section_id"], row.get("tab"), row["student_name"]): dict(row)
            for row in rows_desc
        }
    for edit in sort_edits(
        edit for edit in tables["score_edits"] if edit["tab"] in tabs
    ):
        tab, name, label = edit["tab"], edit["student_name"], edit["column_label"]
        row = {"section_id": edit["section_id"], "row_no": -1 - edit["edit_id"]}
        row["student_name"] = name
        if tab in COURSEWORK_TABLES:
            columns = {
                column_to_header(column): column
                for column in SCORE_COLUMNS_BY_TABLE[COURSEWORK_TABLES[tab]]
            }
            if label in columns and name != "Total Points":
                row = sheets[COURSEWORK_TABLES[tab]].setdefault(
                    (edit["section_id"], None, name), row
                )
                value = None if edit["is_removal"] else edit["new_value"]
                row[columns[label]] = (
                    value if tab == "Classwork" or value is None else str(value)
                )
        elif label == "score":
            key = edit["section_id"], tab, name
            sheets["assessment_rows"][key] = row | {
                "tab": tab,
                "score": edit["new_value"],
            }
            if edit["is_removal"]:
                del sheets["assessment_rows"][key]
    return tables | {name: list(rows.values()) for name, rows in sheets.items()}


def test_corrected_grades_match_sequentially_applied_edits(
    spark, messy, messy_data, tmp_path
):
    reference_dir = write_data_folder(
        tmp_path, apply_edits_sequentially(messy, [*TABS, *COURSEWORK_TABLES])
    )
    assert_matches_sql(
        corrected_year_grades(spark, messy_data), reference_dir, "join_terms"
    )


def test_incremental_regrade_matches_full_recompute(
    spark, messy, messy_data, tmp_path, output
):
    reference_dir = write_data_folder(
        tmp_path / "by-hand", apply_edits_sequentially(messy, TABS)
    )
    for n_previous_runs in range(2):
        changes_df = corrections.regrade_edited_students(spark, messy_data, output)
        assert changes_df.isEmpty() == bool(n_previous_runs)
        assert_matches_sql(
            report_table(spark, output, "term1").read(), reference_dir, "term1_report"
        )
        stored_changes_df = read_stored_table(spark, output, "grade_changes").drop(
            "report_version"
        )
        assert_matches_sql(stored_changes_df, messy_data, "incremental_regrade")


def test_incremental_batches_resume_from_bookmark(spark):
    def collect_batches(
        days: list[int], previous_bookmark: str | None
    ) -> tuple[list[int], str | None]:
        edits = [
            {"edit_id": day, "received_at": datetime(2025, 1, day)} for day in days
        ]
        batches = dict(
            corrections.incremental_batches(
                make_input_df(spark, "score_edits", edits), 2, previous_bookmark
            )
        )
        ids = [
            edit.edit_id for batch_df in batches.values() for edit in batch_df.collect()
        ]
        return sorted(ids), next(reversed(batches), None)

    ids, bookmark = collect_batches([1, 3, 5], None)
    assert ids == [1, 3, 5]
    assert collect_batches([1, 3, 5], bookmark)[0] == []
    assert collect_batches([1, 3, 5, 6], bookmark)[0] == [6]
    assert collect_batches([1, 2, 3, 5], bookmark)[0] == [1, 2, 3, 5]


def test_homework_edit_value_round_trips(spark):
    values = [1 / 3, 1e-10, 5e-324, -2.5, 4.0, 1.7e308]
    edit = {"tab": "Homework", "column_label": "C1D1", "student_name": "Ada One"}
    edits = [edit | {"is_removal": False, "new_value": value} for value in values]
    cells_df = cell_edits(
        make_input_df(spark, "score_edits", edits), make_gradebook(spark), "homework"
    )
    assert [
        number for (number,) in cells_df.selectExpr(typed_number("cell")).collect()
    ] == values


def test_regrade_applies_given_policy(spark, tmp_path, output):
    bonus_edit = {
        "edit_id": 1,
        "section_id": 1,
        "tab": TABS[7],
        "column_label": "score",
    }
    bonus_edit |= {"student_name": "Di Four", "new_value": 1.25, "is_removal": False}
    source = write_data_folder(
        tmp_path / "source", make_example_class_tables() | {"score_edits": [bonus_edit]}
    )
    changes_df = corrections.regrade_edited_students(
        spark, source, output, Policy(score_cap=None)
    )
    assert changes_df.collect() == [
        pytest.approx((1, "Di Four", "changed", 0.775, 0.825))
    ]


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (corrections.merge_assessment_edits, "merge_assessment_edits"),
        (corrections.merge_classwork_edits, "merge_classwork_edits"),
        (corrections.keep_score_history, "score_history"),
    ],
)
def test_handles_out_of_order_and_replayed_edits(
    spark, messy, tmp_path, output, job, result
):
    edits = sort_edits(messy["score_edits"])
    older = edits[: len(edits) // 2]
    newer = edits[len(edits) // 2 :]
    first_source = write_data_folder(tmp_path / "first", messy | {"score_edits": newer})
    second_source = write_data_folder(
        tmp_path / "second", messy | {"score_edits": older}
    )
    job(spark, first_source, output)
    merged_df = job(spark, second_source, output)

    append_table_file(first_source, "score_edits", older)
    assert_matches_sql(merged_df, first_source, result)
    assert_matches_sql(job(spark, first_source, output), first_source, result)


def test_merge_resumes_after_crash_and_accounts_for_every_edit(
    spark, messy, messy_data, output
):
    with crash("upsert", "last_score_edits", call_no=2, after_writing=True):
        corrections.merge_assessment_edits(spark, messy_data, output)
    corrections.merge_assessment_edits(spark, messy_data, output)
    merged_df = read_stored_table(spark, output, "corrected_scores")
    assert_matches_sql(merged_df, messy_data, "merge_assessment_edits")

    quarantined = read_stored_table(
        spark, output, "unusable_assessment_edits"
    ).collect()
    valid_ids = expected_table(messy_data, "usable_score_edits")["edit_id"].to_pylist()
    expected_ids = {
        edit["edit_id"]
        for edit in messy["score_edits"]
        if edit["tab"] not in COURSEWORK_TABLES
    }
    assert Counter([*valid_ids, *(edit.edit_id for edit in quarantined)]) == Counter(
        expected_ids
    )
    assert {edit.reason for edit in quarantined} == {
        "unknown_tab",
        "unknown_column",
        "no_student",
    }
