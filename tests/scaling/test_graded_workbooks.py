"""Test that workbook grading sorts student names once, regardless of the number of syllabi."""

from __future__ import annotations

from unittest.mock import patch

from chalkline.gradebook import reports
from chalkline.gradebook.syllabus import load_bundled_syllabi
from chalkline.jobs.workbooks import export_workbooks, grade_workbooks
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_data_folder
from tests.support.worked_class import make_example_class_tables


def test_student_numbering_does_not_shuffle_grade_columns(cramped, tmp_path, output):
    tables = make_example_class_tables(1, 2)
    first_row = tables["assessment_rows"][0]
    tables["assessment_rows"] += [first_row | {"row_no": row_no} for row_no in (50, 51)]
    source_dir = write_data_folder(tmp_path / "source", tables)
    export_dir = str(tmp_path / "files")
    export_workbooks(cramped, source_dir, export_dir)
    syllabi = load_bundled_syllabi("standard", "shortened")
    with patch.object(
        reports, "in_list_order", wraps=reports.in_list_order
    ) as ordering_spy:
        grades_df = grade_workbooks(
            cramped, export_dir, output, syllabi, lists_from=source_dir
        )
    columns_per_call = [call.args[0].columns for call in ordering_spy.call_args_list]
    assert columns_per_call == [["section_id", "student_name"]]
    standard_df = grades_df.where("syllabus_name = 'standard'").drop("syllabus_name")
    assert_matches_sql(standard_df, source_dir, "year_report")
