"""Finding the rows a report ignores uses bounded memory per task. All names are fictional."""

from __future__ import annotations

from chalkline.jobs.reports import publish_term1
from tests.support.compare import assert_matches_sql, read_stored_table
from tests.support.tables import TABS, write_data_folder
from tests.support.traffic import calls_of, get_max_partition_rows, with_rows_per_task
from tests.support.worked_class import make_assessment_rows


def test_duplicate_name_detection_bounds_partition_size(spark, tmp_path, output):
    rows = make_assessment_rows(TABS[:2], {f"Pupil {n}": [1, 1] for n in range(1000)})
    rows += [
        rows[0] | {"row_no": 5000},
        rows[0] | {"row_no": 5001, "student_name": None},
    ]
    source = write_data_folder(tmp_path / "source", {"assessment_rows": rows})
    with calls_of(spark, "groupBy") as group_by_calls:
        report_df = publish_term1(with_rows_per_task(spark, 100), source, output)
    assert (
        max(
            get_max_partition_rows(call[0])
            for call in group_by_calls
            if "sheet_kind" in call[0].columns
        )
        < 200
    )
    assert_matches_sql(report_df, source, "term1_report")
    ignored_df = read_stored_table(spark, output, "term1_ignored_rows").select(
        "row_no", "issue"
    )
    assert sorted(ignored_df.collect()) == [
        (5000, "repeated_name"),
        (5001, "blank_name"),
    ]
