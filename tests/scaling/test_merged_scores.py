"""Merging edits avoids full-table joins and oversized partitions. All names are fictional."""

from __future__ import annotations

from datetime import datetime

from chalkline.jobs.corrections import merge_assessment_edits
from tests.support.compare import assert_matches_sql
from tests.support.tables import TABS, write_data_folder
from tests.support.traffic import (
    calls_of,
    get_max_partition_rows,
    get_left_join_input_counts,
    with_rows_per_task,
)
from tests.support.worked_class import make_assessment_rows


def test_merge_bounds_initial_partition_size_and_joins_only_edited_rows(
    spark, tmp_path, output
):
    rows = make_assessment_rows(
        TABS[:2], {f"Pupil {n}": [0.5, 0.5] for n in range(500)}
    )
    edit = {
        "edit_id": 1,
        "column_label": "score",
        "new_value": 0.75,
        "is_removal": False,
    }
    edit |= rows[0] | dict.fromkeys(["edited_at", "received_at"], datetime(2025, 1, 1))
    source = write_data_folder(
        tmp_path / "source", {"assessment_rows": rows, "score_edits": [edit]}
    )
    with calls_of(spark, "join") as join_calls, calls_of(
        spark, "groupBy"
    ) as group_by_calls:
        scores_df = merge_assessment_edits(
            with_rows_per_task(spark, 100), source, output
        )
    assert max(get_left_join_input_counts(join_calls, "student_name")) == 1
    assert (
        max(
            get_max_partition_rows(call[0])
            for call in group_by_calls
            if "row_no" in call[0].columns
        )
        < 200
    )
    assert_matches_sql(scores_df, source, "merge_assessment_edits")
