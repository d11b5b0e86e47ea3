"""The score history job joins only the scores affected by a batch. All names are fictional."""

from __future__ import annotations

from datetime import datetime

from chalkline.jobs.corrections import keep_score_history
from tests.support.compare import assert_matches_sql
from tests.support.tables import TABS, write_data_folder
from tests.support.traffic import calls_of, get_left_join_input_counts
from tests.support.worked_class import make_assessment_rows


def test_unchanged_versions_are_excluded_from_joins(spark, tmp_path, output):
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
    with calls_of(spark, "join") as join_calls:
        history_df = keep_score_history(spark, source, output)
    assert max(get_left_join_input_counts(join_calls, "student_name")) == 1
    assert_matches_sql(history_df, source, "score_history")
