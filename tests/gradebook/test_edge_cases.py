"""Tests for ties, nulls and boundaries in gradebook queries, with hand-computed expected values."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from chalkline.gradebook.syllabus import (
    STANDARD_SYLLABUS,
    Syllabus,
    SyllabusError,
    load_bundled_syllabi,
)
from tests.support.tables import CHAPTERS, CLASS_DAYS, TABS, Rows, Tables, as_rows
from tests.support.worked_class import make_sheet_rows, make_assessment_rows
from tests.support.worked_queries import answer, assert_rows


@pytest.fixture
def ask(spark, tmp_path):
    return partial(answer, spark, tmp_path)


def constant_score_tables(*sections: dict[str, tuple]) -> Tables:
    """Build tables with one score per student and quarter; exams use the term's last quarter.

    A quarter's grade is (1 + 8 * score) / 9. With one score all year, the grade is 0.1 + 0.9 * score.
    """
    tab_quarters = [0, 0, 1, 1, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 3]
    chapter_quarters = [2] * 4 + [3] * 3
    tables = {"assessment_rows": [], "classwork_sheets": [], "homework_sheets": []}
    for section, students in enumerate(sections, start=1):
        assessments = {
            name: [scores[q] for q in tab_quarters] for name, scores in students.items()
        }
        classwork = {
            name: [4 * scores[0], 4 * scores[1]] for name, scores in students.items()
        }
        chapters = {
            name: [str(4 * (scores[q] or 0)) for q in chapter_quarters]
            for name, scores in students.items()
        }
        tables["assessment_rows"] += make_assessment_rows(TABS, assessments, section)
        tables["classwork_sheets"] += make_sheet_rows(
            ["c3d1", "c7d1"], classwork, section
        )
        tables["homework_sheets"] += make_sheet_rows(CHAPTERS, chapters, section)
    return tables


def make_edits(*changes: tuple) -> Rows:
    """Build first-quiz edits from (name, value, edit date, received date); a None value deletes."""
    return [
        {"edit_id": edit_id, "section_id": 1, "tab": TABS[0], "column_label": "score"}
        | {"student_name": name, "new_value": value, "is_removal": value is None}
        | {
            "edited_at": datetime(2025, *edited_on),
            "received_at": datetime(2025, *received_on),
        }
        for edit_id, (name, value, edited_on, received_on) in enumerate(changes)
    ]


SCORE_LEVEL_TABLES = constant_score_tables(
    {
        "A": (1,) * 4,
        "B": (0.5,) * 4,
        "C": (0.5,) * 4,
        "D": (0,) * 4,
        "Open": (1, 1, 1, None),
    },
    {"E": (0.75,) * 4},
)


def test_tied_grades_share_a_rank_and_leave_a_gap(ask):
    assert_rows(
        ask("student_ranks", **SCORE_LEVEL_TABLES),
        "student_name ytd_overall section_rank overall_rank share_at_or_below",
        *[("A", 1, 1, 1, 1), ("B", 0.55, 2, 3, 0.6), ("C", 0.55, 2, 3, 0.6)],
        *[("D", 0.1, 4, 5, 0.2), ("E", 0.775, 1, 2, 0.8)],
    )


def test_quartiles_interpolate_and_count_tied_grades(ask):
    assert_rows(
        ask("section_grade_summary", **SCORE_LEVEL_TABLES).where(
            "period_label = 'ytd'"
        ),
        "section_id n_students n_graded mean_grade min_grade p25 p50 p75 max_grade",
        (1, 5, 4, 0.55, 0.1, 0.4375, 0.55, 0.6625, 1),
        (2, 1, 1, *[0.775] * 6),
    )


def test_quarter_declines_use_earliest_equal_decline_and_break_ties_by_name(ask):
    declining_scores = {
        "b": (1, 0.5, 1, 0.5),
        "B": (1, 1, 0.5, 0.5),
        "C": (1, 1, 1, 0),
        "D": (1, 0.8, 1, 1),
    }
    assert_rows(
        ask(
            "quarter_declines",
            **constant_score_tables(declining_scores, {"Level": (0.5,) * 4}),
        ),
        "fall_rank student_name quarter_no grade_before grade_after",
        *[(1, "C", 4, 1, 1 / 9), (2, "B", 3, 1, 5 / 9), (3, "b", 2, 1, 5 / 9)],
    )


def test_revised_syllabus_changes_quarter_boundaries_max_points_and_droppable_items(
    ask,
):
    grades_df = ask(
        "grade_by_syllabus",
        assessment_rows=make_assessment_rows(TABS, {"A": [0.7] * 15}),
        classwork_sheets=make_sheet_rows(
            ["c1d1", "c2d1", "c5d1", "c7d1"], {"A": [1, 0, 4, 3]}
        ),
        homework_sheets=make_sheet_rows(CHAPTERS, {"A": list("4440222")}),
    )
    standard_cwhw = (0.5, 0.75, 0.75, 0.7)
    revised_cwhw = (0.2, 0.7, 0.8, 0.7)
    assert_rows(
        grades_df,
        "syllabus_name q1_overall q2_overall q3_overall q4_overall sem2_overall points_back",
        (
            "revised",
            *((0.45 + 0.3 * c) / 0.9 for c in revised_cwhw),
            0.52 + 0.3 * 5.2 / 7,
            0.6,
        ),
        (
            "standard",
            *((0.45 + 0.3 * c) / 0.9 for c in standard_cwhw),
            0.52 + 0.3 * 5.1 / 7,
            0.3,
        ),
    )


@pytest.mark.parametrize(
    "text",
    [
        "[1]",
        '{"quarters": 4}',
        '{"chapter_points": 0}',
        '{"forgivable_days": [[2]]}',
        "{",
    ],
)
def test_invalid_syllabus_json_is_rejected(text):
    assert STANDARD_SYLLABUS in load_bundled_syllabi()
    with pytest.raises(SyllabusError):
        Syllabus.from_json(text)


def test_peer_mean_keeps_precision_with_extreme_score(ask):
    scores = {"Wild": [-1e17, 0.8, 0.8, 0.8, 0.8], "Edge": [0.5, 0.8, 0.8, 0.8, None]}
    scores |= {"Few": [0, 1, 1, None, None], "Capped": [85, 0.6, 0.6, 0.6, None]}
    assert_rows(
        ask(
            "score_outliers", assessment_rows=make_assessment_rows(TABS[:5], scores)
        ).where("score != 0.8"),
        "student_name score n_peers peer_mean outlier_kind",
        *[("Capped", 1, 3, 0.6, "high"), ("Wild", -1e17, 4, 0.8, "low")],
    )


def test_others_mean_keeps_precision_with_extreme_section(ask):
    rows = make_assessment_rows(TABS[:2], {"Wild": [-1e17, None]})
    rows += make_assessment_rows(
        TABS[:1], {"A": [0.4], "B": [1.2], "C": [None]}, section=2
    )
    assert_rows(
        ask("assessment_stats", assessment_rows=rows),
        "section_id n_blank n_students n_capped section_mean others_mean",
        *[(1, 0, 1, 0, -1e17, 0.7), (1, 1, 1, 0, None, None), (2, 1, 3, 1, 0.7, -1e17)],
    )


def test_period_rollup_averages_items_not_quarters(ask):
    rows = make_assessment_rows(
        [TABS[i] for i in (0, 1, 4, 2, 7)], {"A": [1.5, 0.5, 0.6, 0.3, 0]}
    )
    rows += make_assessment_rows(TABS[8:11], {"A": [1, 0.7, None]})
    assert_rows(
        ask("period_rollup", assessment_rows=rows),
        "period_label n_items n_scored mean_skipping mean_strict",
        *[("q1", 3, 3, 0.7, 0.7), ("q2", 4, 1, 0.3, None), ("q3", 3, 2, 0.8, None)],
        *[
            ("q4", 3, 0, None, None),
            ("term1", 7, 4, 0.6, None),
            ("term2", 6, 2, 0.8, None),
        ],
        ("year", 13, 6, 4.8 / 7, None),
    )


def test_lowest_homework_breaks_ties_by_earliest_item_and_ranks_nulls_last(ask):
    columns = ["c1d1", "c1d2", "c1d3", "c2d1", "testrev2"]
    cells = {
        "Total Points": ["10", "10", "20", "0", "4"],
        "A": ["NA", "5", "10", "3", "0"],
    }
    assert_rows(
        ask("flag_lowest", homework_sheets=make_sheet_rows(columns, cells)).where(
            "cycle_no <= 2"
        ),
        "item score cycle_rank droppable",
        *[("c1d1", None, 3, False), ("c1d2", 0.5, 1, True), ("c1d3", 0.5, 2, False)],
        *[("c2d1", None, 1, True), ("c2d2", None, 2, False), ("c2d3", None, 3, False)],
        *[
            ("testrev1", None, 2, False),
            ("testrev2", 0, 1, False),
            ("testrev3", None, 3, False),
        ],
    )


def test_streaks_skip_unused_days_and_require_three_days(ask):
    cells = {"Present": [4, 4, None, 4, 4, 4, 4, 4, 4], "Total Points": [4] * 9}
    cells |= {
        "Away": [0, None, None, 0, 1, 1, 0, 0, None],
        "Brief": [4, 0, None, 0, 4, 0, 0, 4, 4],
    }
    assert_rows(
        ask(
            "missing_work_streaks",
            classwork_sheets=make_sheet_rows(CLASS_DAYS[2:11], cells),
        ),
        "student_name first_item last_item n_days is_open",
        *[("Away", "c1d3", "c2d1", 3, False), ("Away", "c2d4", "c3d1", 3, True)],
    )


def test_running_mean_carries_forward_through_cycle_without_scores(ask):
    classwork = make_sheet_rows(["c1d1", "c3d1"], {"A": [2, 6], "B": [4, None]})
    homework = make_sheet_rows(
        ["c1d1", "c2d1"], {"Total Points": ["10", "0"], "A": ["0", "5"]}
    )
    progress_df = ask(
        "coursework_progress", classwork_sheets=classwork, homework_sheets=homework
    )
    assert_rows(
        progress_df.where("student_name = 'A' AND cycle_no <= 3"),
        "cycle_no n_scores cycle_mean running_mean section_mean",
        *[(1, 2, 0.25, 0.25, 0.5), (2, 0, None, 0.25, None), (3, 1, 1.5, 2 / 3, 1.5)],
    )


def test_rosters_are_per_category_and_exam_uses_quiz_roster(ask):
    rows = make_assessment_rows(TABS[:3], {"A": [1, None, 1]}) + make_assessment_rows(
        TABS[4:8], {"B": [1, 1, 1, 1.5]}
    )
    assert_rows(
        ask("roster_gaps", assessment_rows=rows),
        "student_name gap_kind tab score",
        *[("A", "absent", TABS[3], None), ("A", "absent", TABS[7], None)],
        *[("A", "blank", TABS[1], None), ("B", "off_roster", TABS[7], 1)],
    )


def test_validation_ignores_label_rows_and_missing_value_token(ask):
    rows = make_assessment_rows(TABS[:1], {"Total": [-1], None: [-1], "A  B": [-1]})
    rows += make_assessment_rows(["Notes"], {"A B": [0]})
    homework = make_sheet_rows(
        ["c1d1", "ch_5"], {"A B": ["NA", "-0"], "C D": ["1e1", "-2"]}
    )
    homework.append(homework[0] | {"row_no": 9})
    assert_rows(
        ask("validate_sheets", assessment_rows=rows * 2, homework_sheets=homework),
        "sheet_kind row_no issue",
        *[("assessment", 0, "unknown_tab"), ("assessment", 1, "blank_name")],
        *[("assessment", 2, "negative_score"), ("assessment", 2, "unsplittable_name")],
        *[("homework", 1, "negative_score"), ("homework", 1, "unreadable_cell")],
        ("homework", 9, "repeated_name"),
    )


def test_scores_reconcile_with_points_within_half_percent_tolerance(ask):
    marks_by_tab = {
        TABS[0]: [
            ("Total", 20, 1),
            ("Multiplier", 2, 0),
            ("Edge", 5, 0.505),
            ("Off", 5, 0.506),
        ],
        TABS[1]: [
            ("Total", 20, 1),
            ("Percent", 17, 85),
            ("Blank", None, None),
            ("Raw", 1, None),
        ],
        TABS[2]: [("Total", 0, 1), ("Unscaled", 5, 0.5), ("Typed", None, 1)],
    }
    rows = [
        (1, tab, i, *mark)
        for tab, marks in marks_by_tab.items()
        for i, mark in enumerate(marks)
    ]
    rows = as_rows("section_id tab row_no student_name points score", *rows)
    assert_rows(
        ask("reconcile_marks", assessment_rows=rows),
        "student_name issue expected_score is_capped",
        *[("Off", "mismatch", 0.5, False), ("Percent", "no_multiplier", 0.85, True)],
        *[
            ("Raw", "score_missing", 0.05, False),
            ("Typed", "points_missing", None, False),
        ],
        ("Unscaled", "no_full_marks", None, False),
    )


def test_edit_creates_version_only_when_score_changes(ask):
    late_date = (3, 1)
    changes = [
        ("A", 1.3, (1, 1), late_date),
        ("A", 0.5, (1, 2), late_date),
        ("A", None, (1, 2), (1, 2)),
    ]
    edits = make_edits(*changes, ("A", None, (1, 3), (1, 3)))
    history_df = ask(
        "score_history",
        assessment_rows=make_assessment_rows(TABS[:1], {"A": [1]}),
        score_edits=edits,
    )
    assert_rows(
        history_df.selectExpr(
            "*", "day(valid_from) AS since", "day(valid_to) AS until"
        ),
        "version_no score since until",
        *[(1, 1, None, 2), (2, 0.5, 2, 2), (3, None, 2, None)],
    )


def test_edit_received_at_close_is_late_and_stale_edit_is_ignored(ask):
    close_date = (2, 1)
    changes = [
        ("A", 0.6, (1, 5), (1, 31)),
        ("A", 0.9, (1, 6), close_date),
        ("New", 2, (3, 1), (3, 1)),
    ]
    edits = make_edits(
        *changes, ("B", 0.6, (1, 5), (1, 5)), ("B", 0.9, (1, 4), close_date)
    )
    rows = make_assessment_rows(TABS[:1], {"A": [0.5], "B": [0.5]})
    assert_rows(
        ask("changes_after_close", assessment_rows=rows, score_edits=edits * 2),
        "student_name score_at_close score_now n_edits_after",
        *[("A", 0.6, 0.9, 1), ("New", None, 1, 1)],
    )
