"""Tests for dropping low coursework scores, checked against an exact-arithmetic reference."""

from __future__ import annotations

from fractions import Fraction
from statistics import mean

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from chalkline.gradebook import coursework
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.syllabus import Syllabus
from tests.support.compare import rows_by_key
from tests.support.tables import make_input_df, make_gradebook
from tests.support.worked_class import make_sheet_rows

FORGIVABLE_DAYS = ["c1d1", "c1d2", "c1d3", "c1d4", "c1d5", "c2d5"]
OTHER_DAYS = ["c2d1", "c7d1", "c7d2"]

scores = st.sampled_from([-0.25, 0, 0.1, 0.25, 0.5, 0.625, 0.7, 0.875, 1, 1.25])
students = st.tuples(st.lists(scores, max_size=3), st.lists(scores, max_size=6))

WORKED_CASES = [
    ([1, 0.5], [0, 0.625, 0.875]),
    ([1], [0, 0.625, 0.875]),
    ([], [0.25, 0.5, 0.75]),
    ([0.5], [1]),
    ([], [0.1, 0.1, 0.1]),
    ([], []),
    ([0.7], [0.6, -1e2, -1e5, -1e8, -1e11, -1e15]),
]


def reference_drop_passes(fixed_scores, droppable_scores):
    """Return the pass in which each droppable score is dropped (or None), and the final mean."""
    fixed = [Fraction(str(score)) for score in fixed_scores]
    remaining = {
        index: Fraction(str(score)) for index, score in enumerate(droppable_scores)
    }
    drop_passes = [None] * len(droppable_scores)
    pass_no = 0
    while fixed or remaining:
        current_mean, pass_no = mean([*fixed, *remaining.values()]), pass_no + 1
        drop_indices = [
            index for index, score in remaining.items() if score < current_mean
        ]
        if not drop_indices:
            return drop_passes, float(current_mean)
        for index in drop_indices:
            drop_passes[index] = pass_no
            del remaining[index]
    return drop_passes, None


@given(st.lists(students, min_size=60, max_size=60))
@example(WORKED_CASES)
def test_drops_and_means_match_reference(spark, cases):
    sheet = [
        {"section_id": 1, "row_no": row_no, "student_name": str(row_no)}
        | {day: 4 * score for day, score in zip(OTHER_DAYS, fixed_scores, strict=False)}
        | {
            day: 4 * score
            for day, score in zip(FORGIVABLE_DAYS, droppable_scores, strict=False)
        }
        for row_no, (fixed_scores, droppable_scores) in enumerate(cases)
    ]
    book = make_gradebook(spark, classwork_sheets=sheet)
    grades = rows_by_key(coursework.term1_coursework(book), "student_name")
    drops = rows_by_key(coursework.explain_drops(book), "student_name", "item")

    assert len(drops) == sum(len(droppable_scores) for _, droppable_scores in cases)
    for row_no, case in enumerate(cases):
        drop_passes, final_mean = reference_drop_passes(*case)
        assert grades[str(row_no)].ytd_cwhw == pytest.approx(final_mean, abs=1e-12)
        days = FORGIVABLE_DAYS[: len(drop_passes)]
        assert [drops[str(row_no), day].drop_pass for day in days] == drop_passes


def test_earliest_lowest_homework_per_cycle_is_droppable_but_reviews_are_not(spark):
    columns = ["c3d1", "c3d2", "c3d3", "testrev1", "testrev2"]
    cells = {
        "Total Points": ["4", "10", "2", "4", "8"],
        "Ada One": ["NA", "5", "1", "0", "8"],
    }
    book = make_gradebook(spark, homework_sheets=make_sheet_rows(columns, cells))
    assert coursework.explain_drops(book).select("item", "score").collect() == [
        ("c3d2", 0.5)
    ]


def test_dropped_homework_outlier_does_not_affect_means(spark):
    cells = {"Total Points": ["10", "10", "10"], "Ada One": ["7", "-" + "9" * 18, "9"]}
    book = make_gradebook(
        spark, homework_sheets=make_sheet_rows(["c3d1", "c3d2", "c3d3"], cells)
    )
    assert coursework.term1_coursework(book).head()[2:] == pytest.approx(
        (0.8, 0.8, None)
    )


def test_syllabus_overrides_quarter_boundaries_and_droppable_days(spark):
    sheet = make_sheet_rows(
        ["c1d1", "c2d1", "c2d2", "c11d1"], {"Ada One": [2, 0, 8, 10]}
    )
    syllabus = Syllabus(
        q2_first_cycle=2,
        classwork_points=10.0,
        forgivable_cycles=(),
        forgivable_days=((2, 1),),
    )
    book = Gradebook.of(
        syllabus,
        classwork_sheets=make_input_df(spark, "classwork_sheets", sheet),
        homework_sheets=make_input_df(spark, "homework_sheets", []),
    )
    assert coursework.term1_coursework(book).head()[2:] == pytest.approx(
        (2 / 3, 0.2, 0.9)
    )
