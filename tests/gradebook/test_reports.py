"""Check grade reports against hand-calculated results for the example class."""

from __future__ import annotations

from dataclasses import replace

import pytest

from chalkline.gradebook import assessments, reports, revisions, scenarios
from chalkline.gradebook.policy import ALTERNATIVE_POLICIES, CURRENT_POLICY, PolicyError
from tests.support.compare import assert_same_rows, rows_by_key
from tests.support.tables import CATALOG, TABS, make_gradebook
from tests.support.worked_class import make_assessment_rows, make_example_class_tables

UNGRADED = None

EXPECTED_TERM1 = {
    "Ada One": [1, 0.9, 0.8, 0.911111, 1, 0.9, 0.95, 0.961111, 1, 0.9, 0.9, 0.9, 0.94],
    "Bo Two": [
        2 / 3,
        0.6,
        0.7,
        0.7,
        0.65,
        0.8,
        0.7,
        0.738889,
        0.6625,
        0.7,
        0.7,
        0.6,
        0.70875,
    ],
    "Cy Three": [
        0.6875,
        0.8,
        0.9,
        0.818056,
        0.75,
        0.8,
        UNGRADED,
        UNGRADED,
        0.7,
        0.8,
        UNGRADED,
        0.8,
        UNGRADED,
    ],
    "Di Four": [*[0.75, 0.75, 0.75, 0.777778] * 2, 0.75, 0.75, 0.75, 0.75, 0.775],
}
EXPECTED_TERM2 = {
    "Ada One": [
        1,
        0.9,
        0.944444,
        0.9,
        0.8,
        0.855556,
        0.957143,
        0.857143,
        0.9,
        0.905714,
    ],
    "Bo Two": [
        0.75,
        0.75,
        0.777778,
        0.5,
        0.6,
        0.611111,
        0.642857,
        0.685714,
        0.8,
        0.715714,
    ],
    "Cy Three": [
        1,
        0.7,
        0.833333,
        UNGRADED,
        0.7,
        UNGRADED,
        UNGRADED,
        0.7,
        UNGRADED,
        UNGRADED,
    ],
    "Di Four": [0.75, 0.75, 0.777778, 0.75, 0.75, 0.777778, 0.75, 0.75, 0.75, 0.775],
    "Ed Five": [1, 1, 1, 1, UNGRADED, UNGRADED, 1, UNGRADED, 0.5, UNGRADED],
}
EXPECTED_YEAR = {
    "Ada One": [0.922857],
    "Bo Two": [0.712232],
    "Cy Three": [UNGRADED],
    "Di Four": [0.775],
}


@pytest.fixture(scope="module")
def book(spark):
    return make_gradebook(spark, **make_example_class_tables())


def by_name(report_df, *columns):
    rows = rows_by_key(report_df.select("student_name", *columns), "student_name")
    return {name: list(row[1:]) for name, row in rows.items()}


def approx_grades(grades):
    return {name: pytest.approx(values, abs=1e-6) for name, values in grades.items()}


def test_term1_grades(book):
    assert by_name(reports.term1_grades(book), *reports.TERM1_COLUMNS) == approx_grades(
        EXPECTED_TERM1
    )


def test_term2_grades(book):
    assert by_name(reports.term2_grades(book), *reports.TERM2_COLUMNS) == approx_grades(
        EXPECTED_TERM2
    )


def test_year_report_excludes_late_enrollees_and_sorts_by_last_name(book):
    year_df = reports.in_list_order(reports.year_grades(book))
    assert by_name(year_df, "ytd_overall") == approx_grades(EXPECTED_YEAR)
    ordered_names = sorted(year_df.select("list_no", "last_name").collect())
    assert ordered_names == [(1, "Four"), (2, "One"), (3, "Three"), (4, "Two")]


def test_exam_replacement_outcomes(book):
    assert by_name(reports.exam_replacements(book), "outcome") == {
        "Ada One": ["replaced"],
        "Bo Two": ["excluded"],
        "Cy Three": ["undefined"],
        "Di Four": ["kept"],
        "Ed Five": ["kept"],
    }


def test_missing_quiz_drops_first_quiz_even_with_perfect_score(book):
    actual = by_name(
        assessments.compare_quiz_drop_rules(book), "drop_reason", "lenient_mean"
    )
    expected = {
        "Ada One": ["low", 0.9],
        "Bo Two": ["forced", 0.8],
        "Cy Three": ["kept", 0.8],
        "Di Four": ["kept", 0.75],
    }
    assert actual == approx_grades(expected)


def test_double_weight_assessment_can_rank_first_for_revision(book):
    credit_df = revisions.revision_credit(book).where("student_name = 'Di Four'")
    assert credit_df.where("credit_rank = 1").head().tab == "Pt. A & B Test"
    plan_df = revisions.revision_plan(credit_df, quarter_no=4).select("pick_no", "tab")
    assert sorted(plan_df.collect()) == [(1, "Pt. D Quiz"), (2, "Pt. E Quiz")]


def test_uses_separate_roster_for_test_category(spark):
    rows = make_assessment_rows(TABS[4:7], {"Blank First": [None, 0.5, 0.7]})
    rows += make_assessment_rows(
        [TABS[0], *TABS[5:7]], {"Blank First": [1, 0.5, 0.7], "Not On": [1, 1, 1]}
    )
    grades_df = reports.term1_assessment_grades(
        make_gradebook(spark, assessment_rows=rows)
    )
    expected = {"Blank First": [UNGRADED, 0.6], "Not On": [UNGRADED, UNGRADED]}
    assert by_name(grades_df, "ytd_test", "q2_test") == approx_grades(expected)


def test_double_weight_is_equivalent_to_duplicating_tab(spark, book):
    rows = make_example_class_tables()["assessment_rows"]
    duplicate_tab_book = make_gradebook(
        spark,
        assessment_catalog=[
            *(item | {"weight": 1.0} for item in CATALOG),
            CATALOG[9] | {"tab": "Again", "weight": 1.0},
        ],
        assessment_rows=rows
        + [row | {"tab": "Again"} for row in rows if row["tab"] == TABS[9]],
    )
    assert_same_rows(
        assessments.term2_quiz(duplicate_tab_book), assessments.term2_quiz(book)
    )


def test_policy_comparison_matches_grading_under_each_policy(book):
    comparison = rows_by_key(
        scenarios.compare_policies(book, CURRENT_POLICY, ALTERNATIVE_POLICIES),
        "student_name",
        "policy_name",
    )
    for policy in ALTERNATIVE_POLICIES:
        expected = by_name(reports.term1_grades(book, policy), "ytd_overall")
        actual = {
            name: [comparison[name, policy.name].policy_overall]
            for name in EXPECTED_TERM1
        }
        assert actual == approx_grades(expected)


def test_policy_comparison_rejects_duplicate_policy_names(book):
    with pytest.raises(PolicyError):
        scenarios.compare_policies(
            book, CURRENT_POLICY, [replace(CURRENT_POLICY, score_cap=None)]
        )
