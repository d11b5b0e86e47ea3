"""Check each pipeline step, from sheets to reports, against hand-calculated results."""

from __future__ import annotations

import pytest

from chalkline.plans import all_queries, grading_steps, sheet_steps
from tests.support.background import names_using_fixture, started
from tests.support.tables import TABS, as_rows, write_data_folder
from tests.support.worked_class import make_example_class_tables

ADA = "Ada One"
BO = "Bo Two"
CY = "Cy Three"
DI = "Di Four"
ED = "Ed Five"
OF_ADA, OF_BO, OF_CY = (f"student_name = '{name}'" for name in (ADA, BO, CY))
FIRST_QUIZ_FILTER = f"tab = '{TABS[0]}'"

# Step name -> (filter predicate, columns to select, expected rows in ascending order).
EXPECTED_RESULTS = {
    "scan_sheet": (
        "row_no > 2",
        "row_no student_name score",
        [
            (3, DI, 0.75),
            (4, "Total", 20),
            (5, "Weight", 0.1),
            (8, None, 0.3),
            (9, ADA, 0),
        ],
    ),
    "exclude_labels": (
        FIRST_QUIZ_FILTER,
        "row_no student_name",
        [(0, ADA), (1, BO), (2, CY), (3, DI), (8, None), (9, ADA)],
    ),
    "cap_scores": (
        f"{OF_ADA} AND (raw_score > 1 OR {FIRST_QUIZ_FILTER})",
        "raw_score score",
        [(0.5, 0.5), (1.1, 1)],
    ),
    "split_full_name": (
        "student_name NOT BETWEEN 'B' AND 'F'",
        "first_name last_name has_two_parts",
        [("Ada", "One", True), ("Mia", "van Berg", False), ("Solo", None, False)],
    ),
    "select_by_pattern": (
        OF_ADA,
        "*",
        [(1, 1, ADA, "4", "4", "4", "4", "2", "0", "NA")],
    ),
    "split_totals_row": (
        "row_no NOT BETWEEN 2 AND 5",
        "row_no row_kind",
        [(0, "totals"), (1, "student"), (8, "totals")],
    ),
    "distinct_totals": (
        "possible IS NOT NULL",
        "cycle_no day_no possible",
        [(0, 0, 4), (2, 1, 10), (2, 2, 10), (2, 2, 12), (6, 1, 20), (6, 2, 5)],
    ),
    "unpivot_scores": (
        f"{OF_CY} AND item IN ('c1d1', 'c1d2', 'c6d1')",
        "item_ord item points",
        [(1, "c1d1", 2), (2, "c1d2", None), (26, "c6d1", 3)],
    ),
    "extract_cycle_day": (
        f"{OF_CY} AND header IN ('C2D5', 'C10D3')",
        "cycle_no day_no points",
        [(2, 5, 4), (10, 3, None)],
    ),
    "derive_columns": (
        f"{OF_ADA} AND cycle_no = 1 AND day_no < 4",
        "day_no points score",
        [(1, 1, 0.25), (2, 3, 0.75), (3, None, None)],
    ),
    "flag_by_rules": (
        f"{OF_BO} AND droppable",
        "header",
        [("C1D1",), ("C1D2",), ("C1D3",), ("C1D4",), ("C1D5",), ("C2D5",)],
    ),
    "lookup_possible_points": (
        f"{OF_CY} AND header LIKE 'C2%'",
        "header points possible",
        [("C2D1", None, 10), ("C2D2", 4, 10), ("C2D3", None, None)],
    ),
    "recode_labels": (
        f"{OF_CY} AND points IS NOT NULL",
        "header cycle_no day_no",
        [("C2D2", 2, 2), ("C6D1", 6, 1), ("TestRev1", 0, 0), ("TestRev2", 0, 0)],
    ),
    "normalize_points": (
        f"{OF_CY} AND score IS NOT NULL",
        "item score",
        [("c2d2", 0.4), ("c6d1", 0.5), ("testrev1", 1), ("testrev2", 0)],
    ),
    "extract_ordinal": (
        f"{OF_ADA} AND cell != '4'",
        "chapter_no header cell",
        [(9, "Ch. 9", "2"), (10, "Ch. 10", "0"), (11, "Ch. 11", "NA")],
    ),
    "fill_missing_scores": (
        f"{OF_ADA} AND chapter_no > 8",
        "chapter_no points",
        [(9, 2), (10, 0), (11, 0)],
    ),
    "assign_period": (
        f"{OF_ADA} AND item IN ('ch_8', 'ch_9')",
        "item term quarter_no score",
        [("ch_8", 2, 3, 1), ("ch_9", 2, 4, 0.5)],
    ),
    "union_coursework": (
        f"{OF_CY} AND item = 'c6d1'",
        "category quarter_no score",
        [("classwork", 2, 0.75), ("homework", 2, 0.5)],
    ),
    "project_columns": (
        "true",
        "student_name participation exam",
        [(ADA, 1, 0.9), (BO, 1, 0.6), (CY, 1, 0.8), (DI, 1, 0.75)],
    ),
    "align_to_roster": (
        f"student_name IN ('{BO}', 'Solo')",
        "quarter_no score",
        [(1, 0.6), (1, 1), (2, None), (2, 0.8)],
    ),
    "partition_mean": (
        f"({OF_ADA} OR {OF_BO}) AND quarter_no = 2",
        "student_name score term_mean quarter_mean",
        [
            (ADA, 0.8, 0.8, 0.9),
            (ADA, 1, 0.8, 0.9),
            (BO, None, None, 0.8),
            (BO, 0.8, None, 0.8),
        ],
    ),
    "drop_if_below_mean": (
        "is_dropped",
        "student_name tab score",
        [(ADA, TABS[0], 0.5), (BO, TABS[0], 1)],
    ),
    "weighted_item_mean": (
        f"student_name IN ('{BO}', '{ED}')",
        "student_name quarter_no total_weight mean_score",
        [(BO, 3, 4, 0.75), (BO, 4, 3, 0.6), (ED, 3, 4, 1), (ED, 4, 3, None)],
    ),
    "mean_strict": (
        OF_CY,
        "quarter_no n_missing mean_score",
        [(1, 0, 0.9), (2, 1, None)],
    ),
    "mean_skip_missing": (
        OF_BO,
        "quarter_no n_scores mean_score",
        [(1, 4, 0.75), (2, 1, 0.5)],
    ),
    "pivot_periods": (
        f"student_name IN ('{BO}', '{ED}')",
        "student_name q1_quiz q2_quiz q3_quiz q4_quiz",
        [(BO, 0.8, 0.8, 0.7, 0.6), (ED, None, None, 1, 1)],
    ),
    "rank_first": (
        f"({OF_BO} OR {OF_CY}) AND cycle_no = 2 AND cycle_rank < 3",
        "student_name cycle_rank item",
        [(BO, 1, "c2d1"), (BO, 2, "c2d2"), (CY, 1, "c2d2"), (CY, 2, "c2d1")],
    ),
    "count_stable_rows": ("true", "n_students n_stable", [(4, 4)]),
    "join_categories": (
        OF_CY,
        "ytd_cwhw ytd_quiz ytd_test exam",
        [(0.7, 0.8, None, 0.8)],
    ),
    "weighted_composite": (
        "true",
        "student_name ytd_overall",
        [(ADA, 0.1 + 0.3 + 0.6 * 0.9), (BO, 0.70875), (CY, None), (DI, 0.775)],
    ),
    "partial_composite": (
        f"{OF_ADA} OR {OF_CY}",
        "student_name q1_overall q2_overall",
        [(ADA, 0.82 / 0.9, 0.865 / 0.9), (CY, 0.73625 / 0.9, None)],
    ),
    "replace_if_better": (
        f"student_name != '{ED}'",
        "student_name is_excluded q4_before q4_cwhw",
        [
            *[(ADA, False, 1 / 6, 0.9), (BO, True, 0.5, 0.5)],
            *[(CY, False, 1, None), (DI, False, 0.75, 0.75)],
        ],
    ),
    "blend_periods": (
        f"{OF_ADA} OR {OF_BO}",
        "student_name sem2_cwhw",
        [(ADA, (4 + 3 * 0.9) / 7), (BO, (4 * 0.75 + 3 * 0.5) / 7)],
    ),
    "rename_columns": (
        OF_BO,
        "sem1_cwhw micro_exam sem1_overall",
        [(0.6625, 0.6, 0.70875)],
    ),
    "join_terms": (
        f"student_name >= '{CY}'",
        "student_name sem1_quiz sem2_quiz ytd_overall",
        [(CY, 0.8, 0.7, None), (DI, 0.75, 0.75, 0.775)],
    ),
    "relocate_columns": (
        f"student_name = '{DI}'",
        "*",
        [(1, DI, 7 / 9, 7 / 9, 0.775, 1, *[0.75] * 7)],
    ),
    "sort_report": (
        "true",
        "list_no last_name",
        [(1, "Five"), (2, "Four"), (3, "One"), (4, "Three"), (5, "Two")],
    ),
    "write_report": (OF_ADA, "q1_quiz ytd_overall", [(0.9, 0.94)]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected step, run on the example class with added edge cases.

    Adds rows with null names, a retake, two off-roster students and a second totals row.
    """
    tables = make_example_class_tables()
    tables["assessment_rows"] += as_rows(
        "section_id tab row_no student_name score",
        *[(1, TABS[0], 8, None, 0.3), (1, TABS[0], 9, ADA, 0)],
        *[(1, TABS[1], 8, "Solo", 1), (1, TABS[1], 9, "Mia van Berg", 1)],
    )
    tables["homework_sheets"] += as_rows(
        "section_id row_no student_name c2d1 c2d2",
        *[(1, 8, "Total Points", "10", "12"), (1, 9, None, "1", "1")],
    )
    data_dir = write_data_folder(tmp_path_factory.mktemp("steps"), tables)

    def collect_step_rows(name: str) -> list[tuple]:
        predicate, columns, _ = EXPECTED_RESULTS[name]
        df = (
            all_queries()[name](spark, data_dir)
            .where(predicate)
            .select(columns.split())
        )
        return [tuple(row) for row in df.orderBy(df.columns).collect()]

    with started(names_using_fixture(request), collect_step_rows) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_step_returns_expected_rows(name, results):
    assert results[name].result() == [
        pytest.approx(row) for row in EXPECTED_RESULTS[name][2]
    ]


def test_every_step_has_expected_results():
    modules = {sheet_steps.__name__, grading_steps.__name__}
    steps = {
        name for name, query in all_queries().items() if query.__module__ in modules
    }
    assert EXPECTED_RESULTS.keys() == steps
