"""Test the physical plan properties that determine how queries scale."""

from __future__ import annotations

import re

import pytest

from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.scenarios import compare_syllabi
from chalkline.gradebook.syllabus import load_bundled_syllabi
from chalkline.plans import all_queries

# Maximum shuffle count for each single-plan query when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "term1_quiz": 1,
    "term1_test": 1,
    "term2_quiz": 1,
    "term2_coursework": 1,
    "term1_coursework": 4,
    "weighted_composite": 5,
    "join_terms": 8,
    "period_rollup": 1,
    "revision_credit": 2,
    "roster_gaps": 1,
    "score_outliers": 1,
    "compare_grading_policies": 5,
    "market_imbalance": 2,
    "convert_curves": 0,
    "linear_equilibrium": 1,
    "percent_change": 2,
    "net_shock_effect": 2,
    "approx_market_participants": 2,
}


@pytest.fixture
def plan_of(cramped, messy_data, capsys):
    def explain_query(name: str) -> str:
        all_queries()[name](cramped, messy_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLES[name]
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|Broadcast", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    quiz_plan = plan_of("term1_quiz")
    assert re.search(r"PushedFilters: \[.*In\(tab", quiz_plan)
    assert "remark" not in quiz_plan
    assert "c1d1" not in plan_of("term2_coursework")
    assert "ch_5" not in plan_of("term1_coursework")
    assert "GreaterThan(price,0.0)" in plan_of("market_imbalance")
    assert "headline" not in plan_of("net_shock_effect")


@pytest.mark.parametrize(
    "name", ["term1_coursework", "exam_score_needed", "quarter_declines"]
)
def test_drop_rule_appears_once_in_plan(plan_of, name):
    assert plan_of(name).count("sort_array(") == 1


def test_partially_deduplicates_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("percent_change"))


def test_second_syllabus_adds_no_scans_or_shuffles(cramped, messy_data, capsys):
    def count_scans_and_shuffles(*syllabus_names: str) -> tuple[int, int]:
        grades_df = compare_syllabi(
            Gradebook.read(cramped, messy_data), load_bundled_syllabi(*syllabus_names)
        )
        grades_df.collect()
        grades_df.explain()
        final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
        return final_plan.count("FileScan"), final_plan.count("+- Exchange")

    assert count_scans_and_shuffles("standard", "revised") == count_scans_and_shuffles(
        "standard"
    )
