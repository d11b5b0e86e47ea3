"""Tests for statistics that depend on how partial aggregates are merged."""

from __future__ import annotations

import pytest

from chalkline.gradebook import statistics
from chalkline.plans.insights import approx_score_percentiles
from tests.support.compare import expected_table, rows_by_key
from tests.support.tables import TABS, make_gradebook
from tests.support.worked_class import make_assessment_rows


def test_correlation_is_null_for_tab_with_constant_scores(cramped):
    constant_scores = [0.9, 0.7, 0.83, 0.1, 0.3]
    scores = {f"Student {n}": [n / 50, 1 - n / 50, *constant_scores] for n in range(41)}
    book = make_gradebook(
        cramped, assessment_rows=make_assessment_rows(TABS[:7], scores)
    )
    pairs = rows_by_key(statistics.assessment_correlations(book), "tab_a", "tab_b")
    correlations = {
        pair: row.correlation for pair, row in pairs.items() if row[-1] is not None
    }
    assert len(pairs) == 15 * 14 / 2
    assert sum(row.n_students for row in pairs.values()) == 41 * 7 * 6 / 2
    assert correlations == {(TABS[1], TABS[0]): pytest.approx(-1)}


def test_approx_percentiles_are_observed_scores_within_rank_tolerance(
    spark, medium_data
):
    scores = (
        expected_table(medium_data, "scan_assessments")
        .to_pandas()
        .dropna(subset="score")
    )
    estimates = approx_score_percentiles(spark, medium_data).collect()
    assert len(estimates) == 7 * scores.tab.nunique()
    for tab, percentile, n_scores, estimate in estimates:
        tab_scores = scores.score[scores.tab == tab]
        assert n_scores == len(tab_scores)
        assert (tab_scores == estimate).any()
        assert (tab_scores < estimate).mean() - 0.005 <= percentile / 100
        assert (tab_scores <= estimate).mean() + 0.005 >= percentile / 100
