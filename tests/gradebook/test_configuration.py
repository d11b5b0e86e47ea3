"""Tests for policy, syllabus and catalog validation."""

from __future__ import annotations

import pytest

from chalkline.gradebook.catalog import MAX_ASSESSMENTS, Catalog
from chalkline.gradebook.policy import CURRENT_POLICY, Policy, PolicyError, QuizDropRule
from chalkline.gradebook.syllabus import Syllabus, column_of, column_to_header
from chalkline.sources.tables import SchemaError
from tests.support.tables import CATALOG, make_input_df

EQUAL_WEIGHTS = {"participation": 0.25, "coursework": 0.25, "quiz": 0.25, "exam": 0.25}


def test_policy_uses_defaults_for_omitted_settings():
    policy = Policy.from_dict(
        {"term2": EQUAL_WEIGHTS, "first_quiz_drop": "never", "score_cap": None}
    )
    assert (policy.term1, policy.term2.exam) == (CURRENT_POLICY.term1, 0.25)
    assert (policy.first_quiz_drop, policy.score_cap) == (QuizDropRule.NEVER, None)
    assert Policy.from_dict({}) == CURRENT_POLICY


@pytest.mark.parametrize(
    "settings",
    [
        {"term1": EQUAL_WEIGHTS | {"test": 0.1}},
        {"term1": EQUAL_WEIGHTS | {"exam": -0.25, "test": 0.5}},
        {"term1": EQUAL_WEIGHTS | {"test": float("nan")}},
        {"term2": EQUAL_WEIGHTS | {"exam": 0.15, "test": 0.1}},
        {"term1": {"exam": 1}},
        {"first_quiz_drop": "sometimes"},
        {"score_cap": "high"},
        {"drop_coursework": "no"},
        {"curve": True},
    ],
)
def test_invalid_policy_is_rejected(settings):
    with pytest.raises(PolicyError):
        Policy.from_dict(settings)


def test_columns_map_to_quarters_and_headers():
    columns = ["c5d3", "c6d1", "c12d7", "testrev3", "ch_8", "ch_9"]
    items = Syllabus().items("homework", ["section_id", *columns])
    assert [item.quarter_no for item in items] == [1, 2, 2, 1, 3, 4]
    assert [item.header for item in items][2:5] == ["C12D7", "TestRev3", "Ch. 8"]
    assert [column_of(column_to_header(column)) for column in columns] == columns


@pytest.mark.parametrize(
    ("sheet_kind", "column"),
    [("classwork", "ch_5"), ("homework", "notes"), ("homework", "c1d2d3")],
)
def test_unrecognized_column_is_rejected(sheet_kind, column):
    with pytest.raises(SchemaError, match=column):
        Syllabus().items(sheet_kind, [column])


@pytest.mark.parametrize("size", [0, MAX_ASSESSMENTS + 1])
def test_empty_or_oversized_catalog_is_rejected(spark, size):
    rows = [CATALOG[0] | {"tab": str(index)} for index in range(size)]
    with pytest.raises(ValueError, match="catalog"):
        Catalog.from_table(make_input_df(spark, "assessment_catalog", rows))
