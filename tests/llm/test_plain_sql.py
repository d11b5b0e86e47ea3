"""Test corpus queries that can be expressed in SQL against their reference SQL on the sample data."""

from __future__ import annotations

import pytest

from chalkline.llm import plain_sql, queries
from tests.support.compare import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ranked_documents, plain_sql.RANKED_DOCUMENTS),
        (queries.quality_outliers, plain_sql.FIXED_QUALITY_RULES),
    ],
    ids=["ranking", "rules"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    expected = run_duckdb_query(medium_data, statement)
    assert_same_rows(query(spark, medium_data).select(expected.column_names), expected)
