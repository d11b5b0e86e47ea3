"""Test each built-in query against its reference SQL, or for determinism if it has none."""

from __future__ import annotations

import pytest

from chalkline.plans import all_queries
from chalkline.plans.sql import definitions
from tests.support.background import names_using_fixture, started
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import write_data_folder

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def submit_queries(request, session, folder):
    return started(
        names_using_fixture(request),
        lambda name: QUERIES[name](session, folder).toArrow(),
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_data):
    with submit_queries(request, spark, small_data) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_messy_data(request, cramped, messy_data):
    with submit_queries(request, cramped, messy_data) as futures:
        yield futures


@pytest.fixture(scope="module")
def no_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def on_no_data(request, cramped, no_data):
    with submit_queries(request, cramped, no_data) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_two_layouts(request, spark, cramped, messy, messy_data, tmp_path_factory):
    reordered_tables = {
        name: rows[::-1]
        + (rows[::3] if name not in ("linear_curves", "price_changes") else [])
        for name, rows in messy.items()
    }
    reordered_dir = write_data_folder(
        tmp_path_factory.mktemp("reordered"), reordered_tables, n_files=3
    )

    def run_on_both_layouts(name):
        return (
            QUERIES[name](spark, messy_data).toArrow(),
            QUERIES[name](cramped, reordered_dir).toArrow(),
        )

    with started(names_using_fixture(request), run_on_both_layouts) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(name, on_sample_data, small_data):
    assert_matches_sql(on_sample_data[name].result(), small_data, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_messy_data_with_sliced_groups_and_no_broadcast(
    name, on_messy_data, messy_data
):
    result = on_messy_data[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, messy_data, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, on_no_data, no_data):
    result = on_no_data[name].result()
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, no_data, name)
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_result_is_invariant_to_row_order_duplicates_and_partitioning(
    name, on_two_layouts
):
    original_result, reordered_result = on_two_layouts[name].result()
    assert original_result.num_rows > 0
    assert_same_rows(original_result, reordered_result)
