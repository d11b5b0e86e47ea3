"""Live tables converge to the same result regardless of batching, arrival order and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from chalkline.jobs import live
from chalkline.plans.sql import with_definitions
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import stream_table
from chalkline.streaming.runner import Flow, run_flows
from chalkline.streaming.state import updated_groups, updated_group_totals
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_by_key,
    run_duckdb_query,
    read_stored_table,
)
from tests.support.crashes import crash, crash_before_publishing
from tests.support.tables import TABS, append_table_file, as_rows, write_data_folder
from tests.support.worked_class import make_example_class_tables

FEEDS = ("score_edits", "schedule_points", "market_shocks", "market_observations")

# Each entry is (job, output table, reference SQL query for the table's final contents).
JOBS = [
    (live.current_cells, "current_cells", "stream_current_cells"),
    (live.quiz_standings, "quiz_standings", "stream_quiz_standing"),
    (live.edit_activity, "edit_activity", "stream_edit_activity"),
    (live.marking_sessions, "marking_sessions", "stream_marking_sessions"),
    (live.equilibria, "equilibria", "stream_market_equilibrium"),
    (live.outlooks, "outlooks", "stream_shock_effects"),
    (live.monthly_figures, "monthly_figures", "stream_observation_upsert"),
    (live.first_reports, "first_reports", "stream_shock_reports"),
]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with two shuffle partitions.

    Each state partition writes files in every batch, and two are enough to exercise shuffling.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.mark.parametrize(
    ("job", "table", "result"), JOBS, ids=[query_name for *_, query_name in JOBS]
)
def test_batch_replay_after_crash_is_idempotent(
    session, messy, tmp_path, output, job, table, result
):
    source = write_data_folder(
        tmp_path / "source", messy | {feed: messy[feed][::2] for feed in FEEDS}
    )
    assert_matches_sql(job(session, source, output), source, result)

    for feed in FEEDS:
        append_table_file(source, feed, messy[feed][1::2])
    with crash("replace_within", table, after_writing=True):
        job(session, source, output)
    assert_matches_sql(job(session, source, output), source, result)


@pytest.mark.parametrize(
    ("place", "feed", "touched"),
    [
        (1, "score_edits", "section_id = 1 AND student_name = 'Ada One'"),
        (3, "score_edits", "editor_id = 1"),
        (4, "schedule_points", "market_id = 1"),
        (7, "market_observations", "shock_id IN (1, 3)"),
    ],
    ids=["standings", "sessions", "equilibria", "reports"],
)
def test_late_row_is_merged_with_state_without_reading_stored_tables(
    session, tmp_path, output, place, feed, touched
):
    def make_row(record_id: int, key: int, day: int, **overrides) -> dict:
        values = dict.fromkeys(
            ["edit_id", "point_id", "shock_id", "report_id"], record_id
        )
        values |= dict.fromkeys(
            ["section_id", "editor_id", "market_id", "participant_id"], key
        )
        timestamp_cols = ["edited_at", "submitted_at", "occurred_at", "reported_at"]
        values |= dict.fromkeys(timestamp_cols, datetime(2022, 1, day)) | {
            "period_no": 1,
            "price": 2,
        }
        values |= {
            "column_label": "score",
            "student_name": "Ada One",
            "is_removal": False,
        }
        return values | {"new_value": 0.1 * record_id, "quantity": 5} | overrides

    job, table, query_name = JOBS[place]
    history = [
        make_row(n, 2 - n % 2, 10 + n, tab=TABS[0], side="demand") for n in (1, 2, 3)
    ]
    tables = dict.fromkeys(FEEDS, history) | {
        "market_observations": [make_row(4, 1, 30)]
    }
    source = write_data_folder(
        tmp_path / "source", make_example_class_tables(1, 2) | tables
    )
    initial_df = job(session, source, output)

    # Empty the output table and corrupt all stored Parquet files so the job must rely on its state.
    StoredTable.open(session, f"{output}/{table}").replace(initial_df.limit(0))
    for file in Path(output).rglob("*.parquet"):
        file.write_bytes(b"corrupted")
    append_table_file(
        source, feed, [make_row(5, 1, 13, tab=TABS[1], side="supply", quantity=10)]
    )
    expected = run_duckdb_query(
        source, with_definitions(f"SELECT * FROM {query_name} WHERE {touched}")
    )
    assert expected.num_rows > 0
    assert_same_rows(job(session, source, output), expected)


def test_batch_emits_only_updated_groups_even_after_failure(session, tmp_path, output):
    def run_batch(*points: tuple) -> list[tuple]:
        append_table_file(
            tmp_path, "schedule_points", as_rows("market_id price quantity", *points)
        )
        stream_df = stream_table(session, str(tmp_path), "schedule_points")
        groups_df = updated_groups(
            stream_df["market_id", "price", "quantity"], ["market_id"], ["price"]
        )
        table = StoredTable(session, f"{output}/last_batch", ["market_id", "price"])
        run_flows(output, Flow("groups", groups_df, table.replace))
        return sorted(table.read().collect())

    assert run_batch((1, 1, 5), (1, 2, None), (2, 1, 7)) == [
        (1, 1, 5),
        (1, 2, None),
        (2, 1, 7),
    ]
    with crash_before_publishing():
        run_batch((1, 1, 6))
    assert run_batch((1, 3, 0)) == [(1, 1, 6), (1, 2, None), (1, 3, 0)]


def test_large_group_is_sharded_and_one_update_emits_all_shards(
    session, tmp_path, output
):
    def run_batch(*points: tuple) -> list:
        append_table_file(
            tmp_path, "schedule_points", as_rows("market_id price quantity", *points)
        )
        stream_df = stream_table(session, str(tmp_path), "schedule_points")
        totals_df = updated_group_totals(
            stream_df, ["market_id"], ["price"], spread_by="price", n="sum(quantity)"
        )
        table = StoredTable(session, f"{output}/last_batch", ["market_id", "price"])
        with_partition_id_df = totals_df.selectExpr("*", "spark_partition_id() AS task")
        run_flows(output, Flow("totals", with_partition_id_df, table.replace))
        return table.read().collect()

    prices = [None, *range(300)]
    assert len(run_batch((2, 1, 1), *((1, price, 1) for price in prices))) == 302
    emitted_rows = run_batch((1, 7, 4))
    assert len(emitted_rows) == 301
    assert {row.price: row.n for row in emitted_rows} == dict.fromkeys(prices, 1) | {
        7: 5
    }
    assert len({row.part_no for row in emitted_rows}) > 50 and {
        row.task for row in emitted_rows
    } == {0, 1}


def test_late_point_updates_equilibrium_between_distant_prices(
    session, tmp_path, output
):
    def ingest_and_get_price(*points: tuple) -> float:
        market = {"market_id": 1, "submitted_at": datetime(2024, 10, 1)}
        rows = [
            market | point for point in as_rows("point_id side price quantity", *points)
        ]
        append_table_file(tmp_path, "schedule_points", rows)
        return live.equilibria(session, str(tmp_path), output).first().eq_price

    low_price_points = (1, "demand", 0.125, 10), (2, "supply", 0.125, 0)
    assert (
        ingest_and_get_price(
            *low_price_points, (3, "demand", 800.125, 0), (4, "supply", 800.125, 10)
        )
        == 400.125
    )
    assert ingest_and_get_price((5, "demand", 0.125, 20)) == 600.125


def test_events_are_rematched_when_earlier_report_arrives_late(
    session, tmp_path, output
):
    def make_timestamp(day: int, hour: int) -> datetime:
        return datetime(2022, 1, 1, hour) + timedelta(days=day - 1)

    def ingest_and_get_report_ids(*reports: tuple) -> list[int | None]:
        defaults = {"market_id": 1, "period_no": 1, "price": 1, "quantity": 1}
        rows = [
            defaults | report for report in as_rows("report_id reported_at", *reports)
        ]
        append_table_file(tmp_path, "market_observations", rows * 2)
        matches_df = live.first_reports(session, str(tmp_path), output)
        return [row.report_id for row in sorted(matches_df.collect())]

    events = [
        (0, 1, make_timestamp(3, 8)),
        (1, 1, make_timestamp(20, 8)),
        (2, 1, make_timestamp(20, 9)),
        (3, 1, make_timestamp(20, 10)),
    ]
    append_table_file(
        tmp_path, "market_shocks", as_rows("shock_id market_id occurred_at", *events)
    )
    assert ingest_and_get_report_ids((1, make_timestamp(65, 9))) == [None, None, 1, 1]
    assert ingest_and_get_report_ids(
        (3, make_timestamp(20, 9)), (2, make_timestamp(20, 9))
    ) == [2, 2, 2, 1]


def test_running_job_processes_new_files_until_stopped(
    session, messy, tmp_path, output
):
    events = messy["market_shocks"]
    source = write_data_folder(tmp_path / "source", {"market_shocks": events[:100]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.outlooks, session, source, output, every="100 milliseconds"
        )
        while not session.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            append_table_file(source, "market_shocks", events[100:])
            # The first call may return after a file listing that began before the new file existed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(future.result(), source, "stream_shock_effects")


def test_late_edit_merges_two_marking_sessions(session, tmp_path, output):
    def ingest_and_get_edit_counts(*minutes):
        edits = [
            {"edit_id": minute, "editor_id": 1, "is_removal": False}
            | {"edited_at": datetime(2025, 1, 1, 23, 20) + timedelta(minutes=minute)}
            for minute in minutes
        ]
        append_table_file(tmp_path, "score_edits", edits)
        sessions_df = live.marking_sessions(session, str(tmp_path), output)
        return [row.n_edits for row in sorted(sessions_df.collect())]

    assert ingest_and_get_edit_counts(0, 60, 91) == [1, 1, 1]
    assert ingest_and_get_edit_counts(30) == [3, 1]


def test_invalid_revision_deletes_month_and_older_report_does_not_restore_it(
    session, tmp_path, output
):
    def ingest_and_get_prices(report_id, day, price):
        report = {"report_id": report_id, "market_id": 1, "period_no": 1, "quantity": 5}
        report |= {"price": price, "reported_at": datetime(2022, 2, day)}
        append_table_file(tmp_path, "market_observations", [report, report])
        return [
            row.price
            for row in live.monthly_figures(session, str(tmp_path), output).collect()
        ]

    assert ingest_and_get_prices(1, day=1, price=2) == [2]
    assert ingest_and_get_prices(2, day=9, price=0) == []
    assert ingest_and_get_prices(3, day=5, price=4) == []
    invalid_reports = rows_by_key(
        read_stored_table(session, output, "invalid_reports"), "report_id"
    )
    assert {key: row.reason for key, row in invalid_reports.items()} == {
        2: "price_not_positive"
    }
