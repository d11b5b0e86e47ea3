"""Test that matching events to reports maintains streaming state without per-row Python calls."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import GroupedData

from chalkline.jobs import live
from tests.support.compare import assert_matches_sql


def test_streaming_job_matches_events_to_reports_using_built_in_state(
    spark, messy_data, output, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        GroupedData, "transformWithState", lambda *_: pytest.fail("Python state")
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            live.first_reports, session, messy_data, output, every="100 milliseconds"
        )
        while len(session.streams.active) < 2 and not job.done():
            wait([job], timeout=0.1)
        queries = session.streams.active
        try:
            # Repeat because query order is arbitrary and a wait may return on a stale file listing.
            for query in queries * 3:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
        assert_matches_sql(job.result(), messy_data, "stream_shock_reports")
