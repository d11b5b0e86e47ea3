"""Helpers for running many small queries concurrently to use multiple cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_MAX_CONCURRENT_QUERIES = 5


@contextmanager
def started(
    names: Iterable[str], run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool for each name and yield the futures keyed by name."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def names_using_fixture(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return list(dict.fromkeys(test.callspec.params["name"] for test in tests))
