"""Fault injection helpers that simulate a node failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from chalkline.sources.editions import Publication
from chalkline.sources.store import StoredTable


@contextmanager
def crash(
    method: str, table: str, *, call_no: int = 1, after_writing: bool
) -> Iterator[None]:
    """Inject a crash at call ``call_no`` of ``method`` on ``table`` and expect the job to fail."""
    original_method = getattr(StoredTable, method)
    call_counter = count(1)

    def inject_failure(stored_table: StoredTable, *args, **kwargs):
        if not stored_table.path.endswith(f"/{table}") or next(call_counter) != call_no:
            return original_method(stored_table, *args, **kwargs)
        if after_writing:
            original_method(stored_table, *args, **kwargs)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(StoredTable, method, inject_failure)
        yield


@contextmanager
def crash_before_publishing() -> Iterator[None]:
    """Inject a crash between the data write and its commit marker and expect the job to fail."""

    def inject_failure(*args):
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Publication, "supersede", inject_failure)
        yield
