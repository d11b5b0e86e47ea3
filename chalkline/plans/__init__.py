"""Built-in queries: functions that take a SparkSession and a data folder and return a DataFrame.

Queries that write tables or run streams do so in a new folder under ``spark.checkpoint.dir``. To
keep those tables, call the functions in ``chalkline.jobs`` and ``chalkline.streaming`` instead.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans import (
    grades,
    grading_steps,
    insights,
    live,
    markets,
    models,
    sheet_steps,
    sheets,
)

Query = Callable[[SparkSession, str], DataFrame]

FAMILIES = (grades, sheets, insights, markets, live, models, sheet_steps, grading_steps)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in FAMILIES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
