"""Spark session defaults and the settings that Chalkline reads from a session."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.chalkline.maxGroupRows"
TASK_ROWS = "spark.chalkline.taskRows"
JOIN_SALTS = "spark.chalkline.joinSalts"
STORAGE_BUCKETS = "spark.chalkline.storageBuckets"
BUCKET_BYTES = "spark.chalkline.bucketBytes"

# Maximum multiple of the target rows per task allowed to stay within the shuffle bypass threshold.
_MAX_OVERLOAD = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended defaults; ``settings`` take precedence over them."""
    builder = SparkSession.builder.appName("chalkline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size that one task may sort; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for ``n_rows`` so that each partition fits in task memory.

    Spark writes shuffle output directly to disk only up to ``bypassMergeThreshold`` partitions.
    Above that, each map task first buffers all its rows, and a scan task may hold 50 times the
    target row count. Partitions may therefore grow to ``_MAX_OVERLOAD`` times the target size
    before their count exceeds the threshold.
    """
    target_partitions = math.ceil(n_rows / int(spark.conf.get(TASK_ROWS, "500000")))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        min(target_partitions, bypass_threshold)
        if target_partitions <= _MAX_OVERLOAD * bypass_threshold
        else target_partitions
    )


def min_parallel_tasks(spark: SparkSession) -> int:
    """Return the minimum task count that uses all cores, capped at the shuffle partition count."""
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def join_salts(spark: SparkSession) -> int:
    """Return the number of salt values per key in a salted join."""
    return int(spark.conf.get(JOIN_SALTS, "8"))


def storage_buckets(spark: SparkSession) -> int:
    """Return the initial bucket count for a stored table, defaulting to one per core."""
    return int(
        spark.conf.get(STORAGE_BUCKETS, None) or spark.sparkContext.defaultParallelism
    )


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size in bytes; a table gets more buckets at twice this size."""
    return int(spark.conf.get(BUCKET_BYTES, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or one per core if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
