"""Start, checkpoint and stop a job's streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.rows import find_invalid_rows
from chalkline.session import is_local
from chalkline.sources.store import arrival_ordered_table
from chalkline.sources.workspace import Files

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards against a watermark dropping aggregate updates before they reach a
    # downstream stateful operator. These streams have no watermark, so it is safe to disable.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the function that writes each micro-batch of new or updated rows."""

    name: str
    rows: DataFrame
    store: Callable[[DataFrame], object]
    mode: str = "update"


def quarantine_flow(
    df: DataFrame,
    reasons: Mapping[str, str],
    output_dir: str,
    name: str,
    id_column: str,
) -> Flow:
    """Build a flow that quarantines invalid rows, deduplicating by upsert rather than in state."""
    table = arrival_ordered_table(df.sparkSession, f"{output_dir}/{name}", id_column)
    return Flow(
        name,
        find_invalid_rows(df, reasons),
        lambda batch_df: table.upsert(batch_df.distinct()),
    )


def stage_stream(df: DataFrame, output_dir: str, name: str) -> tuple[Flow, DataFrame]:
    """Return a flow that stages ``df`` as Parquet, and a stream that reads each staged file once.

    Stream-stream joins only support append mode, so a downstream update-mode aggregation needs a
    separate query. Delivery is at-least-once: a batch replayed after a restart is written again.
    """
    spark = df.sparkSession
    staging_dir = f"{output_dir}/{name}"

    def append_batch(batch_df: DataFrame) -> None:
        batch_df.write.parquet(staging_dir, mode="append")

    if not Files(spark, output_dir).has(name):
        append_batch(spark.createDataFrame([], df.schema).limit(0))
    return Flow(name, df, append_batch, "append"), spark.readStream.schema(
        df.schema
    ).parquet(staging_dir)


def run_flows(output_dir: str, *flows: Flow, every: str | None = None) -> None:
    """Run the flows, resuming from their checkpoints under ``output_dir``.

    By default, return once all available source files are processed. If ``every`` is a trigger
    interval such as ``"1 minute"``, poll for new files until a flow fails or is stopped.
    """
    spark = flows[0].rows.sparkSession
    with ExitStack() as stack:
        queries = []
        with _state_settings(spark):
            for flow in flows:
                queries.append(_start(flow, output_dir, every))
                stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def _start(flow: Flow, output_dir: str, every: str | None) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        flow.rows.writeStream.outputMode(flow.mode)
        .option("checkpointLocation", f"{output_dir}/checkpoints/{flow.name}")
        .foreachBatch(lambda batch_df, _: flow.store(batch_df))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which queries copy on startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
