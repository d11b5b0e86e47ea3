"""Fallback joins used instead of broadcasts preserve results and spread skewed keys across tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from chalkline.llm import frames
from chalkline.session import MAX_GROUP_ROWS


@pytest.fixture(scope="module")
def repeats(spark: SparkSession) -> DataFrame:
    """Return 1,600 identical rows with a null ID, in a session fixed at 16 shuffle partitions."""
    session = spark.newSession()
    session.conf.set(frames.MAX_BROADCAST_ROWS_CONF, "0")
    session.conf.set(MAX_GROUP_ROWS, "10")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(1600, numPartitions=32)
    return df.selectExpr("if(id < 0, id, NULL) AS doc_id", "string(id < 0) AS text")


def max_partition_size(df: DataFrame) -> int:
    sizes = Counter(df.select(spark_partition_id()).collect())
    assert sizes.total() == 1600
    return max(sizes.values())


def test_lookup_spreads_identical_rows_across_partitions(repeats):
    lookup_df = frames.materialize(repeats.select("text").distinct(), "texts")
    assert (
        max_partition_size(
            frames.look_up(repeats, lookup_df, ["text"], spread_by="doc_id")
        )
        < 800
    )


def test_non_broadcast_semi_join_spreads_duplicates_across_partitions(repeats):
    keys_df = frames.materialize(
        repeats.select("doc_id", frames.text_digest()).coalesce(1), "listed"
    )
    assert (
        max_partition_size(frames.filter_documents(repeats, keys_df, "left_semi")) < 800
    )


@pytest.mark.parametrize("session", ["spark", "sprawling"])
def test_semi_and_anti_joins_preserve_edge_case_rows(request, session, odd_docs):
    docs = request.getfixturevalue(session).read.parquet(*odd_docs.inputFiles())
    docs = docs.withColumn("id", lit("mine"))
    is_selected = expr("doc_id IS NULL OR doc_id IN (0, 7)")
    keys_df = frames.materialize(
        docs.where(is_selected).select("doc_id", frames.text_digest()), "listed"
    )
    for how, predicate in (("left_semi", is_selected), ("left_anti", ~is_selected)):
        filtered_df = frames.filter_documents(docs, keys_df, how)
        assert filtered_df.dtypes == docs.dtypes
        assert Counter(filtered_df.collect()) == Counter(
            docs.where(predicate).collect()
        )
