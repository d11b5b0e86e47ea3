"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest

from chalkline.operators.joins import (
    MAX_HOT_KEYS,
    find_hot_keys,
    join_hot_salted,
    join_tiled,
    join_salted,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df_with_schema

parametrize_salted_joins = pytest.mark.parametrize(
    "join", [join_salted, join_hot_salted]
)


@parametrize_salted_joins
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_unsalted_join(cramped, join, how):
    left_df = cramped.range(80).selectExpr(
        "IF(id < 60, 1, nullif(id % 5, 4)) AS key", "id"
    )
    labels = [(1, "a"), (1, "b"), (2, "c"), (9, "d"), (None, "e")]
    right_df = make_df_with_schema(cramped, "key bigint, label string", labels)
    salted_df = join(left_df, right_df, ["key"], spread_by="id", how=how)
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))


@parametrize_salted_joins
def test_distributes_hot_key_across_partitions(cramped, join):
    skewed_df = cramped.range(900).selectExpr("id DIV 1000 AS key", "id")
    joined_df = join(skewed_df, cramped.range(1).toDF("key"), ["key"], spread_by="id")
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_counts) > 1


@parametrize_salted_joins
def test_rejects_full_outer_join(spark, join):
    with pytest.raises(ValueError, match="unmatched"):
        join(spark.range(1), spark.range(1), ["id"], spread_by="id", how="full")


def test_find_hot_keys_returns_most_frequent_keys_up_to_limit(cramped):
    skewed_df = cramped.range(12_000).selectExpr("IF(id < 9000, id DIV 6, -1) AS key")
    salt_counts = dict(find_hot_keys(skewed_df, ["key"]).collect())
    assert len(salt_counts) == MAX_HOT_KEYS
    assert salt_counts.pop(-1) == 3
    assert set(salt_counts.values()) == {2}


def test_tiled_join_keeps_each_partition_under_ten_percent_of_pairs(cramped):
    session = cramped.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df, right_df = (
        session.range(1510).selectExpr("IF(id < 1500, 0, id) AS hub", f"id AS {side}")
        for side in ("origin", "target")
    )
    pairs = join_tiled(left_df, right_df, ["hub"], spread_by=("origin", "target"))
    pairs = pairs.selectExpr(
        "origin * 1510 + target AS pair", "spark_partition_id() AS task"
    )
    pairs = pairs.toArrow().to_pandas()
    assert len(pairs) == pairs.pair.nunique() == 1500 * 1500 + 10
    assert pairs.task.value_counts(normalize=True).max() < 0.1
