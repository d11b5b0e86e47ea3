"""Test row deduplication, validation, unions and reshaping."""

from __future__ import annotations

from chalkline.operators import reshape
from chalkline.operators.rows import (
    first_per_key,
    flag_duplicates,
    distinct_invalid_rows,
    union_by_name,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df_with_schema


def test_selects_first_row_per_key_and_flags_later_duplicates(spark):
    rows = [("a", 5), ("a", 2), ("a", 2), ("b", 1), ("b", 1)]
    df = make_df_with_schema(spark, "name string, row_no int", rows)
    assert sorted(first_per_key(df, ["name"], ["row_no"]).collect()) == [
        ("a", 2),
        ("b", 1),
    ]
    flagged = flag_duplicates(df, ["name"], "row_no", "is_later").collect()
    assert sorted(flagged) == sorted((*row, row == ("a", 5)) for row in rows)


def test_invalid_rows_are_deduplicated_and_report_first_failed_rule(spark):
    df = make_df_with_schema(spark, "amount int", [(-9,), (-9,), (-1,), (3,), (None,)])
    invalid_df = distinct_invalid_rows(
        df, {"very_low": "amount < -5", "low": "amount < 0"}
    )
    assert sorted(invalid_df.collect()) == [(-9, "very_low"), (-1, "low")]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    dfs = [
        spark.sql("SELECT 1 a, 2 b"),
        spark.sql("SELECT 2 b, 1 a"),
        spark.sql("SELECT 3 b"),
    ]
    assert union_by_name(dfs).collect() == [(1, 2), (1, 2), (None, 3)]


def test_unpivot_keeps_nulls_and_pivot_restores_wide_format(spark):
    wide_df = spark.sql("SELECT 'a' name, 1D `Ch. 9`, double(NULL) `Ch. 10`, 3D other")
    chapters = reshape.columns_matching(wide_df, r"^ch\.")
    long_df = reshape.unpivot(wide_df, ["name"], chapters, "points")
    assert long_df.collect() == [("a", "Ch. 9", 1, 1), ("a", "Ch. 10", 2, None)]
    restored_df = reshape.pivot_means(
        long_df, ["name"], "points", by="item", choices=chapters, name="{}"
    )
    assert_same_rows(
        restored_df.toDF("name", "a", "b"), wide_df.drop("other").toDF("name", "a", "b")
    )
    assert reshape.relocate(wide_df, ["other"], after="name").columns == [
        "name",
        "other",
        *chapters,
    ]
