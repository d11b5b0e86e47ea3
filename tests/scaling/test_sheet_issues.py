"""Sheet validation uses bounded memory per task. All names are fictional."""

from __future__ import annotations

from chalkline.gradebook.audits import find_sheet_issues
from chalkline.gradebook.book import Gradebook
from chalkline.operators.sieve import split_by_bloom_filter
from tests.support.compare import assert_matches_sql
from tests.support.tables import TABS, write_data_folder
from tests.support.traffic import (
    calls_of,
    get_max_partition_rows,
    get_left_join_input_counts,
    with_rows_per_task,
)
from tests.support.worked_class import make_assessment_rows


def test_validation_bounds_partition_size_when_all_rows_are_invalid(spark, tmp_path):
    rows = make_assessment_rows(TABS[:2], {f"Single{n}": [1, 1] for n in range(1000)})
    source = write_data_folder(
        tmp_path, {"assessment_rows": [*rows, rows[0] | {"row_no": 5000}]}
    )
    with calls_of(spark, "groupBy") as group_by_calls, calls_of(
        spark, "distinct"
    ) as distinct_calls:
        with calls_of(spark, "join") as join_calls:
            issues_df = find_sheet_issues(
                Gradebook.read(with_rows_per_task(spark, 100), source)
            )
    assert (
        max(get_max_partition_rows(df) for df, *_ in group_by_calls + distinct_calls)
        < 200
    )
    assert get_left_join_input_counts(join_calls, "student_name") == [2]
    assert_matches_sql(issues_df, source, "validate_sheets")


def test_bloom_filter_split_preserves_rows_and_matches_across_key_types(spark):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 5000, 100).selectExpr("INT(nullif(id, 0)) AS key")
    candidates, unmatched = (
        [key for (key,) in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert {None, *range(100, 5000, 100)} <= set(candidates) and len(candidates) < 60
    assert len(candidates + unmatched) == len({*candidates, *unmatched}) == 5000
