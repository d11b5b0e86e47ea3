"""Computing term grades uses bounded memory per task. All names are fictional."""

from __future__ import annotations

import pytest

from chalkline.gradebook import reports, sheets
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.operators.rows import repartition_by_size
from chalkline.session import partitions_for_rows
from tests.support.compare import assert_matches_sql
from tests.support.tables import TABS, write_data_folder
from tests.support.traffic import calls_of, get_max_partition_rows, with_rows_per_task
from tests.support.worked_class import make_assessment_rows


@pytest.fixture
def large_class(tmp_path) -> str:
    names = [f"Pupil {n}" for n in range(600)]
    assessment_rows = make_assessment_rows(TABS[:2], dict.fromkeys(names, [1, 0.5]))
    section_id = assessment_rows[0]["section_id"]
    rows = [
        {"section_id": section_id, "row_no": row_no, "student_name": name}
        for row_no, name in enumerate(["Total Points", *names, names[0]])
    ]
    tables = {
        "assessment_rows": assessment_rows,
        "classwork_sheets": [row | {"c1d1": float(row["row_no"] % 7)} for row in rows],
        "homework_sheets": [
            row | {"c1d1": str(10 - row["row_no"] % 7)} for row in rows
        ],
    }
    return write_data_folder(tmp_path, tables)


def test_student_aggregation_bounds_partition_size(spark, large_class):
    with calls_of(spark, "groupBy") as group_by_calls:
        grades_df = reports.term1_grades(
            Gradebook.read(with_rows_per_task(spark, 200), large_class)
        )
    sizes = [
        get_max_partition_rows(df)
        for df, *key in group_by_calls
        if tuple(key) == STUDENT_KEY
    ]
    assert len(sizes) == 2 and max(sizes) < 300
    assert_matches_sql(grades_df, large_class, "term1_report")


def test_large_sheet_totals_are_not_broadcast(spark, large_class, capsys):
    points_df = sheets.homework_points(
        Gradebook.read(with_rows_per_task(spark, 200), large_class)
    )
    assert [row.possible[0] for row in points_df.collect()] == [10] * 601
    points_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_repartition_prefers_larger_partitions_to_shuffle_write_buffering(spark):
    session = with_rows_per_task(spark, 10)
    repartitioned_df = repartition_by_size(session.range(5000), ["id"])
    assert (
        repartitioned_df.rdd.getNumPartitions() == 200
        and get_max_partition_rows(repartitioned_df) < 80
    )
    assert [partitions_for_rows(session, n) for n in (1990, 2010, 16000, 16010)] == [
        199,
        200,
        200,
        1601,
    ]


def test_repartitioning_preserves_grades_on_messy_data(spark, messy_data):
    grades_df = reports.term1_grades(
        Gradebook.read(with_rows_per_task(spark, 100), messy_data)
    )
    assert_matches_sql(grades_df, messy_data, "term1_report")


def test_row_count_is_cached_until_table_is_replaced(spark):
    gradebook = Gradebook.of(assessment_rows=spark.range(10))
    gradebook.catalog = None
    with calls_of(spark, "count") as count_calls:
        variants = [
            gradebook,
            gradebook.under(gradebook.syllabus),
            gradebook.narrowed(lambda df: df.where("id < 5")),
            gradebook.amended(assessment_rows=spark.range(11)),
            gradebook.replacing(homework_sheets=spark.range(3)),
        ]
        assert {variant.n_rows("assessment_rows") for variant in variants} == {
            10
        } and len(count_calls) == 1
    assert (
        gradebook.replacing(assessment_rows=spark.range(70)).n_rows("assessment_rows")
        == 70
    )
