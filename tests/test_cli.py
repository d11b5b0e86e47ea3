"""Tests for the command-line interface."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest

from chalkline import cli
from chalkline.plans import all_queries
from tests.support.compare import assert_matches_sql, rows_by_key, read_stored_table
from tests.support.tables import write_data_folder
from tests.support.worked_class import make_example_class_tables


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_query_writes_parquet(spark, messy_data, output):
    cli.main(["query", messy_data, output, "--name", "linear_equilibrium"])
    assert_matches_sql(spark.read.parquet(output), messy_data, "linear_equilibrium")


def test_command_writes_table_returned_by_job(spark, messy_data, output):
    cli.main(["sum-curves", messy_data, output])
    assert_matches_sql(
        read_stored_table(spark, output, "market_curves"), messy_data, "market_curve"
    )


@pytest.mark.usefixtures("spark")
def test_grades_term_with_policy_file_and_exports_csv(tmp_path, output):
    source = write_data_folder(tmp_path / "source", make_example_class_tables())
    policy_path = tmp_path / "policy.json"
    exam_only = {"participation": 0, "coursework": 0, "quiz": 0, "exam": 1}
    policy_path.write_text(json.dumps({"term2": exam_only}))
    cli.main(["term2", source, output, "--policy", str(policy_path), "--strict-names"])
    cli.main(["export-table", f"{output}/term2_report", f"{output}/csv", "--csv"])

    report = pd.concat(map(pd.read_csv, Path(output, "csv").glob("*.csv")))
    assert report.set_index("student_name").sem2_overall["Bo Two"] == 0.8


def test_revision_credit_uses_syllabus_file(spark, tmp_path, output):
    source = write_data_folder(tmp_path / "source", make_example_class_tables())
    syllabus_path = tmp_path / "course.json"
    syllabus_path.write_text(
        json.dumps({"lost_points_per_point_back": 5, "usual_corrections": 4})
    )
    cli.main(["revision-credit", source, output, "--syllabus", str(syllabus_path)])
    credit = rows_by_key(
        read_stored_table(spark, output, "revision_credit"),
        "student_name",
        "credit_rank",
    )
    assert (credit["Di Four", 1].points_back, credit["Di Four", 1].n_corrections) == (
        0.1,
        4,
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path, output):
    with pytest.raises(SystemExit, match="chalkline live-cells: no feed at"):
        cli.main(["live-cells", str(tmp_path), output])


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "in", "out", "--name", "no_such_query"],
        ["term1", "in", "out", "--policy", "no-such-file.json"],
        ["year", "in", "out", "--syllabus", "no-such-file.json"],
        ["export-reports", "in", "out", "--report", "term3"],
        ["clear-markets", "in", "out", "--strict-names"],
        ["merge-assessment-edits", "in", "out", "--n-batches", "0"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
