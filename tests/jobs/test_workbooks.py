"""Tests for importing, refreshing and grading exported spreadsheet tabs."""

from __future__ import annotations

import csv
from collections import defaultdict
from pathlib import Path

import pytest

from chalkline import cli
from chalkline.gradebook.book import Gradebook
from chalkline.gradebook.imports import read_sheet_tables
from chalkline.gradebook.syllabus import column_to_header
from chalkline.jobs.workbooks import (
    export_workbooks,
    grade_workbooks,
    import_workbooks,
    refresh_workbooks,
    year_reports_table,
)
from chalkline.plans.grading_steps import join_terms
from chalkline.sources.tables import SCHEMAS, DataFolder, SchemaError, read_table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.crashes import crash_before_publishing
from tests.support.tables import (
    CATALOG,
    SCORE_COLUMNS_BY_TABLE,
    as_rows,
    write_data_folder,
)
from tests.support.worked_class import make_example_class_tables
from tests.support.worked_queries import assert_rows

KEY_HEADER = "section_id,tab,row_no,name"


def write_tab(path: Path, headers: list[str], rows: list[dict]) -> None:
    """Write a CSV with a UTF-8 BOM and CRLF line endings, as spreadsheet programs do."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(file, headers)
        writer.writeheader()
        writer.writerows(rows)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def exports(tmp_path):
    """CSV exports of the example class in two sections, with column order reversed in the second."""
    folder = tmp_path / "exports"
    tables = make_example_class_tables(1, 2)
    tabs = defaultdict(list)
    for row in tables["assessment_rows"]:
        tabs[row["section_id"], row["tab"]].append(
            {
                "name": row["student_name"],
                "question 1": "ignored",
                "score": row["score"],
            }
        )
    for title, table_name in (
        ("Classwork", "classwork_sheets"),
        ("Homework", "homework_sheets"),
    ):
        for row in tables[table_name]:
            cells = {
                column_to_header(column): row[column]
                for column in SCORE_COLUMNS_BY_TABLE[table_name]
                if column in row
            }
            tabs[row["section_id"], title].append(
                {"name": row["student_name"], **cells}
            )
    for (section, title), rows in tabs.items():
        headers = list(rows[0])[:: 1 if section == 1 else -1]
        write_tab(
            folder / str(section) / f"{title.replace('/', '%2F')}.csv", headers, rows
        )

    lookup_tables = {
        "assessment_catalog": CATALOG,
        "student_exceptions": tables["student_exceptions"],
    }
    for table_name, rows in lookup_tables.items():
        write_tab(folder / f"{table_name}.csv", list(SCHEMAS[table_name]), rows)
    return folder


def test_imported_workbooks_match_reference_grades(spark, exports, tmp_path, output):
    (exports / "1" / "Extra.csv").write_text(
        'score,name,remark\n\nNA,"One, Ada","a\n""b"""\n0.5\n'
    )
    import_workbooks(spark, str(exports), output)

    reference_dir = write_data_folder(
        tmp_path / "tables", make_example_class_tables(1, 2)
    )
    assert_matches_sql(join_terms(spark, output), reference_dir, "join_terms")
    extra_df = read_table(spark, output, "assessment_rows", checked=True).where(
        "tab = 'Extra'"
    )
    assert sorted(extra_df.collect()) == [
        (1, "Extra", 3, "One, Ada", None, None, 'a\n"b"'),
        (1, "Extra", 4, None, None, 0.5, None),
    ]


def test_import_supports_custom_coursework_tab_titles(spark, exports, tmp_path, output):
    for file in exports.glob("*/Homework.csv"):
        file.rename(file.with_name("Practice%2FHome.csv"))
    import_workbooks(spark, str(exports), output, homework_title="Practice/Home")
    reference_dir = write_data_folder(
        tmp_path / "tables", make_example_class_tables(1, 2)
    )
    assert_matches_sql(join_terms(spark, output), reference_dir, "join_terms")


def test_bulk_export_import_round_trip(spark, tmp_path, output):
    tables = make_example_class_tables(1)
    text = ' é,"a"/\r\nb\\ '
    tables["assessment_rows"] += as_rows(
        "section_id tab row_no student_name points score remark",
        (2, text, -7, text, 1e-9, 1e22, text),
        (2, "Homework", 0, None, None, None, None),
    )
    source_dir = write_data_folder(
        tmp_path / "source", {name: rows * 2 for name, rows in tables.items()}
    )
    export_workbooks(spark, source_dir, f"{output}-files", classwork_title=text)
    import_workbooks(spark, f"{output}-files", output, classwork_title=text)
    for name in ("assessment_rows", *SCORE_COLUMNS_BY_TABLE):
        expected_df = read_table(spark, source_dir, name).distinct()
        assert_same_rows(
            read_table(spark, output, name).select(expected_df.columns), expected_df
        )


@pytest.mark.parametrize(
    ("tab", "text", "error", "message"),
    [
        ("Classwork", "name,c1d1\nAda One,4", SchemaError, "misspelt"),
        ("Homework", "name,Notes\nAda One,4", SchemaError, "no day, review or chapter"),
        (
            "Quiz",
            "name,score\nAda One,85%",
            Exception,
            "tab 'Quiz', row 2: score is no number",
        ),
        ("Quiz", "name,points\nAda One,4", Exception, "no score column"),
        ("Quiz", "student,score\nAda One,1", Exception, "must have a 'name' column"),
    ],
)
def test_import_rejects_tab_that_would_lose_scores(
    spark, exports, output, tab, text, error, message
):
    (exports / "2" / f"{tab}.csv").write_text(text)
    with pytest.raises(error, match=message):
        import_workbooks(spark, str(exports), output)
    assert not any(map(DataFolder(spark, output).has, SCHEMAS))


def test_bulk_files_use_one_spark_scan_per_distinct_header(spark, tmp_path, capsys):
    files = {
        f"assessments/[{n}].csv": f"{KEY_HEADER},score\n{n},Quiz,2,Ada,0.5\n,,,,\n"
        for n in (1, 2)
    }
    files["assessments/other/3.csv"] = (
        f'\ufeffscore,Score,,{KEY_HEADER}\r\nNA,x,y,3,Quiz,2," B,o"\r\n'
    )
    titles = {"classwork": "Classwork", "homework": "Homework"}
    assessments_df = read_sheet_tables(spark, write_files(tmp_path, files), titles)[
        "assessment_rows"
    ]
    assessments_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan csv") == 2 and "Arrow" not in plan and "RDD" not in plan
    expected = [(1, "Ada", 0.5), (2, "Ada", 0.5), (3, " B,o", None)]
    assert_rows(assessments_df, "section_id student_name score", *expected)


def test_import_merges_schemas_of_bulk_files_and_single_tabs(spark, tmp_path, output):
    files = {
        "coursework/a.csv": f"{KEY_HEADER},Ch. 5,C1D1\n1,Homework,7,Ada,4,late\n",
        "coursework/b.csv": f"{KEY_HEADER},Ch. 12\n2,Homework,7,,3\n",
        "3/Homework.csv": "name,C1D1\nCy,2\n",
    }
    imported = import_workbooks(spark, write_files(tmp_path / "in", files), output)
    assert sorted(imported.read("homework_sheets").collect()) == [
        (1, 7, "Ada", "late", "4", None),
        (2, 7, None, None, None, "3"),
        (3, 2, "Cy", "2", None, None),
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("C1D1,Notes\n1,Homework,2,Ada,4,x", "no day, review or chapter"),
        ("C1D1,C1D1\n1,Homework,2,Ada,4,4", "no header twice"),
        (
            "C1D1\n1,Classwork,2,Ada,four",
            "section 1, tab 'Classwork', row 2: C1D1 is no number",
        ),
        ("C1D1\n1,Homework,2,Ada,4\n1,Classwork,3,Bo,4", "two coursework titles"),
        (
            "C1D1\n1,Other Title,2,Ada,4",
            "tab 'Other Title', row 2: there is no score column",
        ),
        ("C1D1\n,Homework,2,Ada,4", "a row without a section"),
        ("C1D1\n1,Homework,2,Ada,4,4", "a.csv"),
    ],
)
def test_import_rejects_bulk_file_that_would_lose_scores(
    spark, tmp_path, output, text, message
):
    source_dir = write_files(
        tmp_path / "in", {"coursework/a.csv": f"{KEY_HEADER},{text}"}
    )
    with pytest.raises(Exception, match=message):
        import_workbooks(spark, source_dir, output)
    assert not any(map(DataFolder(spark, output).has, SCHEMAS))


def test_refresh_recovers_from_crash_and_reports_row_changes(spark, tmp_path, output):
    quiz_path = "1/Quiz.csv"
    homework_path = "1/Homework.csv"
    initial = {
        quiz_path: "name,score\nAda,1\nBo,\n,1\nDi,1",
        homework_path: "name,C1D1\nAda,1\nBo,1",
    }
    updated = {
        quiz_path: "name,score,remark\nAda,1,well done\nBo,0,\nCy,1,",
        homework_path: "name,Ch. 5,C1D1\nAda,,1\nBo,2.5,1\n,late,",
    }
    initial = write_files(tmp_path / "1", initial)
    updated = write_files(tmp_path / "2", updated)

    def refresh_and_get_change_kinds(source_dir: str) -> set[str]:
        return {
            row.change_kind
            for row in refresh_workbooks(spark, source_dir, output).collect()
        }

    def count_rows(gradebook: Gradebook) -> tuple[int, int]:
        return gradebook.assessment_rows.count(), gradebook.sheet("homework").count()

    assert refresh_and_get_change_kinds(initial) == {"added"}
    with crash_before_publishing():
        refresh_workbooks(spark, updated, output)
    previous_snapshot = Gradebook.read(spark, output)
    assert_rows(
        refresh_workbooks(spark, updated, output),
        "tab row_no change_kind student_name n_filled cell_sum",
        *[
            ("Homework", 2, "same", "Ada", 1, 1),
            ("Homework", 3, "changed", "Bo", 2, 3.5),
        ],
        *[("Homework", 4, "added", None, 1, 0), ("Quiz", 2, "same", "Ada", 1, 1)],
        *[("Quiz", 3, "changed", "Bo", 1, 0), ("Quiz", 4, "changed", "Cy", 1, 1)],
        ("Quiz", 5, "removed", None, None, None),
    )
    assert (
        count_rows(previous_snapshot),
        count_rows(Gradebook.read(spark, output)),
    ) == ((4, 2), (3, 3))
    assert refresh_and_get_change_kinds(updated) == {"same"}


def test_regrading_rereads_files_and_applies_syllabus(spark, exports, tmp_path, output):
    reports_table = year_reports_table(spark, output)
    grade_workbooks(spark, str(exports), output)
    reference_dir = write_data_folder(
        tmp_path / "tables", make_example_class_tables(1, 2)
    )
    assert_matches_sql(
        reports_table.read().drop("syllabus_name"), reference_dir, "year_report"
    )

    homework_path = exports / "2" / "Homework.csv"
    homework_path.write_bytes(homework_path.read_bytes().replace(b"Ch. 7", b"Ch. 1"))
    with pytest.raises(
        Exception, match="section 2, tab 'Homework', .* there is no Ch. 7 column"
    ):
        grade_workbooks(spark, str(exports), output)
    assert reports_table.version() == 1

    syllabus_dir = write_files(
        tmp_path, {"short.json": '{"name": "short", "chapters": [5, 6, 9]}'}
    )
    cli.main(
        [
            "grade-workbooks",
            str(exports),
            output,
            "--syllabi",
            f"{syllabus_dir}/short.json",
        ]
    )
    assert_rows(
        reports_table.lookup(2).where("student_name < 'C'"),
        "student_name syllabus_name q3_cwhw sem2_cwhw",
        *[("Ada One", "short", 1, 2.9 / 3), ("Bo Two", "short", 0.75, 2 / 3)],
    )
