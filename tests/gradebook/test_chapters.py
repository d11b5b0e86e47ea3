"""Tests that only chapters listed in the syllabus are graded."""

from __future__ import annotations

import pytest

from chalkline.gradebook import corrections, facts, reports
from chalkline.gradebook.syllabus import Syllabus, SyllabusError, load_bundled_syllabi
from chalkline.sources.tables import SchemaError
from tests.support.compare import assert_same_rows
from tests.support.tables import make_input_df, make_gradebook
from tests.support.worked_class import make_example_class_tables
from tests.support.worked_queries import assert_rows


@pytest.fixture(scope="module")
def book(spark):
    return make_gradebook(spark, **make_example_class_tables())


@pytest.fixture(scope="module")
def with_strays(book):
    homework_df = book.sheet("homework").selectExpr(
        "STRING(NULL) AS ch_1", "*", "'1' AS ch_12"
    )
    return book.replacing(homework_sheets=homework_df)


@pytest.mark.parametrize("result", [reports.year_grades, facts.chapter_facts])
def test_unlisted_chapters_are_ignored(book, with_strays, result):
    assert_same_rows(result(with_strays), result(book))


def test_shortened_chapter_list_changes_means_replacement_and_weighted_average(book):
    (shortened,) = load_bundled_syllabi("shortened")
    trimmed_book = book.replacing(
        homework_sheets=book.sheet("homework").drop("ch_7", "ch_10")
    )
    for gradebook in (book, trimmed_book):
        assert_rows(
            reports.term2_categories(gradebook.under(shortened)).where(
                "student_name < 'C'"
            ),
            "student_name q3_cwhw q4_before q4_cwhw sem2_cwhw",
            ("Ada One", 1, 0.25, 0.9, (3 + 2 * 0.9) / 5),
            ("Bo Two", 2 / 3, 0.5, 0.5, 0.6),
        )


def test_missing_chapter_column_fails_only_term2(book):
    incomplete_book = book.under(Syllabus(chapters=(5, 12, 13)))
    with pytest.raises(SchemaError, match=r"lack the listed chapters \[12, 13\]"):
        reports.term2_grades(incomplete_book)
    assert reports.term1_grades(incomplete_book).count() == 4


def test_edits_apply_to_unlisted_chapters(spark, with_strays):
    edit = {"edit_id": 1, "section_id": 1, "tab": "Homework", "column_label": "Ch. 12"}
    edit |= {"student_name": "Bo Two", "new_value": 3, "is_removal": False}
    edits = make_input_df(spark, "score_edits", [edit])
    sheet = corrections.apply_sheet_edits(with_strays, edits, "homework")
    assert [row.student_name for row in sheet.where("double(ch_12) = 3").collect()] == [
        "Bo Two"
    ]


@pytest.mark.parametrize("chapters", ["5", "[5, 5]", "[5.5]", '["5"]', "[-1]"])
def test_invalid_chapter_list_is_rejected(chapters):
    with pytest.raises(SyllabusError):
        Syllabus.from_json(f'{{"chapters": {chapters}}}')
