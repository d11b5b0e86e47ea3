"""An example class of five fictional students with hand-calculated grades.

Ada has a capped score, a dropped first quiz and an exam that replaces coursework. Bo has a perfect
first quiz dropped because of a missing quiz and is ineligible for exam replacement. Cy misses a
test and the second exam. Di ties in every comparison. Ed only joins in the second term.
"""

from __future__ import annotations

from tests.support.tables import CHAPTERS, TABS, Rows, Tables

_TERM1_SCORES = {
    "Ada One": [0.5, 0.9, 1.1, 0.8, 0.8, 0.9, 1, 0.9],
    "Bo Two": [1, 0.6, None, 0.8, 0.7, 0.7, 0.7, 0.6],
    "Cy Three": [0.9, 0.7, 0.8, 0.8, 0.9, None, 0.7, 0.8],
    "Di Four": [0.75] * 8,
    "Total": [20] * 8,
    "Weight": [0.1] * 8,
}
_TERM2_SCORES = {
    "Ada One": [0.8, 0.9, 1, 0.7, 0.8, 0.9, 0.9],
    "Bo Two": [0.6, 0.9, 0.6, 0.6, 0.6, 0.6, 0.8],
    "Cy Three": [0.7, 0.7, 0.7, 0.7, 0.7, 0.7, None],
    "Di Four": [0.75] * 7,
    "Ed Five": [1, 1, 1, 1, None, 1, 0.5],
    "Multiplier": [1] * 7,
}
_CLASS_DAYS = ["c1d1", "c1d2", "c2d5", "c3d1", "c6d1"]
_CLASSWORK = {
    "Total Points": [4, 4, 4, 4, 4],
    "Ada One": [1, 3, 4, 4, 4],
    "Bo Two": [4, 4, 2, 2, 2],
    "Cy Three": [2, None, 4, 3, 3],
    "Di Four": [3, 3, 3, 3, 3],
}
_HOMEWORK_COLUMNS = ["c2d1", "c2d2", "c6d1", "c6d2", "testrev1", "testrev2", *CHAPTERS]
_HOMEWORK = {
    "Total Points": "10 10 20 5 4 4   4 4 4 4 4 4 4",
    "Ada One": "8 10 20 5 4 4   4 4 4 4 2 0 NA",
    "Bo Two": "5 5 10 4 2 2   4 2 4 2 2 2 2",
    "Cy Three": "NA 4 10 NA 4 0   4 4 4 4 4 4 4",
    "Di Four": "7.5 7.5 15 3.75 3 3   3 3 3 3 3 3 3",
    "Ed Five": "NA NA NA NA NA NA   4 4 4 4 4 4 4",
}


def make_sheet_rows(
    columns: list[str], cells_by_name: dict[str, list], section: int = 1
) -> Rows:
    """Build wide-format sheet rows, one per name."""
    return [
        {"section_id": section, "row_no": row_no, "student_name": name}
        | dict(zip(columns, values, strict=True))
        for row_no, (name, values) in enumerate(cells_by_name.items())
    ]


def make_assessment_rows(
    tabs: list[str], scores_by_name: dict[str, list], section: int = 1
) -> Rows:
    """Build assessment rows, one per name and tab."""
    return [
        {
            "section_id": section,
            "tab": tab,
            "row_no": row_no,
            "student_name": name,
            "score": score,
        }
        for row_no, (name, scores) in enumerate(scores_by_name.items())
        for tab, score in zip(tabs, scores, strict=True)
    ]


def make_example_class_tables(*sections: int) -> Tables:
    """Build gradebook tables with the example students in each section (section 1 by default)."""
    homework = {name: cells.split() for name, cells in _HOMEWORK.items()}
    section_tables = [
        {
            "assessment_rows": make_assessment_rows(TABS[:8], _TERM1_SCORES, section)
            + make_assessment_rows(TABS[8:], _TERM2_SCORES, section),
            "classwork_sheets": make_sheet_rows(_CLASS_DAYS, _CLASSWORK, section),
            "homework_sheets": make_sheet_rows(_HOMEWORK_COLUMNS, homework, section),
            "student_exceptions": [
                {
                    "section_id": section,
                    "student_name": "Bo Two",
                    "list_kind": "incomplete_homework",
                }
            ],
        }
        for section in sections or [1]
    ]
    return {
        name: [row for tables in section_tables for row in tables[name]]
        for name in section_tables[0]
    }
