"""Test that grading by student ID joins only the rows that need a lookup. All names are synthetic."""

from __future__ import annotations

from hashlib import md5

from chalkline.gradebook.identities import year_grades_by_id
from tests.support.compare import rows_by_key
from tests.support.tables import TABS, make_gradebook
from tests.support.traffic import calls_of, get_left_join_input_counts
from tests.support.worked_class import make_assessment_rows


def test_id_lookup_joins_only_misspelled_and_duplicate_names(spark):
    names = [f"{md5(bytes([i])).hexdigest()[:10]} Pupil" for i in range(40)]
    rows = make_assessment_rows(TABS, {name: [0.5] * len(TABS) for name in names})
    rows[7]["student_name"] += "l"
    for name, row_no, score in [
        ("A/B Twin", 50, 0.25),
        ("A/B Twin", 51, 1),
        (None, 52, 1),
    ]:
        overrides = {"student_name": name, "row_no": row_no, "score": score}
        rows += [row | overrides for row in rows[: len(TABS)]]
    rows.append(rows[0] | {"student_name": "Total Points", "row_no": 53})
    with calls_of(spark, "join") as join_calls:
        grades_df = year_grades_by_id(make_gradebook(spark, assessment_rows=rows))
    assert sum(get_left_join_input_counts(join_calls, "tab", "row_no")) == 1 + len(TABS)

    grades = rows_by_key(grades_df, "known_as", "namesake_no")
    expected_exams = {(name.lower(), 1): 0.5 for name in names} | {
        ("a/b twin", 1): 0.25,
        ("a/b twin", 2): 1,
    }
    assert {
        student: row.micro_exam for student, row in grades.items()
    } == expected_exams
    assert grades["a/b twin", 2].student_id == md5(b"1/2/a/b twin").hexdigest()
