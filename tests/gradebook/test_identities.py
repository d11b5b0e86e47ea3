"""Fuzzy name matching and student identity resolution. All names and typos are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import comb
from random import Random

from chalkline.gradebook import identities, reports
from chalkline.plans.sheets import match_name_variants, resolve_student_identities
from tests.support.brute_force import edit_distance, normalize_name
from tests.support.compare import assert_same_rows, expected_table, rows_by_key
from tests.support.tables import TABS, as_rows, make_gradebook
from tests.support.worked_class import make_assessment_rows, make_example_class_tables


def test_name_variants_match_brute_force_search(spark, medium_data):
    names = defaultdict(set)
    rosters = defaultdict(set)
    for row in expected_table(medium_data, "scan_assessments").to_pylist():
        names[row["section_id"]].add(row["student_name"])
        if (row["term"], row["category"], row["item_ord"]) == (1, "quiz", 1):
            rosters[row["section_id"]].add(row["student_name"])

    expected = set()
    for section, raw_names in names.items():
        for name in raw_names - rosters[section]:
            distances = [
                (
                    edit_distance(normalize_name(name), normalize_name(roster_name)),
                    roster_name,
                )
                for roster_name in rosters[section]
            ]
            distance, nearest = min(
                (d for d in distances if d[0] <= 2), default=(None, None)
            )
            expected.add((section, name, nearest, distance))

    actual = match_name_variants(spark, medium_data).collect()
    assert len(actual) == len(expected) > 100
    assert set(map(tuple, actual)) == expected


def test_variants_match_within_section_and_break_ties_by_raw_name(spark):
    roster = dict.fromkeys(["ana bell", "Ana Bell", "Ana Ball", ""], [1])
    off_roster = dict.fromkeys(
        ["ANA  BELL", "Ana Bill", "Ana Bellamy", "X", None, "Total"], [1]
    )
    rows = make_assessment_rows(TABS[:1], roster) + make_assessment_rows(
        TABS[1:2], off_roster
    )
    rows += make_assessment_rows(TABS[1:2], {"Ana Bell": [1]}, section=2)
    assert set(
        identities.find_name_variants(
            make_gradebook(spark, assessment_rows=rows)
        ).collect()
    ) == {
        (1, "ANA  BELL", "Ana Bell", 0),
        (1, "Ana Bill", "Ana Ball", 1),
        (1, "Ana Bellamy", None, None),
        (1, "X", "", 1),
        (2, "Ana Bell", None, None),
    }


def test_assigns_correct_student_id_to_each_row(cramped):
    typos = {
        1: "Lena Marhs",
        2: "LENA  MARSH",
        3: "Marsh, Lena",
        4: "Lena Mars",
        5: "Lena",
    }
    ground_truth = {}
    for tab_index, tab in enumerate(TABS):
        ground_truth[tab, 10] = (typos.get(tab_index, "Lena Marsh"), "Lena")
        ground_truth[tab, 20] = ("Lina Marsh", "her similarly named sister")
        ground_truth[tab, 30] = ("Sam Ito", "first Sam")
        ground_truth[tab, 60] = ("Sam Ito", "second Sam")
        ground_truth[tab, 98] = (None, None)
        ground_truth[tab, 99] = ("Total", None)
    ground_truth[TABS[6], 90] = ("Lina Marsh", "her similarly named sister")
    del ground_truth[TABS[7], 30]
    rows = [
        {"section_id": 1, "tab": tab, "row_no": row_no, "student_name": name}
        for (tab, row_no), (name, _) in ground_truth.items()
    ]
    book = make_gradebook(cramped, assessment_rows=rows + rows[:20])
    actual = rows_by_key(identities.assign_student_ids(book), "tab", "row_no")

    assert actual.keys() == ground_truth.keys()
    matches = {(row.student_id, ground_truth[key][1]) for key, row in actual.items()}
    assert len(matches) == len(dict(matches)) == 5
    assert (None, None) in matches
    assert [key for key, row in actual.items() if row.row_role == "retake"] == [
        (TABS[6], 90)
    ]
    assert [key for key, row in actual.items() if row.is_uncertain] == [(TABS[7], 60)]

    first_term = book.replacing(
        assessment_rows=book.assessment_rows.where(
            book.assessment_rows.tab.isin(TABS[:8])
        )
    )
    for key, row in rows_by_key(
        identities.assign_student_ids(first_term), "tab", "row_no"
    ).items():
        assert row.student_id == actual[key].student_id


def test_single_word_name_matches_only_when_unambiguous(spark):
    rows = make_assessment_rows(
        TABS[:4], dict.fromkeys(["Kim Oak", "Kim Elder", "Solo"], [1] * 4)
    )
    rows += make_assessment_rows(TABS[4:5], dict.fromkeys(["Kim", "Solo"], [1]))
    rows += make_assessment_rows(
        TABS[5:6], dict.fromkeys(["Oak", "Kim Elder", "Elder"], [1])
    )
    resolved_df = identities.assign_student_ids(
        make_gradebook(spark, assessment_rows=rows)
    )
    matches = {
        row[:]
        for row in resolved_df.select(
            "student_name", "known_as", "matched_by"
        ).collect()
    }
    assert {match for match in matches if " " not in match[0]} == {
        ("Oak", "kim oak", "short_form"),
        ("Kim", "kim", "spelling"),
        ("Elder", "elder", "spelling"),
        ("Solo", "solo", "spelling"),
    }


def listed(*entries: tuple[str, int, slice]) -> list[dict]:
    """Build sheet rows from (student name, row number, slice of TABS) tuples."""
    return [
        {"section_id": 1, "tab": tab, "row_no": row_no, "student_name": name}
        for name, row_no, tab_slice in entries
        for tab in TABS[tab_slice]
    ]


def test_cooccurrence_and_row_position_distinguish_variants_from_new_students(spark):
    all_tabs = slice(None)
    rows = listed(
        ("Marta Keller", 2, slice(8)),
        ("Marta Keler", 2, slice(8, 14)),
        ("Mrta Kelr", 2, slice(14, 15)),
        ("Dana Roth", 10, all_tabs),
        ("Dina Roth", 11, slice(3, 5)),
        ("Ola Lind", 15, all_tabs),
        ("Ole Lind", 16, slice(9, 10)),
        ("Jon Berg", 20, slice(8)),
        ("Jan Borg", 40, slice(8, 15)),
        ("Sam Ito", 25, all_tabs),
        ("Sam Ito", 30, slice(2, 5)),
        ("Zoe Young", 50, all_tabs),
        ("Zoe Young", 60, slice(0, 12, 6)),
    )
    resolved_df = identities.assign_student_ids(
        make_gradebook(spark, assessment_rows=rows)
    )
    actual_df = resolved_df.select(
        "student_name", "known_as", "namesake_no", "row_role", "is_uncertain"
    )
    assert set(actual_df.collect()) == {
        ("Marta Keller", "marta keller", 1, "entry", False),
        ("Marta Keler", "marta keller", 1, "entry", False),
        ("Mrta Kelr", "marta keller", 1, "entry", False),
        ("Dana Roth", "dana roth", 1, "entry", False),
        ("Dina Roth", "dina roth", 1, "entry", False),
        ("Ola Lind", "ola lind", 1, "entry", False),
        ("Ole Lind", "ole lind", 1, "entry", True),
        ("Jon Berg", "jon berg", 1, "entry", False),
        ("Jan Borg", "jan borg", 1, "entry", True),
        ("Sam Ito", "sam ito", 1, "entry", False),
        ("Sam Ito", "sam ito", 1, "entry", True),
        ("Sam Ito", "sam ito", 2, "entry", False),
        ("Zoe Young", "zoe young", 1, "entry", False),
        ("Zoe Young", "zoe young", 1, "retake", True),
    }


def test_false_merge_and_split_rates_are_low_on_synthetic_data(spark):
    rng, rows, ground_truth = Random(2), [], {}

    def random_word() -> str:
        return "".join(
            rng.choices(["ka", "lo", "mi", "ren", "tu", "sa", "vel", "do"], k=3)
        )

    def add_typo(name: str) -> str:
        pos = rng.randrange(len(name))
        return name[:pos] + rng.choice("xyz") + name[pos + rng.randrange(2) :]

    for section in range(25):
        names = [f"{random_word()} {random_word()}" for _ in range(18)]
        names = rng.sample([*names, names[0], add_typo(names[1])], 20)
        enrolled_tabs = [
            rng.choice([range(15)] * 8 + [range(8), range(5, 15)]) for _ in names
        ]
        name_variants = {
            student: add_typo(names[student]) for student in rng.sample(range(20), 2)
        }
        for tab_index, tab in enumerate(TABS):
            present = [
                s
                for s in range(20)
                if tab_index in enrolled_tabs[s] and rng.random() > 0.02
            ]
            retakes = [student for student in present if rng.random() < 0.005]
            for row_no, student in enumerate(present + retakes):
                name = (
                    name_variants.get(student, names[student])
                    if tab_index >= 8
                    else names[student]
                )
                name = add_typo(name) if rng.random() < 0.03 else name
                rows.append((section, tab, row_no, name))
                ground_truth[section, tab, row_no] = section, student

    book = make_gradebook(
        spark, assessment_rows=as_rows("section_id tab row_no student_name", *rows)
    )
    actual = rows_by_key(
        identities.assign_student_ids(book), "section_id", "tab", "row_no"
    )
    ids = [actual[key].student_id for key in ground_truth]
    n_predicted_pairs, n_true_pairs, n_correct_pairs = (
        sum(comb(size, 2) for size in Counter(labels).values())
        for labels in (
            ids,
            ground_truth.values(),
            zip(ids, ground_truth.values(), strict=True),
        )
    )
    false_merge_rate = 1 - n_correct_pairs / n_predicted_pairs
    false_split_rate = 1 - n_correct_pairs / n_true_pairs
    assert false_merge_rate < 0.005 and false_split_rate < 0.02


def test_every_messy_row_is_resolved_once_within_its_section(spark, messy, messy_data):
    resolved_df = resolve_student_identities(spark, messy_data)
    rows = rows_by_key(
        resolved_df, "section_id", "sheet_kind", "tab", "row_no"
    ).values()
    sheets = ("assessment_rows", "classwork_sheets", "homework_sheets")
    source_keys = {
        (s, r["section_id"], r.get("tab"), r["row_no"])
        for s in sheets
        for r in messy[s]
    }
    assert len(rows) == len(source_keys)

    students = {(row.student_id, row.section_id) for row in rows if row.student_id}
    assert len(students) == len(dict(students))
    entries = [
        (row.student_id, row.sheet_kind, row.tab)
        for row in rows
        if row.row_role == "entry"
    ]
    assert len(entries) == len(set(entries))


def test_grades_by_student_id_are_unaffected_by_typos(spark):
    tables = make_example_class_tables()
    expected = (
        reports.year_grades(make_gradebook(spark, **tables))
        .toArrow()
        .drop_columns("student_name")
    )
    typos = {(TABS[0], "Ada One"): "Ada Onne", (TABS[7], "Bo Two"): "bo  two"}
    typos |= {(tab, "Di Four"): "Di Fourr" for tab in TABS[8:]}
    for row in tables["assessment_rows"]:
        row["student_name"] = typos.get(
            (row["tab"], row["student_name"]), row["student_name"]
        )
    tables["homework_sheets"][4]["student_name"] = "Di Fuor"

    grades_df = identities.year_grades_by_id(make_gradebook(spark, **tables))
    assert_same_rows(grades_df.drop("student_id", "known_as", "namesake_no"), expected)
