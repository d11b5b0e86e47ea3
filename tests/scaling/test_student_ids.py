"""Student ID assignment joins the full set of sheet rows only once. All names are fictional."""

from __future__ import annotations

from hashlib import md5

from chalkline.gradebook.identities import assign_student_ids
from chalkline.gradebook.spellings import resolve_canonical_names
from tests.support.compare import rows_by_key
from tests.support.tables import TABS, make_gradebook, make_df_with_schema
from tests.support.traffic import calls_of, get_left_join_input_counts
from tests.support.worked_class import make_assessment_rows


def test_fuzzy_matches_only_rare_spellings_and_rejoins_only_duplicate_names(spark):
    names = [f"{md5(bytes([n])).hexdigest()[:10]} Pupil" for n in range(40)]
    rows = make_assessment_rows(TABS, {name: [0.5] * len(TABS) for name in names})
    rows[7]["student_name"] += "l"
    rows.append(rows[-1] | {"row_no": 99})
    with calls_of(spark, "join") as join_calls:
        id_rows = assign_student_ids(
            make_gradebook(spark, assessment_rows=rows + rows[:30])
        ).collect()
    assert (len(id_rows), len({row.student_id for row in id_rows})) == (
        len(rows),
        len(names),
    )
    assert max(get_left_join_input_counts(join_calls, "known_as")) == len(TABS) + 1
    (probes_df,) = (
        left_df for left_df, _, join_keys, *_ in join_calls if "signature" in join_keys
    )
    assert {row.probe for row in probes_df.collect()} == {
        rows[7]["student_name"].lower()
    }


def test_name_resolution_distinguishes_more_than_64_sheets(spark):
    sheets_by_name = {"Ana Bell": [0, 70], "Ana Bel": [64], "Ana Bella": [64, 70]}
    name_sheet_pairs = [
        (name, sheet_no) for name in sheets_by_name for sheet_no in sheets_by_name[name]
    ]
    schema = "section_id bigint, row_no bigint, student_name string, sheet_no int"
    df = make_df_with_schema(
        spark, schema, [(1, 5, *pair) for pair in name_sheet_pairs]
    )
    resolved = rows_by_key(resolve_canonical_names(df, n_sheets=130), "student_name")
    assert (resolved["Ana Bel"].known_as, resolved["Ana Bella"].known_as) == (
        "ana bell",
        "ana bella",
    )
