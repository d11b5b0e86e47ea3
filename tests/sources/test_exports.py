"""CSV exports round-trip without data loss."""

from __future__ import annotations

import pytest

from chalkline.sources import exports
from tests.support.compare import assert_same_rows
from tests.support.tables import make_input_df

# Synthetic strings covering the characters that are special to CSV parsers or file systems.
EDGE_CASE_STRINGS = [
    *(
        "plain",
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "a\\",
        "#note",
    ),
    *(
        "\n",
        "a\r\nb",
        "a\rb",
        "\t",
        "null",
        "NA",
        "50% a/b=c",
        "..",
        "_hidden",
        "Übung",
    ),
    *("\N{ZERO WIDTH NO-BREAK SPACE}mark", "\N{GRINNING FACE}", "x" * 70_000),
]


def test_assessment_tabs_round_trip(spark, output):
    rows = [
        {"section_id": 1, "tab": text, "row_no": 2 * index + is_blank}
        | (
            {}
            if is_blank
            else {"student_name": text, "remark": text, "score": 0.1 + 0.2}
        )
        for index, text in enumerate(EDGE_CASE_STRINGS)
        for is_blank in (False, True)
    ]
    df = make_input_df(spark, "assessment_rows", rows)
    exports.write_tabs(df, output)
    assert_same_rows(exports.read_assessment_tabs(spark, output), df)

    single_tab_df = exports.read_assessment_tabs(spark, output, tabs=["50% a/b=c"])
    assert_same_rows(single_tab_df, df.where(df.tab == "50% a/b=c"))


def test_null_token_applies_only_to_its_own_column(spark, output):
    rows = [
        {
            "section_id": 0,
            "row_no": 0,
            "student_name": "NA",
            "c1d1": "NA",
            "ch_5": "NA",
        },
        {"section_id": 0, "row_no": 1, "student_name": "0", "c1d1": "0", "ch_5": "0"},
        {"section_id": 0, "row_no": 2, "student_name": "", "c1d1": "", "ch_5": "0.0"},
    ]
    sheet_df = make_input_df(spark, "homework_sheets", rows)
    exports.write_sheet(sheet_df, output, {"c1d1": "C1D1", "ch_5": "Ch. 5"})
    assert exports.sheet_headers(spark, output) == ["C1D1", "Ch. 5"]
    loaded_df = exports.read_sheet(spark, output, {"C1D1": "NA", "Ch. 5": "0"})
    expected = [
        (0, 0, "NA", None, "NA"),
        (0, 1, "0", "0", None),
        (0, 2, "", None, "0.0"),
    ]
    assert sorted(loaded_df.collect()) == expected


@pytest.mark.parametrize("text", ["other,score\na,1\n", "name,score\na,high\n"])
def test_read_fails_on_header_or_type_mismatch(spark, tmp_path, text):
    (tmp_path / "tab.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        exports.read_csv(
            spark, str(tmp_path), {"name": "string", "score": "double"}
        ).collect()


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.write_csv(spark.range(1), str(tmp_path))
