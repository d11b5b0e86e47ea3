"""Test workbook export compression and import deduplication cost. All names are synthetic."""

from __future__ import annotations

from chalkline.jobs.workbooks import (
    export_workbooks,
    import_workbooks,
    refresh_workbooks,
)
from chalkline.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import TABS, write_data_folder
from tests.support.traffic import calls_of
from tests.support.worked_class import make_assessment_rows


def test_deduplicates_only_rows_near_duplicate_row_numbers(spark, tmp_path, output):
    rows = make_assessment_rows(TABS[:1], {f"Pupil {i}": [1] for i in range(1000)})
    rows += [
        rows[3],
        rows[3],
        rows[500] | {"score": 0},
        *[rows[0] | {"row_no": -1}] * 2,
    ]
    source_dir = write_data_folder(tmp_path / "source", {"assessment_rows": rows})
    export_workbooks(spark, source_dir, str(tmp_path / "files"))
    with calls_of(spark, "distinct") as distinct_calls:
        imported = import_workbooks(spark, str(tmp_path / "files"), output)
    assert sum(input_df.count() for (input_df,) in distinct_calls) == 66 + 65 + 2
    expected_df = read_table(spark, source_dir, "assessment_rows").distinct()
    assert_same_rows(imported.read("assessment_rows"), expected_df)


def test_compressed_exports_are_smaller_and_preserve_rows(
    spark, messy_data, tmp_path, output
):
    def get_total_bytes(pattern: str) -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob(pattern))

    export_workbooks(spark, messy_data, str(tmp_path / "plain"))
    export_workbooks(spark, messy_data, str(tmp_path / "small"), compressed=True)
    assert 0 < 2 * get_total_bytes("*.csv.gz") < get_total_bytes("*.csv")
    import_workbooks(spark, str(tmp_path / "plain"), output)
    changes_df = refresh_workbooks(spark, str(tmp_path / "small"), output)
    assert {row.change_kind for row in changes_df.collect()} == {"same"}
