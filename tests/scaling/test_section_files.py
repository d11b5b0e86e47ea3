"""Section files are listed and read on the executors. All names are fictional."""

from __future__ import annotations

import pytest

from chalkline.jobs.handouts import read_exported_records

HEADER = "section_id,student_name,ytd_overall\n"


def test_records_are_numbered_without_listing_files_on_driver(
    spark, tmp_path, monkeypatch
):
    files = {
        "1.csv": "".join(f"1,Pupil {n},0.5\n" for n in range(1, 25_001)),
        "2.csv": '2," Zoé ""Z"",\r\nZed ",\n2,"",inf\n',
        "3.csv": "",
        "_draft-1": "4,Half Written,1\n",
    }
    (tmp_path / "year").mkdir()
    for name, records in files.items():
        (tmp_path / "year" / name).write_bytes((HEADER + records).encode())
    monkeypatch.setattr(
        type(spark.read), "csv", lambda *_: pytest.fail("listed on the driver")
    )
    assert sorted(read_exported_records(spark, str(tmp_path)).collect()) == [
        *((1, "year", n, f"Pupil {n}", 0.5) for n in range(1, 25_001)),
        (2, "year", 1, ' Zoé "Z",\r\nZed ', None),
        (2, "year", 2, None, float("inf")),
    ]


def test_read_fails_on_truncated_record(spark, tmp_path):
    (tmp_path / "year").mkdir()
    # The record is intentionally malformed: its last field is missing.
    (tmp_path / "year" / "1.csv").write_text(f"{HEADER}1,Ada One\n")
    with pytest.raises(Exception, match="does not fit its header"):
        read_exported_records(spark, str(tmp_path)).collect()
