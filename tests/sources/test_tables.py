"""Tests for declared table schemas and the shared checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chalkline.sources.tables import SchemaError, read_table, stream_table
from chalkline.sources.workspace import Files, materialize, new_folder, shared_folder
from tests.support.tables import append_table_file


def test_schema_validation_reports_all_missing_or_mistyped_columns(spark, tmp_path):
    links = pa.table({"market_id": ["1"], "link_kind": ["input"]})
    pq.write_table(links, tmp_path / "market_links.parquet")
    with pytest.raises(
        SchemaError, match="market_id .* is string; .*related_market_id .* absent"
    ):
        read_table(spark, str(tmp_path), "market_links", checked=True)


def test_wide_sheet_read_merges_schemas_across_files(spark, tmp_path):
    append_table_file(
        tmp_path, "classwork_sheets", [{"section_id": 1, "row_no": 1, "c11d1": 2.0}]
    )
    append_table_file(
        tmp_path, "classwork_sheets", [{"section_id": 2, "row_no": 1, "c11d2": 3.0}]
    )
    sheet_df = read_table(spark, str(tmp_path), "classwork_sheets", checked=True)
    rows = sheet_df.select("section_id", "c11d1", "c11d2").collect()
    assert sorted(rows) == [(1, 2, None), (2, None, 3)]


def test_stream_table_fails_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="score_edits"):
        stream_table(spark, str(tmp_path), "score_edits")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder(spark, "job").startswith(checkpoint_dir)
    assert new_folder(spark, "job") != new_folder(spark, "job")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_metadata_file_is_created_only_once(spark, output):
    files = Files(spark, output)
    assert files.names() == []
    files.create("note", "erste Übung")
    with pytest.raises(FileExistsError):
        files.create("note", "second")
    assert files.read("note") == "erste Übung"
