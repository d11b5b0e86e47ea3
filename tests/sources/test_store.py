"""Tests for stored tables: upserts, bucket rewrites and reader isolation from failed writes."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from chalkline.session import BUCKET_BYTES
from chalkline.sources.editions import Publication
from chalkline.sources.store import StoredTable
from tests.support.crashes import crash_before_publishing
from tests.support.tables import make_df_with_schema


@pytest.fixture
def rows(spark):
    return lambda *values: make_df_with_schema(
        spark, "shelf bigint, item string, stock int", list(values)
    )


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, output, ["shelf", "item"], bucket_by="shelf")


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(table.read().collect())


def input_folders(df) -> set[str]:
    return {str(Path(file.removeprefix("file://")).parent) for file in df.inputFiles()}


def make_shelves(spark, n_shelves: int):
    return spark.range(n_shelves).selectExpr(
        "id shelf", "md5(STRING(id)) item", "1 stock"
    )


def test_read_fails_before_first_write(table):
    assert not table.exists()
    assert table.bookmark() is None
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("bucket_by", ["shelf", "shelf DIV 2", ()])
def test_upserts_insert_update_and_delete(spark, output, rows, bucket_by):
    table = StoredTable(spark, output, ["shelf", "item"], bucket_by=bucket_by)
    table.replace(rows((1, "a", 1), (1, "b", 1), (2, "a", 1)))
    for changes in (
        [(1, "a", 2), (1, "b", 0), (3, "c", None)],
        [(1, "a", 3), (9, "absent", 0)],
    ):
        table.upsert(
            rows(*changes).selectExpr("*", "stock = 0 AS is_out"), delete_flag="is_out"
        )
    assert read_sorted_rows(table) == [(1, "a", 3), (2, "a", 1), (3, "c", None)]

    table.upsert(rows((1, "b", 4)), bookmark="third update")
    assert read_sorted_rows(table) == [
        (1, "a", 3),
        (1, "b", 4),
        (2, "a", 1),
        (3, "c", None),
    ]
    assert StoredTable.open(spark, output).bookmark() == "third update"


def test_random_upserts_match_dict_model_and_read_in_single_scan(table, rows, capsys):
    rng, expected = Random(3), {}
    for _ in range(6):
        changes = {
            (rng.randrange(6), rng.choice("ab")): rng.randrange(3) for _ in "12345"
        }
        changes_df = rows(*((*key, n) for key, n in changes.items())).selectExpr(
            "*", "stock = 0 out"
        )
        table.upsert(changes_df, delete_flag="out")
        expected = {key: stock for key, stock in (expected | changes).items() if stock}
        assert read_sorted_rows(table) == sorted(
            (*key, stock) for key, stock in expected.items()
        )
    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_upsert_rewrites_only_affected_buckets(spark, table, rows):
    before = input_folders(table.replace(make_shelves(spark, 100)))
    (affected_folder,) = input_folders(table.lookup(7))
    table.upsert(rows((7, "new", 5)))
    after = input_folders(table.read())
    assert len(before) == len(after) == 3 and before - after == {affected_folder}
    assert table.unused_folders() == [affected_folder]
    assert table.read().count() == 101


def test_empty_upsert_only_updates_bookmark(table, rows, output):
    table.replace(rows((1, "a", 1)))
    files = set(Path(output).rglob("*"))
    table.upsert(rows())
    assert set(Path(output).rglob("*")) == files
    table.upsert(rows(), bookmark="later")
    assert (table.bookmark(), read_sorted_rows(table)) == ("later", [(1, "a", 1)])


def test_replace_within_preserves_rows_outside_scope(table, rows):
    table.upsert(rows((1, "a", 1), (1, "b", 1), (2, "a", 1), (3, "a", 1)))
    scope_df = rows((1, "", 0), (3, "", 0)).select("shelf")
    table.replace_within(scope_df, rows((1, "b", 2), (1, "c", 2)))
    assert read_sorted_rows(table) == [(1, "b", 2), (1, "c", 2), (2, "a", 1)]
    table.replace_within(table.read().select("shelf"), rows())
    assert read_sorted_rows(table) == table.lookup(1).collect() == []


def test_replace_within_rejects_out_of_scope_rows_without_data_loss(spark, table, rows):
    table.replace(make_shelves(spark, 30))
    with pytest.raises(ValueError, match="outside their scope"):
        table.replace_within(rows((1, "", 0)).select("shelf"), make_shelves(spark, 9))
    assert table.read().count() == 30


def test_failed_or_uncommitted_write_is_not_visible(spark, table, rows):
    table.replace(rows((1, "a", 1)))
    stock_expr = "IF(id = 7, raise_error('lost'), 1) AS stock"
    failing_df = spark.range(8).selectExpr("id AS shelf", "'b' AS item", stock_expr)
    with pytest.raises(PySparkException, match="lost"):
        table.replace_within(failing_df.select("shelf"), failing_df)
    with crash_before_publishing():
        table.upsert(rows((1, "a", 2)))
    assert read_sorted_rows(table) == [(1, "a", 1)]
    table.upsert(rows((1, "a", 2)))
    assert read_sorted_rows(table) == [(1, "a", 2)]


def test_second_concurrent_writer_fails_to_commit(spark, output):
    first = Publication(spark, output)
    second = Publication(spark, output)
    first.supersede({"by": "first"})
    with pytest.raises(FileExistsError):
        second.supersede({"by": "second"})
    assert Publication(spark, output).marker == {"by": "first"}


def test_replace_preserves_old_files_and_reader_snapshots(table, rows, output):
    snapshot_df = table.replace(rows((1, "a", 1)))
    files = set(Path(output).rglob("*"))
    table.replace(rows())
    assert read_sorted_rows(table) == []
    assert snapshot_df.collect() == [(1, "a", 1)]
    assert files <= set(Path(output).rglob("*"))


def test_lookup_and_scoped_read_scan_only_matching_bucket(spark, table, rows):
    table.replace(
        spark.range(-20, 20).selectExpr("id AS shelf", "'a' AS item", "1 AS stock")
    )
    for result_df in (
        table.lookup(-7),
        table.read_within(rows((-7, "", 0)).select("shelf")),
    ):
        assert result_df.collect() == [(-7, "a", 1)]
        assert len(input_folders(result_df)) == 1


def test_partition_folders_are_pruned_across_writes(spark, output, rows, capsys):
    table = StoredTable(
        spark, output, ["shelf", "item"], bucket_by="shelf", partition_by=["stock"]
    )
    table.replace(make_shelves(spark, 30))
    table.upsert(rows((7, "new", 5)))
    result_df = table.read().where("stock = 5")
    assert result_df.collect() == [(7, "new", 5)]
    result_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(stock" in capsys.readouterr().out


def test_bucket_count_scales_with_table_size_from_first_write(spark, output):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES, 30_000)
    table = StoredTable(session, output, ["shelf", "item"], bucket_by="shelf")
    for n_shelves in (6_000, 18_000):
        table.upsert(make_shelves(session, n_shelves))
        files = [
            Path(file.removeprefix("file://")) for file in table.read().inputFiles()
        ]
        assert max(file.stat().st_size for file in files) < 60_000
        assert (table.read().count(), table.lookup(5_999).count()) == (n_shelves, 1)
