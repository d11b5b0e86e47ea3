"""Read and write one sorted CSV file per section, named ``<section_id>.csv``."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.csv import WriteOptions, write_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.operators.rows import union_by_name
from chalkline.session import shuffle_partitions
from chalkline.sources.task_files import list_file_names, new_file, open_file
from chalkline.sources.workspace import Files

# Ship this module's code with task closures so that executors only need PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000


def write_section_files(
    df: DataFrame, sections_df: DataFrame, sort_col: str, folder: str
) -> int:
    """Write or overwrite one file per section in ``sections_df`` and return the file count.

    Spark's built-in writer would skip empty sections, which still need a header-only file. Rows are
    streamed to each file, so memory usage stays low regardless of section size.
    """
    output_df = union_by_name([df.selectExpr("*", "true AS is_row"), sections_df])
    output_df = output_df.repartition("section_id").sortWithinPartitions(
        "section_id", sort_col
    )
    write_partition = partial(_write_files, folder=Files(df.sparkSession, folder).uri())
    return output_df.mapInArrow(write_partition, "section_id bigint").count()


def read_section_files(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from all files as strings, with a 1-based ``record_no`` within each file.

    Spark's built-in reader would list the files on the driver and create a parser for each, which
    takes far longer than reading a class roster. Instead, file names are distributed across tasks,
    which stream the files.
    """
    uri = Files(spark, folder).uri()
    schema = pa.schema({"record_no": pa.int32(), **dict.fromkeys(columns, pa.string())})
    folder_df = spark.range(0, 1, numPartitions=1).select(lit(uri).alias("folder"))
    files_df = folder_df.mapInArrow(_list_files, "name string")
    files_df = files_df.repartition(shuffle_partitions(spark), "name")
    return files_df.mapInArrow(
        partial(_read_files, uri, schema), from_arrow_schema(schema)
    )


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    (folder,) = (folder for batch in batches for folder in batch["folder"].to_pylist())
    data_files = (
        name for name in list_file_names(folder) if not name.startswith(("_", "."))
    )
    for file_names in batched(data_files, _BATCH_ROWS):
        yield pa.record_batch({"name": file_names})


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = schema.names[1:]
    file_names = (name for batch in batches for name in batch["name"].to_pylist())
    records = (
        record
        for name in file_names
        for record in _read_records(f"{folder}/{name}", columns)
    )
    for chunk in batched(records, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _read_records(path: str, columns: Sequence[str]) -> Iterator[tuple]:
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(open_file(path), "utf-8-sig", newline="") as file:
        records = filter(None, csv.reader(file, strict=True))
        headers = next(records, [])
        if not set(columns) <= set(headers):
            raise ValueError(f"{path} must have the columns {columns}")
        column_indices = [headers.index(column) for column in columns]
        for record_no, fields in enumerate(records, start=1):
            if len(fields) != len(headers):
                raise ValueError(
                    f"record {record_no} of {path} does not fit its header"
                )
            yield record_no, *[fields[index] for index in column_indices]


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for section_id, section_batches in groupby(
        _runs(batches), lambda batch: batch["section_id"][0].as_py()
    ):
        with new_file(f"{folder}/{section_id}.csv") as file:
            for batch_index, batch in enumerate(section_batches):
                data_rows = batch.filter(batch["is_row"]).drop_columns("is_row")
                write_csv(
                    data_rows, file, WriteOptions(include_header=batch_index == 0)
                )
        yield pa.record_batch({"section_id": [section_id]})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches at ``section_id`` boundaries."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["section_id"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))
