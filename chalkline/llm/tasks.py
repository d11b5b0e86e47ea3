"""Helpers for running NumPy code over a text column in bounded-size chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from chalkline.llm import arrays

# Maximum bytes of text per chunk. A single larger text forms its own chunk.
PIECE_BYTES = 4 << 20

TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model together with its code; each worker deserializes it once."""
    return spark.sparkContext.broadcast(_SerializedModel(model))


def apply_text_udf(
    func: TextFunction, return_type: str, text_col: str | Column = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it chunks of sanitized text as Arrow string arrays."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in arrays.bounded_slices(
                arrays.utf8_buffers(texts)[1], PIECE_BYTES
            ):
                yield func(texts[chunk_slice])

    return arrow_udf(process_chunks, return_type)(sanitize_text(text_col))


def with_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add the struct fields listed in ``schema`` as columns, replacing any with the same name."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def with_text_columns(docs: DataFrame, func: TextFunction, schema: str) -> DataFrame:
    """Apply ``func`` to the ``text`` column and add the resulting struct fields as columns."""
    return with_fields(docs, apply_text_udf(func, schema), schema)


def to_struct_array(**fields: Any) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``PIECE_BYTES`` of ``text``, which must be non-null."""
    for batch in batches:
        for chunk_slice in arrays.bounded_slices(
            arrays.utf8_buffers(batch["text"])[1], PIECE_BYTES
        ):
            yield batch[chunk_slice]


def map_pieces(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Split ``df`` into chunks with ``pieces`` and flat-map ``func`` over them."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            yield from func(chunk)

    return df.mapInArrow(process_chunks, schema)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_cols`` so no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = arrays.run_offsets(
            *(batch[name].to_numpy() for name in key_cols)
        )[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


class _SerializedModel:
    """Wrapper that unpickles as the model. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: Any) -> None:
        self._model = model

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._model),)
