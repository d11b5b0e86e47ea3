"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, struct, xxhash64

from chalkline.operators.joins import find_hot_keys, join_hot_salted
from chalkline.sources.workspace import Files, new_folder

# Session config key. With a few numbers per row, the default keeps broadcasts well below 100 MB.
MAX_BROADCAST_ROWS_CONF = "spark.chalkline.maxBroadcastRows"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# No column distinguishes duplicate rows, so salt them by partition id.
_PARTITION_ID_EXPR = "spark_partition_id()"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a folder's ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_shared_uri(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder as a fully qualified URI that tasks can open."""
    return Files(spark, new_folder(spark, purpose)).uri()


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss."""
    return materialize_at(rows, new_folder(rows.sparkSession, purpose), partition_by)


def materialize_at(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Like ``materialize``, but write to ``folder``, which must not exist yet."""
    spark = rows.sparkSession
    # Materializing truncates the lineage, so shuffle files need not wait for the ContextCleaner.
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    rows.write.parquet(folder, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def fits_broadcast(rows: DataFrame, row_weight: int = 1) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    Each row counts as ``row_weight`` rows; increase it for rows wider than a few numbers.
    """
    limit = int(rows.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, "500000"))
    return rows.count() * row_weight <= limit


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Join skewed ``rows`` to a narrow materialized ``table``: broadcast if small, else salted."""
    if fits_broadcast(table, row_weight):
        return rows.join(broadcast(table), list(key), how)
    return join_skewed(rows, table, key, spread_by=spread_by, how=how)


def join_skewed(
    rows: DataFrame, table: DataFrame, key: Sequence[str], *, spread_by: str, how: str
) -> DataFrame:
    """Run a salted join that splits hot keys even with duplicate rows or a null ``spread_by``."""
    return join_hot_salted(
        rows, table, key, spread_by=f"{spread_by}, {_PARTITION_ID_EXPR}", how=how
    )


def text_digest() -> Column:
    """Hash the text. With ``doc_id``, this identifies a document despite null or duplicate ids."""
    return xxhash64("text").alias("digest")


def document_key(docs: DataFrame) -> Column:
    """Build a null-safe composite join key from ``doc_id`` and ``text_digest``."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("digest"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def unpack_rows(docs: DataFrame) -> DataFrame:
    """Restore the original rows packed by ``pack_rows``."""
    return docs.select("row.*")


def filter_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join against a materialized key table.

    ``doc_keys`` has ``doc_id`` and ``text_digest``. The texts are shuffled only if it is too large
    to broadcast.
    """
    if fits_broadcast(doc_keys):
        lookup = broadcast(doc_keys.select(struct("doc_id", "digest").alias("name")))
        return docs.join(lookup, document_key(docs) == lookup["name"], how)
    id_struct = struct("doc_id").alias("id")
    join_keys = ["id", "digest"]
    keyed_docs = docs.select(id_struct, text_digest(), struct("*").alias("row"))
    lookup = doc_keys.select(id_struct, "digest").distinct()
    # Detect potential hot keys from the ids alone, so the texts are still scanned only once.
    hot_keys = find_hot_keys(keyed_docs, ["id"])
    return unpack_rows(
        join_hot_salted(
            keyed_docs,
            lookup,
            join_keys,
            spread_by=_PARTITION_ID_EXPR,
            how=how,
            hot=hot_keys,
        )
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold`` of a deterministic split; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label`` per non-null ``doc_id``, ignoring labels other than 0 or 1."""
    valid_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows by the hash of a unique ``key``.

    Rows are prefiltered by a hash threshold before sorting, so the final task receives little more
    than ``size`` rows regardless of input size. Triggers a count of the input.
    """
    fraction = (size + 8 * sqrt(size) + 32) / max(rows.count(), 1)
    if fraction < 1:
        rows = rows.where(xxhash64(key) < int(fraction * 2**64) - 2**63)
    return rows.orderBy(xxhash64(key), key).limit(size)
