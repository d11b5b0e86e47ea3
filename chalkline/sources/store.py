"""Parquet-backed result tables with atomic overwrites and upserts.

Spark has no ``MERGE`` for files, so updates are copy-on-write: the changes are joined with the
affected buckets, those buckets are rewritten, and a single commit marker records the directory of
every bucket. Reads are plain scans of these directories. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.sql import literal
from chalkline.operators.joins import join_hot_salted
from chalkline.operators.sieve import split_by_bloom_filter
from chalkline.session import bucket_bytes, storage_buckets
from chalkline.sources.editions import Publication, new_version_path
from chalkline.sources.workspace import Files, materialize

# Bounds the size of the commit marker and the list of affected buckets collected to the driver.
MAX_BUCKETS = 1 << 16

_LOGGER = logging.getLogger(__name__)
_WHOLE_TABLE = ""


@dataclass(frozen=True)
class _Manifest:
    """``buckets`` maps each non-empty bucket's name to its version path and approximate size."""

    schema: dict[str, Any]
    n_buckets: int
    buckets: dict[str, tuple[str, int]]


class StoredTable:
    """A table with one row per ``key``. Key columns must not be null.

    ``bucket_by`` lists expressions over the key columns. Rows with equal values share a bucket,
    the smallest unit that ``lookup`` reads or an update rewrites; an unbucketed table is a single
    unit. Buckets are assigned by hash, because a directory per value would create millions of small
    files. ``partition_by`` lists low-cardinality columns that partition each bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        bucket_by: str | Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._bucket_by = [bucket_by] if isinstance(bucket_by, str) else list(bucket_by)
        self._partition_by = list(partition_by)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table with its stored key and layout."""
        return cls(spark, path, **_read_marker(spark, path)["layout"])

    def version(self) -> int:
        """Return the table version, which is the number of committed writes."""
        return Publication(self.spark, self.path).number

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def bookmark(self) -> str | None:
        """Return the job progress bookmark saved by the last write."""
        return (Publication(self.spark, self.path).marker or {}).get("bookmark")

    def read(self) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes."""
        return self._scan(self._contents())

    def read_stream(self) -> DataFrame:
        """Read an unbucketed table as a streaming source that emits each row once."""
        manifest = self._contents()
        version_path, _ = manifest.buckets[_WHOLE_TABLE]
        reader = self.spark.readStream.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(f"{self.path}/{version_path}")

    def read_within(self, scope: DataFrame) -> DataFrame:
        """Read the rows that match ``scope``, scanning only the relevant buckets.

        ``scope`` holds a subset of the key columns, including all those used by ``bucket_by``.
        """
        manifest = self._contents()
        return self._match(
            self._scan(manifest, self._touched(manifest, scope)), scope, "left_semi"
        )

    def lookup(self, *values: int | str) -> DataFrame:
        """Read the rows whose ``bucket_by`` expressions equal ``values``, scanning one bucket."""
        if not values or len(values) != len(self._bucket_by):
            raise ValueError(f"{self.path} can be looked up by {self._bucket_by} only")
        manifest = self._contents()
        literals = [literal(value) for value in values]
        (bucket,) = self.spark.sql(
            f"SELECT {_bucket_expr(literals, manifest.n_buckets)}"
        ).first()
        df = self._scan(manifest, [f"_bucket={bucket}"])
        return df.where(" AND ".join(map("{} = {}".format, self._bucket_by, literals)))

    def replace(self, df: DataFrame, *, bookmark: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        current = Publication(self.spark, self.path)
        prev_n_buckets = (
            current.marker["contents"]["n_buckets"] if current.marker else 0
        )
        new_manifest = self._write(df, max(prev_n_buckets, storage_buckets(self.spark)))
        return self._scan(self._publish(current, new_manifest, bookmark))

    def upsert(
        self,
        df: DataFrame,
        *,
        delete_flag: str | None = None,
        bookmark: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by key, deleting the rows whose ``delete_flag`` column is true.

        The call is idempotent and evaluates ``df`` once. Returns its non-deleted rows, backed by
        shared storage so that the caller can reuse them.
        """

        def exclude_deletes(changes: DataFrame) -> DataFrame:
            if delete_flag is None:
                return changes
            return changes.where(f"{delete_flag} IS NOT TRUE").drop(delete_flag)

        if not self.exists():
            return self.replace(exclude_deletes(df), bookmark=bookmark)
        df = materialize(df)
        self.replace_within(
            df.select(*self.key), exclude_deletes(df), bookmark=bookmark
        )
        return exclude_deletes(df)

    def replace_within(
        self, scope: DataFrame, df: DataFrame, *, bookmark: str | None = None
    ) -> None:
        """Overwrite the rows matching ``scope`` with ``df``, whose rows must all be in scope."""
        current = Publication(self.spark, self.path)
        if current.marker is None:
            self.replace(df, bookmark=bookmark)
            return
        manifest = _Manifest(**current.marker["contents"])
        if affected := self._touched(manifest, scope):
            unaffected = {
                k: v for k, v in manifest.buckets.items() if k not in affected
            }
            unchanged = self._match(self._scan(manifest, affected), scope, "left_anti")
            new_manifest = self._write(unchanged.unionByName(df), manifest.n_buckets)
            if not new_manifest.buckets.keys() <= affected:
                raise ValueError(f"some rows for {self.path} lie outside their scope")
            manifest = replace(new_manifest, buckets=unaffected | new_manifest.buckets)
        if affected or bookmark != current.marker["bookmark"]:
            self._publish(current, manifest, bookmark)

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes that a retention job may delete."""
        in_use = {
            (version, name) for name, (version, _) in self._contents().buckets.items()
        }
        versions_in_use = {version for version, _ in in_use}
        unused = []
        for name in Files(self.spark, f"{self.path}/editions").names():
            if (version := f"editions/{name}") in versions_in_use:
                superseded = (
                    b for b in self._buckets_in(version) if (version, b) not in in_use
                )
                unused += [f"{self.path}/{version}/{bucket}" for bucket in superseded]
            else:
                unused.append(f"{self.path}/{version}")
        return unused

    def _contents(self) -> _Manifest:
        return _Manifest(**_read_marker(self.spark, self.path)["contents"])

    def _scan(
        self, manifest: _Manifest, buckets: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self.path}/{version_path}/{name}"
            for name, (version_path, _) in manifest.buckets.items()
            if buckets is None or name in buckets
        ]
        schema = StructType.fromJson(manifest.schema)
        # Without this option, Spark rejects partition directories under multiple base paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _touched(self, manifest: _Manifest, scope: DataFrame) -> set[str]:
        if not self._bucket_by:
            return {_WHOLE_TABLE}
        buckets = scope.selectExpr(
            _bucket_expr(self._bucket_by, manifest.n_buckets)
        ).distinct()
        return {f"_bucket={bucket}" for (bucket,) in buckets.collect()}

    def _match(self, df: DataFrame, scope: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join ``df`` with ``scope``.

        Most rows in an affected bucket are out of scope, so a Bloom filter lets them skip the join.
        """
        candidates, unmatched = split_by_bloom_filter(df, scope, scope.columns)
        if salt_key := ", ".join(
            name for name in self.key if name not in scope.columns
        ):
            joined = join_hot_salted(
                candidates, scope, scope.columns, spread_by=salt_key, how=how
            )
        else:
            joined = candidates.join(scope, self.key, how)
        if how == "left_anti":
            joined = joined.unionByName(unmatched)
        return joined.selectExpr(*df.columns)

    def _write(self, df: DataFrame, n_buckets: int) -> _Manifest:
        schema = df.schema.jsonValue()
        part_cols = self._partition_by
        version = new_version_path()
        if self._bucket_by:
            part_cols = ["_bucket", *part_cols]
            df = (
                df.selectExpr(
                    "*", f"{_bucket_expr(self._bucket_by, n_buckets)} AS _bucket"
                )
                .hint("rebalance", 4 * n_buckets, "_bucket")
                .sortWithinPartitions(*part_cols, *map(F.expr, self._bucket_by))
            )
        df.write.parquet(f"{self.path}/{version}", partitionBy=part_cols or None)
        buckets = self._buckets_in(version)
        avg_bytes = Files(self.spark, f"{self.path}/{version}").n_bytes() // max(
            len(buckets), 1
        )
        return _Manifest(
            schema, n_buckets, dict.fromkeys(buckets, (version, avg_bytes))
        )

    def _buckets_in(self, version_path: str) -> list[str]:
        if not self._bucket_by:
            return [_WHOLE_TABLE]
        names = Files(self.spark, f"{self.path}/{version_path}").names()
        return [name for name in names if name.startswith("_bucket=")]

    def _publish(
        self, current: Publication, manifest: _Manifest, bookmark: str | None
    ) -> _Manifest:
        """Commit the manifest, first rebucketing if buckets are oversized to keep updates small."""
        n_bytes = sum(size for _, size in manifest.buckets.values())
        target_buckets = min(math.ceil(n_bytes / bucket_bytes(self.spark)), MAX_BUCKETS)
        if self._bucket_by and target_buckets >= 2 * manifest.n_buckets:
            manifest = self._write(self._scan(manifest), target_buckets)
        layout = {
            "key": self.key,
            "bucket_by": self._bucket_by,
            "partition_by": self._partition_by,
        }
        current.supersede(
            {"layout": layout, "contents": asdict(manifest), "bookmark": bookmark}
        )
        _LOGGER.info("stored %s (version %d)", self.path, current.number)
        return manifest


def arrival_ordered_table(
    spark: SparkSession, path: str, id_column: str
) -> StoredTable:
    """Return a table keyed by an arrival-ordered ID, so inserts affect only the latest buckets."""
    return StoredTable(spark, path, [id_column], bucket_by=f"{id_column} DIV {1 << 20}")


def _read_marker(spark: SparkSession, path: str) -> dict[str, Any]:
    if (marker := Publication(spark, path).marker) is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return marker


def _bucket_expr(exprs: Sequence[str], n_buckets: int) -> str:
    """Build SQL for the bucket ID, hashing values as strings so integer width does not matter."""
    return f"pmod(hash({', '.join(f'STRING({expr})' for expr in exprs)}), {n_buckets})"
