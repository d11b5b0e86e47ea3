"""Checkpointed pipelines that resume from the last completed stage after an interruption."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chalkline.llm.frames import materialize_at
from chalkline.sources.editions import Publication, new_version_path
from chalkline.sources.workspace import shared_folder

_LOGGER = logging.getLogger(__name__)


def run_stages(
    df: DataFrame,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    input_paths: Sequence[str],
) -> DataFrame:
    """Run the stages in order, checkpointing each result as Parquet in the shared folder.

    ``input_paths`` must cover everything the stages read. If the previous run with the same stages
    and input files did not finish, this run resumes from its last checkpoint. A completed run is
    never reused, because the stages' code or configuration may have changed since.
    """
    spark, stage_names = df.sparkSession, list(stages)
    root = f"{shared_folder(spark).rstrip('/')}/stages-{_fingerprint(spark, stage_names, input_paths)}"
    progress, n_done = Publication(spark, root), 0
    if (checkpoint := progress.marker) and checkpoint["n_done"] < len(stage_names):
        n_done = checkpoint["n_done"]
        schema = StructType.fromJson(checkpoint["schema"])
        df = spark.read.schema(schema).parquet(f"{root}/{checkpoint['edition']}")
        _LOGGER.info("going on after the stage %s", stage_names[n_done - 1])
    for stage_number, name in enumerate(stage_names[n_done:], start=n_done + 1):
        version_path = new_version_path()
        df = materialize_at(stages[name](df), f"{root}/{version_path}")
        # A concurrent run on the same files may have committed first; its checkpoint is equally valid.
        with suppress(FileExistsError):
            schema = df.schema.jsonValue()
            progress.supersede(
                {"n_done": stage_number, "edition": version_path, "schema": schema}
            )
    return df


def _fingerprint(
    spark: SparkSession, stage_names: Sequence[str], input_paths: Sequence[str]
) -> str:
    """Hash the stage names and input file metadata without opening any files."""
    files = spark.read.load(
        list(input_paths), format="binaryFile", recursiveFileLookup=True
    )
    (listing_hash,) = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(
        repr((stage_names, list(input_paths), listing_hash)).encode()
    ).hexdigest()[:32]
