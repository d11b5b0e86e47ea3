"""Atomic publishing of versioned results that may span multiple folders.

Overwriting a folder deletes the old rows before the new ones are written. Instead, a job writes
each version to a new folder, then commits a single marker file that points readers to it::

    <root>/editions/<id>/...
    <root>/published/0000000002.json

Readers use only the latest commit marker. A job that fails before committing leaves the published
result unchanged, and existing files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from chalkline.sources.workspace import Files


class Publication:
    """A snapshot of the latest commit under ``root``, taken at construction time.

    ``number`` is the number of commits so far, and ``marker`` is None before the first commit.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._markers = Files(spark, f"{root}/published")
        latest_file = self._markers.last("[0-9]*.json")
        self.number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.marker = (
            json.loads(self._markers.read(latest_file)) if latest_file else None
        )

    def supersede(self, marker: dict[str, Any]) -> None:
        """Commit the next marker. Raises ``FileExistsError`` if another job committed first."""
        self._markers.create(f"{self.number + 1:010d}.json", json.dumps(marker))
        self.number, self.marker = self.number + 1, marker


def new_version_path() -> str:
    """Return a unique version path, relative to the root so that the result can be relocated."""
    return f"editions/{uuid.uuid4().hex}"
