"""Versioned outputs that can be replaced safely.

Overwriting a directory deletes it first, so an interrupted job leaves nothing to read. Instead,
each write goes to a new numbered subdirectory and is committed by a ``_SUCCESS`` marker::

    corpus/v000001-5f0c2a9e/_SUCCESS    superseded
    corpus/v000002-81d7be03/_SUCCESS    current version
    corpus/v000003-c44e1f76/            uncommitted, so ignored

Publishing deletes nothing, as a slow reader may still be using an older version. A long-running
writer can drop the versions it wrote itself; expire the others with storage lifecycle rules.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from versewood.errors import SourceError
from versewood.sources import files

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
_COMMITTED_VERSION_PATTERN = re.compile(
    rf"(?P<path>.*/v(?P<number>\d+)-[0-9a-f]+)/{SUCCESS_MARKER}"
)


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    path: str


class VersionedOutput:
    """The numbered versions of a table, corpus or model stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: list[files.ManagedDirectory] = []

    def versions(self, number: int | None = None) -> list[Version]:
        """List the committed versions, oldest first, optionally filtered by version number."""
        prefix = "v*" if number is None else f"v{number:06d}"
        markers = files.glob(self.spark, self.root, f"{prefix}-*/{SUCCESS_MARKER}")
        matches = filter(None, map(_COMMITTED_VERSION_PATTERN.fullmatch, markers))
        return sorted(Version(int(match["number"]), match["path"]) for match in matches)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def current_path(self) -> str:
        """Return the latest committed version's path, or raise ``SourceError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise SourceError(f"There is no finished output at {self.root}")
        return latest.path

    def publish(
        self, write_fn: Callable[[str], None], number: int | None = None
    ) -> Version:
        """Call ``write_fn`` on a new directory and commit it, by default as the next version."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        version_dir = files.ManagedDirectory(self.spark, f"{self.root}/v{number:06d}")
        write_fn(version_dir.path)
        if not files.exists(self.spark, f"{version_dir.path}/{SUCCESS_MARKER}"):
            files.create_file(self.spark, f"{version_dir.path}/{SUCCESS_MARKER}")
        self._published.append(version_dir)
        logger.info("Stored %s", version_dir.path)
        return Version(number, version_dir.path)

    def drop_own_versions(self, keep: int) -> None:
        """Delete versions this instance published, retaining the last ``keep`` (at least one)."""
        while len(self._published) > max(keep, 1):
            self._published.pop(0).remove()


class VersionedTable(VersionedOutput):
    """A Parquet table written as full snapshots, each of which may derive from the previous one."""

    def write(self, df: DataFrame, partition_by: str | None = None) -> Version:
        """Publish ``df`` as the next version of the table."""
        return self.publish(
            lambda path: df.write.parquet(path, partitionBy=partition_by)
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. Pass ``schema`` to avoid partition column type inference."""
        return self.spark.read.load(self.current_path(), "parquet", schema)
