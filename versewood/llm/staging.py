"""Staging tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versewood.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    Upstream shuffle files are never read again, so Spark is configured to delete them as soon
    as the write finishes instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return files.materialize(df, path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


class ScratchTables:
    """Context manager that tracks a run's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, files.ManagedDirectory] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace table ``name`` from ``df``, which may read the table it replaces."""
        work_dir = files.new_managed_work_dir(self._spark, name)
        staged_df = store(df, work_dir.path)
        if name in self._folders:
            self.release(name)
        self._folders[name] = work_dir
        return staged_df

    def release(self, *names: str) -> None:
        """Remove tables that are no longer needed."""
        for name in names:
            self._folders.pop(name).remove()
