"""File operations on any storage available to the session: HDFS, object stores or local disk."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from versewood.errors import VersewoodError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "VERSEWOOD_WORK_DIR"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the full paths under ``base_dir`` that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the non-empty, non-hidden files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root = fs.makeQualified(hadoop_path).toString()
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        status = listing.next()
        file_path = status.getPath().toString()
        is_hidden = re.search(r"/[_.]", file_path.removeprefix(root))
        if status.getLen() and not is_hidden:
            yield file_path


def get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size up to which Spark never splits a file across tasks (4 MB by default)."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parquet_file)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class ManagedDirectory:
    """A new, randomly named directory. This library never deletes any other kind."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = f"{prefix}-{uuid.uuid4().hex[:16]}"

    @property
    def path(self) -> str:
        return self._path

    def move_to(self, path: str) -> None:
        """Rename the directory to its final path, after which :meth:`remove` cannot delete it."""
        fs, source_path = _resolve_hadoop_path(self._spark, self._path)
        if not fs.rename(source_path, _resolve_hadoop_path(self._spark, path)[1]):
            raise VersewoodError(f"{self._path} could not be renamed to {path}")

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's configured shared directory, accessible from every cluster node.

    Only a local session may leave it unset, falling back to the ``VERSEWOOD_WORK_DIR`` environment
    variable and then the warehouse directory. The session is not modified.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise VersewoodError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder on shared storage"
            )
        shared_dir = os.environ.get(WORK_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for the outputs of one run."""
    return new_managed_work_dir(spark, prefix).path


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a work directory (see :func:`new_work_dir`) and delete it on exit."""
    work_dir = new_managed_work_dir(spark, prefix)
    try:
        yield work_dir.path
    finally:
        work_dir.remove()


def new_managed_work_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Return a work directory (see :func:`new_work_dir`) that the caller can delete."""
    return ManagedDirectory(spark, f"{get_shared_dir(spark)}/versewood/{prefix}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so it survives executor loss."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
