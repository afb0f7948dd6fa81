"""Schemas and batch and streaming readers for the input tables.

Table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory.
Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from versewood.errors import SourceError
from versewood.sources import files

SCHEMAS = {
    "catalog_songs": (
        "song_id bigint, artist_name string, track_name string, release_date int, genre string, "
        "lyrics string, mood int, tempo_bpm double"
    ),
    "contributed_songs": (
        "track_name string, artist_name string, genre string, lyrics string, "
        "release_date string, added_at timestamp_ntz"
    ),
    "csv_uploads": "upload_id bigint, uploaded_at timestamp_ntz, file_name string, csv_text string",
    "lyric_requests": (
        "request_id bigint, received_at timestamp_ntz, lyrics string, model_name string"
    ),
    "reply_log": "reply_id bigint, answered_at timestamp_ntz, body string",
    "saved_models": (
        "model_name string, saved_at timestamp_ntz, num_features int, num_trees int, "
        "genres array<string>, idf array<double>"
    ),
    "model_nodes": (
        "model_name string, tree_no bigint, node_no bigint, split_bucket bigint, threshold double, "
        "left_no bigint, right_no bigint, gain double, class_counts array<double>"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Cap the micro-batch size so that little work is lost if a query stops partway through a backlog.
_BATCH_BYTES_PER_CORE = 1 << 30


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` before expensive per-row work, such as tokenization. A table with too few row
    groups to keep the cores busy is then repartitioned across all of them. Large tables are never
    shuffled for this.
    """
    path = _table_path(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_needed(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    path = _table_path(spark, data_dir, name)
    # The streaming file source rejects a single-file path but accepts a glob that matches only it.
    file_glob = f"{files.escape_glob(data_dir)}/{{{name}}}.parquet"
    stream_df = stream_folder(
        spark, file_glob if files.is_file(spark, path) else path, SCHEMAS[name]
    )
    return _repartition_if_needed(stream_df, path) if spread else stream_df


def stream_folder(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files arriving at ``path`` as a streaming DataFrame."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.load(
        path, file_format, schema, maxBytesPerTrigger=batch_bytes
    )


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise SourceError(f"Table {name!r} was not found at {path}")
    return path


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition if at least half the cores would be idle, as row groups are not splittable."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_row_groups = 0
    for file_path in islice(files.iter_data_files(spark, path), num_cores):
        num_row_groups += files.count_row_groups(spark, file_path)
        if 2 * num_row_groups > num_cores:
            return df
    return df.repartition(num_cores)
