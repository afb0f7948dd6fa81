"""Build the labelled corpus from CSV sources or uploaded files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    left,
    lit,
    md5,
    regexp_replace,
    size,
    when,
    zeroifnull,
)

from versewood.errors import SourceError
from versewood.operators import uploads
from versewood.operators.corpus import profile_columns, require_columns
from versewood.settings import CORPUS_COLUMNS, LABEL_COLUMN
from versewood.sources.csv_files import (
    CORPUS_SCHEMA,
    read_corpus,
    read_source,
    read_written,
    require_source,
    write_corpus,
)
from versewood.sources.csv_records import ParsedFiles, RawFiles, field, file_name
from versewood.sources.files import temporary_folder, new_work_dir
from versewood.sources.small import create_small_dataframe
from versewood.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

NOT_FOUND = "not_found"
MISSING_COLUMN = "missing_column"

# Auxiliary tables stored under the corpus path.
GENRE_COUNTS = "genre_counts"
QUARANTINE = "quarantine"

GENRE_KEY = "genre_key"


@dataclass(frozen=True)
class CorpusBuildResult:
    """A corpus read back from storage, its row count, and per-genre counts in descending order."""

    songs: DataFrame
    rows: int
    genre_counts: DataFrame


@dataclass(frozen=True)
class FileMergeResult:
    """A corpus, its songs with their ``source``, and the failed sources with their ``error``."""

    corpus: CorpusBuildResult
    songs_by_source: DataFrame
    quarantine: DataFrame


def build_corpus(
    spark: SparkSession, sources: Mapping[str, str], corpus_path: str
) -> CorpusBuildResult:
    """Merge CSV sources (a name-to-path mapping) into a CSV corpus, overwriting any existing one.

    Each file is parsed using its own header, so column order and extra columns do not matter.

    Raises:
        SourceError: A source is missing, lacks a required column or contains an unreadable file
            (see :class:`ParsedFiles`). Nothing is written in that case.
    """
    if not sources:
        raise SourceError("There are no sources to merge")
    for name, path in sources.items():
        require_source(spark, name, path)
    raw_files = (
        RawFiles.read(spark, path, lit(name)) for name, path in sources.items()
    )
    expected_df = create_small_dataframe(
        spark, zip(sources), "source string"
    ).withColumn("found", lit(True))
    with temporary_folder(spark, "csv") as temp_dir:
        parsed = ParsedFiles.parse(reduce(RawFiles.union, raw_files), temp_dir)
        validation_df = _validate_files(expected_df, parsed)
        _require_readable(validation_df)
        return _write_corpus(_extract_valid_songs(parsed, validation_df), corpus_path)


def merge_files(
    manifest_df: DataFrame,
    input_dir: str,
    corpus_path: str,
    strict: bool = False,
    work_dir: str | None = None,
) -> FileMergeResult:
    """Merge any number of files from ``input_dir``, listed in ``manifest_df``'s ``source`` column.

    Each file is accepted or rejected as a whole. Rejected files are recorded in the ``quarantine``
    table under the corpus path with 'not_found', 'missing_column' or their parse error (see
    :class:`ParsedFiles`). Parsed records are staged in ``work_dir``, a new directory that by
    default is created under the shared work directory.

    Raises:
        SourceError: ``strict`` is set and a file is rejected. No corpus is written in that case.
    """
    spark = manifest_df.sparkSession
    raw_files = RawFiles.read(spark, input_dir, file_name())
    parsed = ParsedFiles.parse(raw_files, work_dir or new_work_dir(spark, "csv"))
    # Scans skip empty files, so use Spark's file listing to determine which files exist.
    listed_names = (unquote(uri.rpartition("/")[2]) for uri in raw_files.paths())
    found_df = create_small_dataframe(
        spark, zip(set(listed_names)), "source string"
    ).withColumn("found", lit(True))
    validation_df = _validate_files(
        manifest_df.select("source").distinct().join(found_df, "source", "left"), parsed
    )
    if strict:
        _require_readable(validation_df)
    quarantine = VersionedTable(spark, f"{corpus_path}/{QUARANTINE}")
    quarantine.write(validation_df.dropna(subset="error").select("source", "error"))
    songs_df = _extract_valid_songs(parsed, validation_df)
    return FileMergeResult(
        _write_corpus(songs_df, corpus_path), songs_df, quarantine.read()
    )


def _validate_files(expected_df: DataFrame, parsed: ParsedFiles) -> DataFrame:
    """Join expected sources to their files, adding each file's missing columns and ``error``."""
    missing_cols = array_except(lit(list(CORPUS_COLUMNS)), coalesce("header", array()))
    error = (
        when(col("found").isNull(), NOT_FOUND)
        .when(size(missing_cols) > 0, MISSING_COLUMN)
        .otherwise(col("flaw"))
    )
    files_df = expected_df.join(parsed.files, "source", "left")
    return files_df.withColumns({"missing": missing_cols, "error": error})


def _require_readable(validation_df: DataFrame) -> None:
    if (
        failure := validation_df.dropna(subset="error")
        .orderBy("source", "file")
        .first()
    ):
        reasons = {
            NOT_FOUND: "was not found",
            MISSING_COLUMN: f"lacks required columns: {', '.join(failure.missing)}",
        }
        reason = reasons.get(
            failure.error, f"cannot be read: {failure.error} in {failure.file}"
        )
        raise SourceError(f"Source {failure.source!r} {reason}")


def _extract_valid_songs(parsed: ParsedFiles, validation_df: DataFrame) -> DataFrame:
    """Return the records from valid files, using the first occurrence of any duplicate column."""
    positions = {
        name: array_position("header", name).cast("int") - 1 for name in CORPUS_COLUMNS
    }
    valid_files_df = validation_df.filter(col("error").isNull()).withColumns(positions)
    columns = (field(col(name)).alias(name) for name in CORPUS_COLUMNS)
    return parsed.records_of(valid_files_df).select("source", *columns)


def _write_corpus(songs_df: DataFrame, corpus_path: str) -> CorpusBuildResult:
    version = write_corpus(songs_df.select(*CORPUS_COLUMNS), corpus_path)
    return _report_genre_counts(
        read_written(songs_df.sparkSession, version.path, CORPUS_SCHEMA), corpus_path
    )


def infer_source_types(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Infer the type of each corpus column per CSV source, to help find schema mismatches."""

    def profile_source(name: str) -> DataFrame:
        source_df = read_source(spark, name, sources[name], infer_types=True)
        require_columns(name, source_df)
        return profile_columns(source_df.select(*CORPUS_COLUMNS)).withColumn(
            "source", lit(name)
        )

    profiles_df = reduce(DataFrame.unionByName, map(profile_source, sources))
    return profiles_df.select("source", "column_name", "column_type", "filled")


def build_corpus_from_uploads(
    uploads_df: DataFrame, intake_path: str
) -> CorpusBuildResult:
    """Ingest uploads and write the corpus, quarantine and ledger, overwriting any existing ones."""
    spark = uploads_df.sparkSession
    VersionedTable(spark, intake_path).write(
        uploads.take_in(uploads_df), partition_by="section"
    )
    return _report_genre_counts(
        uploads.get_accepted_songs(read_intake(spark, intake_path)), intake_path
    )


def read_intake(spark: SparkSession, intake_path: str) -> DataFrame:
    """Read the table written by :func:`build_corpus_from_uploads`, partitioned by ``section``."""
    return VersionedTable(spark, intake_path).read(uploads.INTAKE_SCHEMA)


def genre_key(genre: Column) -> Column:
    """Build a genre's partition key from a short, path-safe prefix and an MD5 digest.

    Filter on ``F.col("genre_key") == genre_key(F.lit("pop"))`` for partition pruning.
    """
    prefix = regexp_replace(left(genre, lit(32)), "[^A-Za-z0-9]", "_")
    return coalesce(concat(prefix, lit("-"), md5(genre)), lit("none"))


def convert_corpus(
    spark: SparkSession, corpus_path: str, table_path: str, compact: bool = False
) -> DataFrame:
    """Convert a CSV corpus to Parquet partitioned by genre, and return its songs.

    By default, every task writes its own files for each genre. There is no shuffle, so a skewed
    genre is written by as many tasks as read it. ``compact`` adds a shuffle to produce fewer,
    evenly sized files; adaptive query execution then splits the skewed partitions.
    """
    corpus_df = read_corpus(spark, corpus_path, CORPUS_SCHEMA)
    keyed_df = corpus_df.withColumn(GENRE_KEY, genre_key(col(LABEL_COLUMN)))
    table = VersionedTable(spark, table_path)
    table.write(
        keyed_df.hint("rebalance", GENRE_KEY) if compact else keyed_df,
        partition_by=GENRE_KEY,
    )
    return table.read(f"{CORPUS_SCHEMA}, {GENRE_KEY} string").select(*CORPUS_COLUMNS)


def _report_genre_counts(songs_df: DataFrame, corpus_path: str) -> CorpusBuildResult:
    """Write the song counts per genre under the corpus path, and log each count."""
    table = VersionedTable(songs_df.sparkSession, f"{corpus_path}/{GENRE_COUNTS}")
    table.write(songs_df.groupBy(LABEL_COLUMN).agg(F.count("*").alias("songs")))
    counts_df = table.read(f"{LABEL_COLUMN} string, songs bigint")
    num_rows, num_genres = counts_df.agg(
        zeroifnull(F.sum("songs")), F.count(LABEL_COLUMN)
    ).first()
    sorted_counts_df = counts_df.dropna(subset=LABEL_COLUMN).orderBy(
        desc("songs"), LABEL_COLUMN
    )
    logger.info("The corpus has %d rows and %d genres", num_rows, num_genres)
    if logger.isEnabledFor(logging.INFO):
        for genre, count in sorted_counts_df.toLocalIterator():
            logger.info("Genre %r: %d songs", genre, count)
    return CorpusBuildResult(songs_df, num_rows, sorted_counts_df)
