"""Parse and validate hand-edited CSV files, reporting why a file is malformed.

Spark's CSV reader assumes one line separator and one header per source, and silently ignores
unclosed quotes. This module reads files as text instead: a line starts a record if an even number
of quotes precedes it in its file. Large files are split across tasks, each of which assembles its
own lines into records. Files too small to split are read whole and produce the same records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
)

from versewood.functions import csv_text
from versewood.functions.text import empty_to_null
from versewood.sources import csv_lines
from versewood.sources.files import materialize, get_min_split_bytes

UNCLOSED_QUOTE = "unclosed_quote"
OVERLONG_RECORD = "overlong_record"
STRAY_QUOTE = "stray_quote"

_FILE_KEYS = ["source", "file"]
_SPLIT_KEYS = [*_FILE_KEYS, "split"]
_SPLIT_SCHEMA = "source string, file string, split bigint"

# Maximum number of files whose metadata (path and column positions) is broadcast.
_MAX_BROADCAST_FILES = 200_000


@dataclass(frozen=True)
class RawFiles:
    """Raw ``text`` and its ``source``: one row per small file, or per line of a larger file."""

    whole: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str, source: Column) -> RawFiles:
        """Read a file or directory, preserving CR characters. Each scan prunes files by size."""

        def scan(file_filter: Column, **options) -> DataFrame:
            text_df = spark.read.text(path, recursiveFileLookup=True, **options)
            return text_df.filter(file_filter).select(
                source.alias("source"),
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_block_start").alias("split"),
                col("value").alias("text"),
            )

        is_small = col("_metadata.file_size") <= get_min_split_bytes(spark)
        lines_df = scan(~is_small, lineSep="\n").withColumn(
            "line_no", monotonically_increasing_id()
        )
        return cls(scan(is_small, wholetext=True), lines_df)

    def union(self, other: RawFiles) -> RawFiles:
        """Return the union of these files and ``other``."""
        return RawFiles(self.whole.union(other.whole), self.lines.union(other.lines))

    def paths(self) -> list[str]:
        """Return the URIs of all input files listed by Spark, including empty files."""
        return self.whole.inputFiles()


def file_name() -> Column:
    """Return the URL-decoded file name, for use as a per-file source in :meth:`RawFiles.read`."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def field(position: Column | int) -> Column:
    """Return the unquoted value at ``position`` in ``fields``, or null if empty or missing."""
    return empty_to_null(csv_text.unquote(get("fields", position)))


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed CSV files (RFC 4180), each with its own header.

    LF and CRLF both terminate a record and are preserved inside quotes. A byte order mark and
    empty lines are ignored.

    Attributes:
        files: One row per ``source`` and ``file`` with at least one record, holding its ``header``
            and ``flaw``. The latter is the first applicable validation error of 'unclosed_quote',
            'overlong_record' and 'stray_quote', or null.
    """

    files: DataFrame
    _records: DataFrame

    @classmethod
    def parse(cls, raw: RawFiles, work_dir: str) -> ParsedFiles:
        """Parse the files once and materialize the results in the new directory ``work_dir``."""
        fragments_df = _split_files_into_records(raw.whole).unionByName(
            _join_lines_into_records(raw.lines)
        )
        records_df = _records(materialize(fragments_df, f"{work_dir}/records"))
        return cls(
            materialize(_describe_files(records_df), f"{work_dir}/files"), records_df
        )

    def records_of(self, files_df: DataFrame) -> DataFrame:
        """Return the raw ``fields`` of each non-header record, joined to ``files_df``."""
        if self.files.count() <= _MAX_BROADCAST_FILES:
            files_df = broadcast(files_df)
        records_df = self._records.select(*_FILE_KEYS, "place", "fields").join(
            files_df, _FILE_KEYS
        )
        return records_df.filter(col("place") != col("header_place"))


def _split_files_into_records(whole_files_df: DataFrame) -> DataFrame:
    """Split whole files into records numbered from 1. These records never span file splits."""
    records = posexplode(csv_text.split_records_for_validation(col("text"))).alias(
        "number", "text"
    )
    exploded_df = whole_files_df.select(*_SPLIT_KEYS, records)
    return exploded_df.withColumns({"number": col("number") + 1, "is_last": lit(False)})


def _join_lines_into_records(lines_df: DataFrame) -> DataFrame:
    """Assemble each split's lines into records. Record 0 continues one from an earlier split."""
    binary_df = lines_df.select(*_SPLIT_KEYS, col("text").cast("binary"))
    file_window = Window.partitionBy(_FILE_KEYS).orderBy("split")
    splits_df = (
        binary_df.mapInArrow(csv_lines.count_quotes, f"{_SPLIT_SCHEMA}, quotes bigint")
        .groupBy(_SPLIT_KEYS)
        .agg(F.sum("quotes").alias("quotes"))
        .select(
            *_SPLIT_KEYS,
            (F.sum("quotes").over(file_window) - col("quotes")).alias("quotes_before"),
        )
    )
    schema = f"{_SPLIT_SCHEMA}, quotes_before bigint, number bigint, text binary, is_last boolean"
    # Broadcast the quote counts (one row per split) so the join preserves the lines' scan order.
    return (
        binary_df.join(broadcast(splits_df), _SPLIT_KEYS)
        .select(*_SPLIT_KEYS, "quotes_before", "text")
        .mapInArrow(csv_lines.join_lines, schema)
        .select(*_SPLIT_KEYS, "number", col("text").cast("string"), "is_last")
    )


def _records(fragments_df: DataFrame) -> DataFrame:
    """Return complete records with their file position (``place``) and raw ``fields``."""
    indexed_df = fragments_df.withColumn("place", struct("split", "number"))
    records_df = (
        indexed_df
        if fragments_df.filter(col("number") == 0).isEmpty()
        else _merge_cross_split_records(indexed_df)
    )
    return (
        records_df.filter(~col("text").isin("", "\r"))
        .withColumn("text", csv_text.strip_trailing_cr(col("text")))
        .withColumn("fields", csv_text.split_raw_fields(col("text")))
    )


def _merge_cross_split_records(fragments_df: DataFrame) -> DataFrame:
    """Merge records that span splits. Only fragments at split boundaries are shuffled."""
    is_boundary = (col("number") == 0) | col("is_last")
    record_id = count_if(col("number") > 0).over(
        Window.partitionBy(_FILE_KEYS).orderBy("place")
    )
    sorted_texts = sort_array(collect_list(struct("place", "text")))["text"]
    merged_df = (
        fragments_df.filter(is_boundary)
        .withColumn("record", record_id)
        .groupBy(*_FILE_KEYS, "record")
        .agg(
            F.min("place").alias("place"), array_join(sorted_texts, "\n").alias("text")
        )
        .drop("record")
    )
    return merged_df.union(fragments_df.filter(~is_boundary).select(merged_df.columns))


def _describe_files(records_df: DataFrame) -> DataFrame:
    has_valid_quoting = col("is_well_quoted")
    validated_df = records_df.withColumn(
        "is_well_quoted", csv_text.has_valid_quoting(col("text"))
    )
    fields = when(has_valid_quoting, col("fields")).otherwise(array())
    files_df = (
        validated_df.withColumn("fields", fields)
        .groupBy(_FILE_KEYS)
        .agg(
            F.min(struct("place", "fields")).alias("first"),
            F.max(size("fields")).alias("widest"),
            bool_or(
                ~has_valid_quoting & csv_text.has_unclosed_quote(col("text"))
            ).alias("open"),
            bool_and(has_valid_quoting).alias("is_well_quoted"),
        )
    )
    validation_error = (
        when(col("open"), UNCLOSED_QUOTE)
        .when(col("widest") > size("first.fields"), OVERLONG_RECORD)
        .when(~has_valid_quoting, STRAY_QUOTE)
    )
    return files_df.select(
        *_FILE_KEYS,
        col("first.place").alias("header_place"),
        transform("first.fields", csv_text.unquote).alias("header"),
        validation_error.alias("flaw"),
    )
