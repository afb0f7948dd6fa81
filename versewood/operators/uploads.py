"""Validate and parse song files uploaded as CSV text, one file per row.

The input has ``upload_id`` and ``csv_text`` columns. Each file has its own header, so fields are
mapped to the corpus columns by name for each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline_outer,
    length,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from versewood.functions import csv_text
from versewood.functions.text import empty_to_null, is_present
from versewood.settings import CORPUS_COLUMNS

# Validation outcomes for a file or record.
ACCEPTED = "accepted"
EMPTY = "empty"
TRUNCATED = "cut_off"
MISSING_COLUMNS = "missing_columns"
TOO_MANY_FIELDS = "too_many_fields"

# Sections of the intake table.
LEDGER = "ledger"
CORPUS = "corpus"
QUARANTINE = "quarantine"

INTAKE_SCHEMA = (
    "upload_id bigint, record_no int, outcome string, raw_text string, artist_name string, "
    "track_name string, release_date string, genre string, lyrics string, section string"
)


def _missing_columns(header: Column) -> Column:
    return array_except(lit(list(CORPUS_COLUMNS)), header)


def check_headers(uploads_df: DataFrame) -> DataFrame:
    """Report each upload's header size, missing required columns and number of extra fields."""
    header = col("header")
    missing = _missing_columns(header)
    return uploads_df.withColumn(
        "header", csv_text.parse_header(col("csv_text"))
    ).select(
        "upload_id",
        size(header).alias("header_fields"),
        empty_to_null(array_join(missing, ", ")).alias("missing"),
        size(F.filter(header, lambda name: ~name.isin(*CORPUS_COLUMNS))).alias(
            "extra_fields"
        ),
        (size(missing) == 0).alias("passed"),
    )


def take_in(uploads_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of uploads and route the rows into sections, without a shuffle.

    Returns an *intake* table matching ``INTAKE_SCHEMA``, with these sections:

    * ``ledger``: one row per upload, with the file's validation outcome.
    * ``corpus``: songs from accepted files. Empty and missing fields are null.
    * ``quarantine``: raw text of rejected files and of records with more fields than their header.

    Keeping all three in one table lets them be written atomically.
    """
    record_no = col("record_no")
    is_accepted = col("file_outcome") == ACCEPTED
    has_too_many_fields = (
        is_accepted & (record_no > 0) & (size("fields") > col("header_fields"))
    )
    is_valid = is_accepted & ~has_too_many_fields
    section = when(record_no == 0, LEDGER).when(is_valid, CORPUS).otherwise(QUARANTINE)

    def extract_field(index: int) -> Column:
        field = get("fields", col("positions")[index])
        has_value = (col("section") == CORPUS) & ~field.isin("", '""')
        return when(has_value, csv_text.unquote(field))

    return (
        _explode_uploads(uploads_df)
        .withColumn(
            "fields", when(is_accepted, csv_text.split_raw_fields(col("piece")))
        )
        .withColumn("section", section)
        .select(
            "upload_id",
            when(is_accepted & (record_no > 0), record_no).alias("record_no"),
            when(has_too_many_fields, TOO_MANY_FIELDS)
            .otherwise(col("file_outcome"))
            .alias("outcome"),
            when(col("section") == QUARANTINE, col("piece")).alias("raw_text"),
            *(
                extract_field(index).alias(name)
                for index, name in enumerate(CORPUS_COLUMNS)
            ),
            "section",
        )
    )


def _explode_uploads(uploads_df: DataFrame) -> DataFrame:
    """Explode each upload into a file-level row 0, then its records (or full text if rejected)."""
    text, header = col("csv_text"), col("header")
    outcome = (
        when(~is_present("csv_text"), EMPTY)
        .when(csv_text.has_unclosed_quote(text), TRUNCATED)
        .when(size(_missing_columns(header)) > 0, MISSING_COLUMNS)
        .otherwise(ACCEPTED)
    )
    positions = [
        (array_position(header, name) - 1).cast("int") for name in CORPUS_COLUMNS
    ]
    raw_records = when(
        col("file_outcome") == ACCEPTED, csv_text.split_records(text)
    ).otherwise(array(lit(""), text))
    return (
        uploads_df.select(
            "upload_id", text, csv_text.parse_header(text).alias("header")
        )
        .withColumns(
            {
                "file_outcome": outcome,
                "header_fields": size(header),
                "positions": array(*positions),
            }
        )
        .select(
            "upload_id",
            "file_outcome",
            "header_fields",
            "positions",
            posexplode(raw_records).alias("record_no", "piece"),
        )
    )


def get_accepted_songs(intake_df: DataFrame) -> DataFrame:
    """Return the accepted songs with their source upload ID and record number."""
    return intake_df.filter(col("section") == CORPUS).select(
        "upload_id", "record_no", *CORPUS_COLUMNS
    )


def get_quarantined_records(intake_df: DataFrame) -> DataFrame:
    """Return quarantined rows and their reasons. ``record_no`` is null for a rejected file."""
    return intake_df.filter(col("section") == QUARANTINE).select(
        "upload_id", "record_no", col("outcome").alias("reason"), "raw_text"
    )


def build_ledger(intake_df: DataFrame) -> DataFrame:
    """Summarize each upload's outcome, stored and quarantined row counts, and lyrics length."""
    section = col("section")
    file_outcome = when(col("record_no").isNull(), col("outcome")).otherwise(ACCEPTED)
    return intake_df.groupBy("upload_id", file_outcome.alias("outcome")).agg(
        count_if(section == CORPUS).alias("stored_rows"),
        zeroifnull(F.sum(length("lyrics"))).alias("lyric_chars"),
        count(when(section == QUARANTINE, col("record_no"))).alias("quarantined_rows"),
    )


# Type inference predicates, narrowest type first. Columns that match none fall back to string.
_TYPE_PREDICATES = {
    "integer": lambda value: value.rlike(r"\A-?[0-9]+\z"),
    "decimal": lambda value: value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
    "date": lambda value: (
        value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & value.try_cast("date").isNotNull()
    ),
}


def infer_column_types(intake_df: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest type of each corpus column per accepted upload."""

    def profile_column(name: str) -> Column:
        value = col(name)
        candidate_types = (
            when(bool_and(when(value.isNotNull(), predicate(value))), type_name)
            for type_name, predicate in _TYPE_PREDICATES.items()
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("filled"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )

    return (
        intake_df.groupBy("upload_id")
        .agg(
            bool_or(col("outcome") == ACCEPTED).alias("accepted"),
            array(*map(profile_column, CORPUS_COLUMNS)).alias("profiles"),
        )
        .filter("accepted")
        .select("upload_id", inline_outer("profiles"))
    )
