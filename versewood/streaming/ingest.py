"""Streaming ingestion of uploads and songs, with incremental corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from versewood.functions.text import is_present
from versewood.operators import features
from versewood.operators.corpus import filter_usable
from versewood.operators.uploads import INTAKE_SCHEMA, take_in
from versewood.settings import DEFAULT_SETTINGS, LABEL_COLUMN, Settings
from versewood.sources.versions import VersionedTable
from versewood.streaming.sinks import Sink, append_rows, upsert_aggregates


def ingest_uploads(uploads_df: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each upload's songs, quarantined data and ledger entry in a single commit."""
    return append_rows(take_in(uploads_df), sink, partition_by="section")


def read_ingested_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`ingest_uploads`. Use ``operators.uploads`` to select sections."""
    return spark.read.schema(INTAKE_SCHEMA).parquet(path)


def count_genres(
    catalog_df: DataFrame, stream_df: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain running song counts per genre, seeded from the catalog on the first run."""
    table = VersionedTable(catalog_df.sparkSession, sink.path)
    if table.latest() is None:
        table.write(
            catalog_df.filter(is_present(LABEL_COLUMN))
            .groupBy(LABEL_COLUMN)
            .agg(
                count("*").alias("initial_songs"),
                lit(0).cast("long").alias("streamed_songs"),
                lit(None).cast("date").alias("last_added"),
            )
        )
    totals_df = (
        stream_df.filter(is_present(LABEL_COLUMN))
        .groupBy(LABEL_COLUMN)
        .agg(
            count("*").alias("streamed_songs"),
            F.max(to_date("added_at")).alias("last_added"),
        )
    )
    return upsert_aggregates(totals_df, [LABEL_COLUMN], sink)


def read_genre_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current counts maintained by :func:`count_genres`."""
    total_songs = zeroifnull("initial_songs") + col("streamed_songs")
    counts_df = VersionedTable(spark, path).read()
    return counts_df.select(
        LABEL_COLUMN, total_songs.alias("songs"), "streamed_songs", "last_added"
    )


def count_document_frequencies(
    stream_df: DataFrame, sink: Sink, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Maintain document frequencies over labelled songs. The state is one count per bucket."""
    term_counts_df = features.with_term_counts(
        filter_usable(stream_df), settings=settings
    )
    return upsert_aggregates(
        features.document_frequencies(term_counts_df), ["bucket"], sink
    )


def read_idf_weights(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current IDF weights, computed on read because each new song changes them all."""
    weights_df = features.idf_from_frequencies(
        VersionedTable(spark, path).read(), settings
    )
    return weights_df.withColumnRenamed("texts", "songs")
