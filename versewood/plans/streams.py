"""Queries that stream all available data from a table and return the job's stored output.

Rerunning a query with the same ``folder`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versewood.operators.uploads import build_ledger
from versewood.plans import inputs
from versewood.sources.files import new_work_dir
from versewood.sources.tables import read_table, stream_table
from versewood.sources.versions import VersionedTable
from versewood.streaming import Sink, ingest, monitors, serving


def classify_request_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the current model's JSON response to each incoming request."""
    model = inputs.shipped_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "lyric_requests", spread=True)
    sink = Sink.inside(folder or new_work_dir(spark, "responses"))
    serving.serve_responses(model, requests, sink).awaitTermination()
    return serving.read_responses(spark, sink.path)


def train_then_serve_stream(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Merge the sources, train and save a model, then use it to score incoming requests."""
    folder = folder or new_work_dir(spark, "service")
    requests = stream_table(spark, data_dir, "lyric_requests", spread=True)
    sink = Sink.inside(f"{folder}/answers")
    sources = inputs.song_sources(spark, data_dir, spread=True)
    query = serving.launch_service(
        sources, f"{folder}/corpus", f"{folder}/model", requests, sink
    )
    query.awaitTermination()
    return serving.read_predictions(spark, sink.path).drop("answered_by")


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into a corpus and return the ingestion ledger."""
    uploads = stream_table(spark, data_dir, "csv_uploads", spread=True)
    sink = Sink.inside(folder or new_work_dir(spark, "intake"))
    ingest.ingest_uploads(uploads, sink).awaitTermination()
    return build_ledger(ingest.read_ingested_uploads(spark, sink.path))


def stream_genre_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count songs per genre, starting from the catalog and adding incoming contributions."""
    catalog = read_table(spark, data_dir, "catalog_songs")
    song_stream = stream_table(spark, data_dir, "contributed_songs")
    sink = Sink.inside(folder or new_work_dir(spark, "genre-counts"))
    ingest.count_genres(catalog, song_stream, sink).awaitTermination()
    return ingest.read_genre_counts(spark, sink.path)


def stream_idf_weights(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally compute document frequencies and IDF weights from labelled catalog songs."""
    song_stream = stream_table(spark, data_dir, "catalog_songs", spread=True)
    sink = Sink.inside(folder or new_work_dir(spark, "frequencies"))
    ingest.count_document_frequencies(song_stream, sink).awaitTermination()
    return ingest.read_idf_weights(spark, sink.path)


def stream_hourly_genre_mix(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Aggregate request count, text volume and mean confidence by hour and predicted genre."""
    model = inputs.shipped_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "lyric_requests", spread=True)
    sink = Sink.inside(folder or new_work_dir(spark, "genre-mix"))
    monitors.track_genre_mix(model, requests, sink).awaitTermination()
    return VersionedTable(spark, sink.path).read()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute the current model's daily accuracy on incoming contributed songs."""
    model = inputs.shipped_model(spark, data_dir)
    song_stream = stream_table(spark, data_dir, "contributed_songs", spread=True)
    sink = Sink.inside(folder or new_work_dir(spark, "accuracy"))
    monitors.track_accuracy(model, song_stream, sink).awaitTermination()
    return VersionedTable(spark, sink.path).read()


def stream_reply_outcomes(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate the reply log and count results, errors and malformed bodies per day."""
    sink = Sink.inside(folder or new_work_dir(spark, "reply-outcomes"))
    reply_log = stream_table(spark, data_dir, "reply_log", spread=True)
    monitors.track_reply_outcomes(reply_log, sink).awaitTermination()
    return VersionedTable(spark, sink.path).read()
