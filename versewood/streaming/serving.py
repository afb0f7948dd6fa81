"""Streaming inference on incoming requests. The streams are stateless, so late data is harmless.

Each uses a preloaded classifier, so a missing or incomplete model causes a failure at startup,
never in a running stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from versewood.jobs.training import ensure_model
from versewood.model.classifier import Classifier
from versewood.operators.answers import (
    KEY,
    score_requests,
    build_responses,
    build_responses_from_lines,
)
from versewood.operators.corpus import merge_sources
from versewood.settings import DEFAULT_SETTINGS, TEXT_COLUMN, Settings
from versewood.sources.csv_files import find_corpus, write_corpus
from versewood.sources.tables import stream_folder
from versewood.streaming.sinks import Sink, append_rows

RESPONSES_SCHEMA = (
    "request_id bigint, n_chars int, n_genres int, genre string, probability double, "
    "response string, error string"
)
PREDICTIONS_SCHEMA = "request_id bigint, answered_by string, genre string, probability double, error string"


def serve_responses(
    model: Classifier, requests: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append one JSON line per request, with its genre distribution or error in ``response``."""
    return append_rows(build_responses(model, requests), sink, "json")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`serve_responses`."""
    return spark.read.json(path, RESPONSES_SCHEMA)


def serve_request_lines(
    spark: SparkSession, model: Classifier, input_dir: str, sink: Sink
) -> StreamingQuery:
    """Like :func:`serve_responses`, but read JSON lines from text files arriving in ``input_dir``.

    Every line gets one response. Malformed lines are retained, each with its own error.
    """
    lines = stream_folder(spark, input_dir, "value string", "text")
    return append_rows(build_responses_from_lines(model, lines), sink, "json")


def read_line_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`serve_request_lines`."""
    return spark.read.json(path, f"{RESPONSES_SCHEMA}, raw_line string")


def predict_with_model_name(
    model: Classifier, model_name: str, requests: DataFrame
) -> DataFrame:
    """Return each request's top genre or error, with the model name in ``answered_by``."""
    return score_requests(
        model, requests.select(KEY, TEXT_COLUMN), in_batches=True
    ).select(KEY, lit(model_name).alias("answered_by"), "genre", "probability", "error")


def serve_predictions(
    model: Classifier, model_name: str, requests: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append the output of :func:`predict_with_model_name` to a Parquet table."""
    return append_rows(predict_with_model_name(model, model_name, requests), sink)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`serve_predictions`."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(path)


def swap_model(
    active_query: StreamingQuery,
    load_model: Callable[[str], Classifier],
    model_name: str,
    requests: DataFrame,
    sink: Sink,
) -> StreamingQuery:
    """Stop a :func:`serve_predictions` query and resume it with the model from ``load_model``.

    The model is loaded first. If loading fails, the active query keeps running with the old model.
    """
    model = load_model(model_name)
    active_query.stop()
    return serve_predictions(model, model_name, requests, sink)


def launch_service(
    sources: Mapping[str, DataFrame],
    corpus_path: str,
    model_path: str,
    requests: DataFrame,
    sink: Sink,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Merge the song sources, then train, save, load and serve a model.

    On restart, the existing corpus and model are reused and the stream resumes from its checkpoint.
    """
    spark = requests.sparkSession
    if not find_corpus(spark, corpus_path):
        write_corpus(merge_sources(sources), corpus_path)
    _, model = ensure_model(spark, corpus_path, model_path, settings)
    return serve_predictions(model, model.pipeline.uid, requests, sink)
