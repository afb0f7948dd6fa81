"""Queries that apply the saved models to requests and to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versewood.functions.text import is_present
from versewood.jobs import classification as jobs
from versewood.jobs import tagging
from versewood.jobs.publishing import publish_model_if_complete
from versewood.model import plain_reader
from versewood.model.tables import CURRENT, PREVIOUS, ModelTables
from versewood.operators import answers, inspection, profiles
from versewood.plans import inputs
from versewood.sources.files import new_work_dir
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import read_table
from versewood.sources.versions import VersionedTable


def classify_requests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Store and return each request's top genre, probability, caption and ranking, or its error."""
    model = inputs.shipped_model(spark, data_dir)
    requests = inputs.requests(spark, data_dir)
    return jobs.classify_table(
        model, requests, folder or new_work_dir(spark, "results")
    )


def classify_by_requested_model(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Score each request with its requested model and return the genre distribution or error."""
    resolved_requests = answers.with_default_model(
        read_table(spark, data_dir, "lyric_requests"), CURRENT
    )
    models = ModelTables.read(spark, data_dir).load_complete(resolved_requests)
    requests = inputs.requests(spark, data_dir)
    scored_requests = answers.score_with_named_model(
        models, requests, CURRENT, folder=folder
    )
    return answers.explode_distribution(scored_requests, "request_id", "model_name")


def publish_model_at_fixed_path(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Try to publish each saved model to ``folder``, oldest first, and report each attempt.

    After each attempt, load the published model as an application without this library would.
    Return one row per attempt and genre of that model, with the publish status and prediction
    metrics for the requests. If no model can be loaded, the attempt produces a single row.
    """
    folder = folder or new_work_dir(spark, "published-model")
    tables = ModelTables.read(spark, data_dir)
    texts = (
        inputs.requests(spark, data_dir).filter(is_present("lyrics")).select("lyrics")
    )
    model_names = tables.saved_models.orderBy("saved_at", "model_name").select(
        "model_name"
    )
    rows = []
    for (name,) in model_names.collect():
        published = publish_model_if_complete(tables, name, folder)
        model = plain_reader.load_published(spark, folder)
        genre_stats = (
            plain_reader.summarize_genres(model, texts).collect()
            if model
            else [(None,) * 4]
        )
        rows += [(name, genre, published, *metrics) for genre, *metrics in genre_stats]
    return create_small_dataframe(
        spark,
        rows,
        "model_name string, genre string, published boolean, class_index int, "
        "mean_probability double, top_requests bigint",
    )


def ranked_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable genres for each request that has lyrics."""
    model = inputs.shipped_model(spark, data_dir)
    return answers.predict_top_genres(
        model, inputs.requests(spark, data_dir), how_many=3
    )


def forest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forest's votes per catalog song and class, including the unknown class."""
    model = inputs.shipped_model(spark, data_dir)
    return inspection.build_vote_table(
        model, inputs.catalog(spark, data_dir), "song_id"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three term buckets in each request that contribute most to its top genre."""
    model = inputs.shipped_model(spark, data_dir)
    return inspection.explain(model, inputs.requests(spark, data_dir), how_many=3)


def fill_missing_genres(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Store and return a copy of the catalog with missing genres filled from predictions."""
    model = inputs.shipped_model(spark, data_dir)
    folder = folder or new_work_dir(spark, "catalog")
    tagging.write_catalog(read_table(spark, data_dir, "catalog_songs"), folder)
    tagging.fill_missing_genres(spark, model, folder)
    return tagging.read_catalog(spark, folder).select(
        "song_id", "genre", "origin", "probability"
    )


def rescore_after_model_swap(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the current model's predictions over the previous model's and return the result."""
    tables = ModelTables.read(spark, data_dir)
    models = tables.load_each([PREVIOUS, CURRENT])
    requests = inputs.requests(spark, data_dir)
    pre_swap_requests = requests.filter(col("received_at") < tables.saved_at(CURRENT))
    folder = folder or new_work_dir(spark, "results")
    if VersionedTable(spark, folder).latest() is None:
        jobs.upsert_predictions(models[PREVIOUS], PREVIOUS, pre_swap_requests, folder)
    return jobs.upsert_predictions(models[CURRENT], CURRENT, requests, folder).drop(
        "answered_by"
    )


def artist_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the predicted genre distribution over each catalog artist's songs."""
    songs = inputs.catalog(spark, data_dir).filter(
        is_present("artist_name") & is_present("lyrics")
    )
    return profiles.genre_profile(
        inputs.shipped_model(spark, data_dir).score(songs), "artist_name"
    )


def most_typical_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 catalog songs per genre by the current model's predicted probability."""
    songs = inputs.catalog(spark, data_dir).filter(is_present("lyrics"))
    return profiles.top_songs_per_genre(
        inputs.shipped_model(spark, data_dir).score(songs), how_many=25
    )
