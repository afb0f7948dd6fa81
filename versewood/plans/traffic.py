"""Queries over incoming requests and logged replies. None of them runs model inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versewood.model.tables import CURRENT, ModelTables
from versewood.operators import answers, monitoring, replies
from versewood.plans import inputs
from versewood.sources.tables import read_table


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each request, with a validation error for empty requests."""
    return answers.validate(inputs.requests(spark, data_dir))


def approx_request_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of submitted lyric lengths."""
    return monitoring.length_quantiles(read_table(spark, data_dir, "lyric_requests"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift between requests and labelled songs, as a retraining signal."""
    return monitoring.feature_drift(
        inputs.requests(spark, data_dir), inputs.songs(spark, data_dir)
    )


def model_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which models can be loaded before serving, and count the requests for each."""
    requests = read_table(spark, data_dir, "lyric_requests")
    return monitoring.model_availability(
        ModelTables.read(spark, data_dir), requests, CURRENT
    )


def reply_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top genre and caption, or the error, shown for each logged reply."""
    return replies.get_top_genres(read_table(spark, data_dir, "reply_log"))


def reply_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all genres in each logged result with their ranks and percentages."""
    return replies.rank_genres(read_table(spark, data_dir, "reply_log"))
