"""Monitoring metrics for classifier requests, which have ``received_at`` and a text column."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    percentile_approx,
    to_date,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from versewood.functions.text import char_count, is_present
from versewood.model.classifier import Classifier
from versewood.model.stages import TERM_COUNTS
from versewood.model.tables import NOT_SAVED, ModelTables
from versewood.operators.answers import score_requests
from versewood.operators.features import with_term_counts
from versewood.settings import DEFAULT_SETTINGS, TEXT_COLUMN, Settings

# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _day() -> Column:
    return to_date("received_at").alias("day")


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def length_quantiles(requests: DataFrame, text: str = TEXT_COLUMN) -> DataFrame:
    """Compute the daily count, max length and approximate length quantiles of non-empty requests."""
    length = col("n_chars")
    quantiles = percentile_approx(length, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        requests.filter(is_present(text))
        .select(_day(), F.length(text).alias("n_chars"))
        .groupBy("day")
        .agg(
            count("*").alias("requests"),
            F.max(length).alias("max_chars"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def feature_drift(
    requests: DataFrame,
    songs: DataFrame,
    text: str = TEXT_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure daily drift of the requests' term bucket distribution from the ``songs`` baseline.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 if no bucket is
    shared, and null if either input has no terms. Counts are pre-aggregated within each task to
    one vector per group, so shuffle size does not grow with the number of texts.
    """

    def compute_bucket_distribution(df: DataFrame, group_key: Column) -> DataFrame:
        counts = vector_to_array(Summarizer.sum(col(TERM_COUNTS)))
        totals = array_repeat("terms", settings.num_buckets)
        return (
            with_term_counts(df, text, settings)
            .groupBy(group_key)
            .agg(count("*").alias("requests"), counts.alias("counts"))
            .withColumn("terms", _array_sum("counts").cast("long"))
            .withColumn("shares", zip_with("counts", totals, try_divide))
        )

    baseline = compute_bucket_distribution(songs, lit("all")).select("shares").scalar()
    abs_diffs = zip_with(
        "shares", "song_shares", lambda observed, expected: F.abs(observed - expected)
    )
    distance = col("distance")
    return (
        compute_bucket_distribution(requests, _day())
        .withColumn("song_shares", baseline)
        .select(
            "day", "requests", "terms", (_array_sum(abs_diffs) / 2).alias("distance")
        )
        .withColumn("distance", when(distance > 1, 1.0).otherwise(distance))
    )


def model_availability(
    models: ModelTables, requests: DataFrame, default_model: str
) -> DataFrame:
    """Report load status, failure reason and request count for each saved or requested model."""
    saved_df = models.flaws().withColumn("is_saved", lit(True))
    requested_df = requests.groupBy(
        coalesce("model_name", lit(default_model)).alias("model_name")
    ).count()
    load_error = when(col("is_saved"), col("flaw")).otherwise(NOT_SAVED)
    return requested_df.join(saved_df, "model_name", "full").select(
        "model_name",
        load_error.isNull().alias("loads"),
        load_error.alias("flaw"),
        zeroifnull("count").alias("requests"),
    )


def hourly_genre_mix(
    model: Classifier, requests: DataFrame, text: str = TEXT_COLUMN
) -> DataFrame:
    """Aggregate request count, character count and mean confidence by hour and top genre.

    Supports batch and streaming input. Empty requests are counted under a null genre.
    """
    return (
        score_requests(model, requests.select("received_at", text), text)
        .groupBy(_day(), hour("received_at").alias("hour_of_day"), "genre")
        .agg(
            count("*").alias("requests"),
            F.sum(char_count(text)).alias("total_chars"),
            avg("probability").alias("mean_probability"),
        )
    )
