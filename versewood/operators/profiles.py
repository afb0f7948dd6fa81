"""Prediction summaries for a catalog. ``scored_df`` is the output of ``Classifier.score``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode_outer, row_number

from versewood.functions.distribution import top_prediction
from versewood.settings import LABEL_COLUMN

# Round before ranking: floating-point sums over trees vary slightly with summation order.
RANK_DECIMALS = 9


def genre_profile(scored_df: DataFrame, group_key: str) -> DataFrame:
    """Compute the mean probability and the number of top predictions per group and genre.

    Sums and counts are pre-aggregated within each task, so skewed groups are not a bottleneck.
    """
    return (
        scored_df.select(
            group_key,
            "distribution",
            top_prediction(col("distribution"))["label"].alias("top"),
        )
        .select(
            group_key,
            "top",
            explode_outer("distribution").alias("genre", "probability"),
        )
        .groupBy(group_key, "genre")
        .agg(
            count("*").alias("songs"),
            avg("probability").alias("mean_probability"),
            count_if(col("genre") == col("top")).alias("top_songs"),
        )
    )


def top_songs_per_genre(
    scored_df: DataFrame,
    how_many: int = 25,
    key: str = "song_id",
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Return the highest-probability songs for each genre, breaking ties by ascending key.

    Spark applies the rank limit within each task first, so only each task's top rows are shuffled.
    """
    rank_window = Window.partitionBy("genre").orderBy(
        F.round("probability", RANK_DECIMALS).desc(), key
    )
    return (
        scored_df.select(key, col(label).alias("own_genre"), "distribution")
        .select(
            key,
            "own_genre",
            explode_outer("distribution").alias("genre", "probability"),
        )
        .withColumn("song_rank", row_number().over(rank_window))
        .filter(col("song_rank") <= how_many)
        .select("genre", "song_rank", key, "own_genre", "probability")
    )
