"""Score batch or streaming text requests, returning a result or an error for each row.

Errors are reported per row in a separate column, so an empty request cannot fail a job and a genre
named 'error' is unambiguous. None of these transformations triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    explode_outer,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    size,
    try_variant_get,
    when,
)

from versewood.errors import MODEL_NOT_LOADED, UNREADABLE_REQUEST
from versewood.functions.distribution import (
    format_caption,
    rank_labels,
    format_ranking,
    response_json,
    top_prediction,
)
from versewood.functions.json_text import wrap_in_json_array, extract_json_field_strict
from versewood.functions.text import char_count, is_present, request_error
from versewood.model.classifier import Classifier
from versewood.model.stages import TERMS
from versewood.operators.features import with_terms
from versewood.settings import DEFAULT_SETTINGS, TEXT_COLUMN, Settings
from versewood.sources.files import new_work_dir
from versewood.sources.small import create_small_dataframe

KEY = "request_id"

# Up to this many models, each one scans the full input for its requests. Beyond that, it is
# cheaper to write the requests once, partitioned by model.
_MAX_RESCANS = 3


def validate(
    requests: DataFrame,
    key: str = KEY,
    text: str = TEXT_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each request's character and term counts, with an error if it is empty."""
    return with_terms(requests, text, settings).select(
        key,
        char_count(text).alias("n_chars"),
        size(TERMS).alias("n_terms"),
        request_error(text).alias("error"),
    )


def score_requests(
    model: Classifier,
    requests: DataFrame,
    text: str = TEXT_COLUMN,
    in_batches: bool = False,
) -> DataFrame:
    """Add a prediction to each non-empty request and an ``error`` to each empty one.

    A prediction consists of the ``distribution``, the top ``genre`` and its ``probability``.
    """
    output_cols = ["distribution", "genre", "probability", "error"]
    passthrough_cols = [
        column for column in requests.columns if column not in output_cols
    ]
    return (
        model.with_distribution(requests, text, in_batches=in_batches)
        .withColumn("distribution", when(is_present(text), col("distribution")))
        .withColumn("_top", top_prediction(col("distribution")))
        .select(
            *passthrough_cols,
            "distribution",
            col("_top.label").alias("genre"),
            col("_top.probability").alias("probability"),
            request_error(text).alias("error"),
        )
    )


def classify(
    model: Classifier, requests: DataFrame, key: str = KEY, text: str = TEXT_COLUMN
) -> DataFrame:
    """Return each request's top genre, probability, caption and ranking for display."""
    return score_requests(model, requests.select(key, text), text).select(
        key,
        "genre",
        "probability",
        format_caption(col("genre"), col("probability")).alias("caption"),
        format_ranking(col("distribution")).alias("ranking"),
        "error",
    )


def classify_texts(
    spark: SparkSession, model: Classifier, texts: Iterable[str | None]
) -> DataFrame:
    """Run :func:`classify` on in-memory texts. ``request_id`` is each text's zero-based index."""
    return classify(
        model,
        create_small_dataframe(
            spark, enumerate(texts), f"{KEY} bigint, {TEXT_COLUMN} string"
        ),
    )


def build_responses(
    model: Classifier, requests: DataFrame, key: str = KEY, text: str = TEXT_COLUMN
) -> DataFrame:
    """Build a JSON ``response`` for each request, along with columns for logging."""
    return score_requests(model, requests.select(key, text), text).select(
        key, *_response_columns(text)
    )


def _response_columns(text: str) -> list[Column | str]:
    return [
        char_count(text).alias("n_chars"),
        array_size(map_keys("distribution")).alias("n_genres"),
        "genre",
        "probability",
        response_json(col("distribution"), col("error")).alias("response"),
        "error",
    ]


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse ``value`` into ``request_id`` and ``lyrics``, keeping malformed lines in ``raw_line``.

    A line is valid if it is exactly one JSON object with an integer ``request_id``.
    """
    line = col("value")
    json_array = col("padded")
    is_valid = col(KEY).isNotNull()
    return (
        lines.withColumn("padded", wrap_in_json_array(line))
        .withColumn(KEY, extract_json_field_strict(line, json_array, KEY, "BIGINT"))
        .select(
            KEY,
            when(
                is_valid, try_variant_get(json_array, f"$[0].{TEXT_COLUMN}", "string")
            ).alias(TEXT_COLUMN),
            when(~is_valid, line).alias("raw_line"),
        )
    )


def build_responses_from_lines(model: Classifier, lines: DataFrame) -> DataFrame:
    """Like :func:`build_responses`, for JSON lines. Malformed lines get an error and ``raw_line``."""
    error = when(col(KEY).isNull(), UNREADABLE_REQUEST).otherwise(col("error"))
    scored = score_requests(model, parse_request_lines(lines)).withColumn(
        "error", error
    )
    return scored.select(KEY, *_response_columns(TEXT_COLUMN), "raw_line")


def with_default_model(requests: DataFrame, default_model: str) -> DataFrame:
    """Fill null ``model_name`` values with ``default_model``."""
    return requests.withColumn("model_name", coalesce("model_name", lit(default_model)))


def score_with_named_model(
    models: Mapping[str, Classifier],
    requests: DataFrame,
    default_model: str,
    text: str = TEXT_COLUMN,
    folder: str | None = None,
) -> DataFrame:
    """Score each row with the model in its ``model_name``, adding ``distribution`` and ``error``.

    Null names fall back to ``default_model``. Each text is scored only by its own model. With many
    models, requests are first staged in a new ``folder``, partitioned by model to allow pruning.
    """
    spark = requests.sparkSession
    model_position = array_position(
        lit(list(models)).cast("array<string>"), col("model_name")
    )
    route = when(is_present(text), model_position).otherwise(0)
    routed_df = with_default_model(requests, default_model).withColumn("_route", route)
    if len(models) > _MAX_RESCANS and not requests.isStreaming:
        folder = folder or new_work_dir(spark, "routed-requests")
        routed_df.write.parquet(folder, partitionBy="_route")
        routed_df = spark.read.schema(routed_df.schema).parquet(folder)

    def filter_by_route(route_id: int) -> DataFrame:
        return routed_df.filter(col("_route") == route_id).drop("_route")

    rejected_df = filter_by_route(0).withColumns(
        {
            "distribution": lit(None).cast("map<string, double>"),
            "error": coalesce(request_error(text), lit(MODEL_NOT_LOADED)),
        }
    )
    scored_dfs = (
        model.with_distribution(filter_by_route(route_id), text).withColumn(
            "error", lit(None)
        )
        for route_id, model in enumerate(models.values(), 1)
    )
    return reduce(DataFrame.unionByName, scored_dfs, rejected_df)


def explode_distribution(scored: DataFrame, *keys: str) -> DataFrame:
    """Explode to one row per request and genre. A failed request gets one row with a null genre."""
    entries = explode_outer("distribution").alias("genre", "probability")
    return scored.select(*keys, "distribution", "error").select(*keys, entries, "error")


def predict_top_genres(
    model: Classifier,
    requests: DataFrame,
    how_many: int = 3,
    key: str = KEY,
    text: str = TEXT_COLUMN,
) -> DataFrame:
    """Return the top genres for each non-empty request, with their cumulative probability."""
    top_genres = col("leaders")
    probabilities_to_rank = F.slice(top_genres["probability"], 1, col("pos") + 1)
    return (
        model.with_distribution(requests.filter(is_present(text)), text)
        .select(
            key, F.slice(rank_labels(col("distribution")), 1, how_many).alias("leaders")
        )
        .select(key, top_genres, posexplode_outer(top_genres).alias("pos", "entry"))
        .select(
            key,
            (col("pos") + 1).alias("genre_rank"),
            col("entry.label").alias("genre"),
            col("entry.probability").alias("probability"),
            aggregate(probabilities_to_rank, lit(0.0), lambda acc, x: acc + x).alias(
                "cumulative"
            ),
        )
    )


def predict(
    model: Classifier, df: DataFrame, key: str, text: str, label: str
) -> DataFrame:
    """Return each row's true label, ``predicted`` label (cast to the same type) and probability."""
    return model.score(df.select(key, text, label), text).select(
        key,
        label,
        col("predicted").cast(df.schema[label].dataType),
        array_max(map_values("distribution")).alias("probability"),
    )
