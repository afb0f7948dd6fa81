"""Parse logged JSON replies into distributions, errors and unreadable bodies.

A log has ``reply_id``, ``answered_at`` and ``body`` columns. Rows with the same ID are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    map_keys,
    posexplode_outer,
    to_date,
    when,
)

from versewood.functions.distribution import (
    format_caption,
    format_percent,
    rank_labels,
    top_prediction,
)
from versewood.functions.json_text import wrap_in_json_array, extract_json_field_strict

RESULT = "result"
ERROR = "error"
UNREADABLE = "unreadable"

# Matches a JSON object (RFC 8259) with only numeric values. Spark's parser is too lenient for this:
# it also accepts nulls, quoted 'NaN' and single quotes, and ignores trailing content.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_SPACE}{_NUMBER}{_SPACE}"
_OBJECT_OF_NUMBERS = (
    rf"\A{_SPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}{_SPACE}\z"
)


def parse_replies(log_df: DataFrame) -> DataFrame:
    """Add ``outcome``, plus ``distribution`` or ``error`` where applicable.

    A result is an object with only numeric values, even if one of its keys is 'error'. An error is
    an object whose 'error' field is a string. Anything else is unreadable.
    """
    body = col("body")
    is_result = col("_is_result")
    message = col("_message")
    outcome = (
        when(is_result, RESULT).when(message.isNotNull(), ERROR).otherwise(UNREADABLE)
    )
    return (
        log_df.withColumn("_is_result", body.rlike(_OBJECT_OF_NUMBERS).eqNullSafe(True))
        .withColumn("_message", when(~is_result, wrap_in_json_array(body)))
        .withColumn(
            "_message", extract_json_field_strict(body, message, "error", "STRING")
        )
        .withColumns(
            {
                "outcome": outcome,
                "distribution": when(is_result, from_json(body, "map<string, double>")),
                "error": message,
            }
        )
        .drop("_is_result", "_message")
    )


def _parse_distinct_replies(log_df: DataFrame) -> DataFrame:
    return parse_replies(log_df.select("reply_id", "body").distinct())


def get_top_genres(log_df: DataFrame) -> DataFrame:
    """Return each reply's outcome with its top genre and caption, or its error message."""
    genre = col("top.label")
    probability = col("top.probability")
    return (
        _parse_distinct_replies(log_df)
        .withColumn("top", top_prediction(col("distribution")))
        .select(
            "reply_id",
            "outcome",
            array_size(map_keys("distribution")).alias("n_genres"),
            genre.alias("genre"),
            probability.alias("probability"),
            format_caption(genre, probability).alias("caption"),
            "error",
        )
    )


def rank_genres(log_df: DataFrame) -> DataFrame:
    """Return the probability, rank and formatted percentage per result and genre, for charting."""
    entries = posexplode_outer(rank_labels(col("distribution"))).alias("pos", "entry")
    return (
        _parse_distinct_replies(log_df)
        .select("reply_id", entries)
        .dropna(subset="pos")
        .select(
            "reply_id",
            col("entry.label").alias("genre"),
            col("entry.probability").alias("probability"),
            (col("pos") + 1).alias("genre_rank"),
            format_percent(col("entry.probability")).alias("percent_text"),
        )
    )


def extract_outcomes(log_df: DataFrame) -> DataFrame:
    """Extract the day, outcome and any error ``message`` from each row of a batch or streaming log."""
    return parse_replies(log_df).select(
        "reply_id",
        to_date("answered_at").alias("day"),
        "outcome",
        coalesce("error", lit("")).alias("message"),
    )
