"""Streaming metrics for the classifier and its replies, stored in versioned tables.

No watermarks are set, because every row must be counted no matter how late it arrives. Each
aggregation keeps one state row per row of its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, to_date
from pyspark.sql.streaming import StreamingQuery

from versewood.model.classifier import Classifier
from versewood.operators.corpus import filter_usable
from versewood.operators.evaluation import accuracy_with_unknowns
from versewood.operators.monitoring import hourly_genre_mix
from versewood.operators.replies import extract_outcomes
from versewood.streaming.sinks import (
    Sink,
    accumulate_counts,
    use_rocksdb_state_store,
    upsert_aggregates,
)


def track_genre_mix(
    model: Classifier, requests: DataFrame, sink: Sink
) -> StreamingQuery:
    """Track request count, text volume and confidence per hour and predicted genre."""
    return upsert_aggregates(
        hourly_genre_mix(model, requests), ["day", "hour_of_day", "genre"], sink
    )


def track_accuracy(model: Classifier, songs: DataFrame, sink: Sink) -> StreamingQuery:
    """Track the model's accuracy on incoming labelled songs, grouped by ``added_at`` date."""
    day = to_date("added_at").alias("day")
    daily_accuracy = accuracy_with_unknowns(
        model.score(filter_usable(songs)), model, day
    )
    return upsert_aggregates(daily_accuracy, ["day"], sink)


def track_reply_outcomes(reply_log: DataFrame, sink: Sink) -> StreamingQuery:
    """Track reply counts per day, outcome and error message, counting each ``reply_id`` once.

    Duplicates can arrive at any time, so every ID stays in state, which is stored in RocksDB.
    """
    with use_rocksdb_state_store(reply_log.sparkSession):
        replies = deduplicate_stream(extract_outcomes(reply_log))
        return accumulate_counts(
            replies, ["day", "outcome", "message"], "replies", sink
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation combines duplicates within each task first. ``current_timestamp`` returns the batch
    timestamp, which stays the same when a batch is replayed.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(stream.columns)
    is_new = F.min("_batch") == F.max("_batch")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
