"""Batch jobs that classify tables and update the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from versewood.functions.text import is_present
from versewood.model.classifier import Classifier
from versewood.operators import merging
from versewood.operators.answers import (
    KEY,
    score_requests,
    classify,
    explode_distribution,
)
from versewood.settings import TEXT_COLUMN
from versewood.sources.versions import VersionedTable


def _replace(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.write(df)
    return table.read(df.schema)


def classify_table(
    model: Classifier, requests_df: DataFrame, results_path: str
) -> DataFrame:
    """Write each request's top genre, caption and ranking, or its error."""
    return _replace(classify(model, requests_df), results_path)


def write_distributions(
    model: Classifier, requests_df: DataFrame, results_path: str
) -> DataFrame:
    """Write each request's probability for every genre, or its error."""
    predictions_df = score_requests(
        model, requests_df.select(KEY, TEXT_COLUMN), in_batches=True
    )
    return _replace(explode_distribution(predictions_df, KEY), results_path)


def upsert_predictions(
    model: Classifier, model_name: str, requests_df: DataFrame, results_path: str
) -> DataFrame:
    """Score the requests with non-empty text and upsert the predictions into a results table.

    The upsert is atomic. An interrupted run leaves the table unchanged, and rerunning the job
    completes the upsert.
    """
    predictions_df = score_requests(
        model, requests_df.filter(is_present(TEXT_COLUMN)).select(KEY, TEXT_COLUMN)
    ).withColumn("answered_by", lit(model_name))
    table = VersionedTable(requests_df.sparkSession, results_path)
    if table.latest() is None:
        return _replace(merging.init_results(predictions_df), results_path)
    return _replace(merging.merge_answers(table.read(), predictions_df), results_path)
