"""Two streams that share a model path: one retrains, the other serves the latest model.

They need no lock and can run in separate applications, because a model only becomes visible once
it has been fully saved.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from versewood.errors import ModelLoadError
from versewood.model.classifier import Classifier
from versewood.model.store import load_model, publish_model
from versewood.operators.corpus import filter_usable
from versewood.operators.features import with_term_counts
from versewood.operators.training import fit_from_term_counts
from versewood.settings import DEFAULT_SETTINGS, LABEL_COLUMN, TEXT_COLUMN, Settings
from versewood.sources.versions import VersionedOutput
from versewood.streaming.serving import PREDICTIONS_SCHEMA, predict_with_model_name
from versewood.streaming.sinks import (
    VERSIONS_KEPT,
    Sink,
    append_batch_once,
    read_batches,
)

logger = logging.getLogger(__name__)


def retrain_on_arrival(
    songs: DataFrame,
    model_path: str,
    sink: Sink,
    settings: Settings = DEFAULT_SETTINGS,
    validate: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Retrain on all songs received so far after each batch that contains a usable song.

    A random forest must be refit on all rows, so the sink's trigger interval determines the cost.
    Accumulated term counts are stored in ``sink`` as one table, which each such batch replaces. Old
    table and model versions are deleted, so file listing cost per batch does not grow over time.

    ``validate`` receives each saved model's directory before publication and may raise to abort.
    """
    history = VersionedOutput(songs.sparkSession, sink.path)
    models = VersionedOutput(songs.sparkSession, model_path)

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        read_parquet = batch_df.sparkSession.read.schema(batch_df.schema).parquet
        latest = history.latest()
        if latest is None or latest.number < batch_id:
            combined_df = (
                batch_df.union(read_parquet(latest.path)) if latest else batch_df
            )
            latest = history.publish(combined_df.write.parquet, batch_id)
        version = publish_model(
            models,
            fit_from_term_counts(read_parquet(latest.path), settings=settings),
            validate,
        )
        logger.info("Model version %d includes batch %d", version.number, batch_id)
        history.drop_own_versions(keep=1)
        models.drop_own_versions(VERSIONS_KEPT)

    term_counts = with_term_counts(
        filter_usable(songs).select(TEXT_COLUMN, LABEL_COLUMN),
        TEXT_COLUMN,
        settings,
        in_batches=True,
    )
    return sink.writer(term_counts.drop(TEXT_COLUMN)).foreachBatch(retrain).start()


class LatestModelLoader:
    """Loads the latest valid version at a model path. Each version is loaded only once."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._output = VersionedOutput(spark, model_path)
        self._seen = 0
        self.name: str | None = None
        self.model: Classifier | None = None
        self.refresh()
        if self.model is None:
            raise ModelLoadError(model_path, "it has no version that loads")

    def refresh(self) -> None:
        """Switch to the latest version if a newer one exists, skipping any that fail to load."""
        newer_versions = [
            version
            for version in self._output.versions()
            if version.number > self._seen
        ]
        for version in reversed(newer_versions):
            try:
                self.model = load_model(self._output.spark, version.path)
            except ModelLoadError as exc:
                logger.warning("%s", exc)
            else:
                self._seen, self.name = version.number, f"v{version.number}"
                return


def serve_with_latest_model(
    model_path: str, requests: DataFrame, sink: Sink
) -> StreamingQuery:
    """Score each batch of requests with the latest complete model. One must exist at startup."""
    loader = LatestModelLoader(requests.sparkSession, model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.refresh()
        append_batch_once(
            predict_with_model_name(loader.model, loader.name, batch_df),
            batch_id,
            sink.path,
        )

    return sink.writer(requests).foreachBatch(score_batch).start()


def read_latest_model_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`serve_with_latest_model`. ``answered_by`` is the model version."""
    return read_batches(spark, path, PREDICTIONS_SCHEMA)
