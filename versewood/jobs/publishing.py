"""Publish models for other applications as a standard pipeline at a fixed path or as two tables."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, forall, map_values, map_zip_with

from versewood.errors import ModelLoadError, VersewoodError
from versewood.model.classifier import Classifier
from versewood.model.store import save_model
from versewood.model.tables import ModelTables
from versewood.settings import TEXT_COLUMN
from versewood.sources.files import temporary_folder
from versewood.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-12


def publish_model_if_complete(tables: ModelTables, name: str, path: str) -> bool:
    """Publish the named model to ``path`` if it is complete, and return whether it was published.

    If the model is incomplete or publishing is interrupted, the existing model stays in use.
    """
    try:
        model = tables.load(name)
    except ModelLoadError as exc:
        logger.warning("%s; it is not published", exc)
        return False
    save_model(tables.saved_models.sparkSession, model, path)
    return True


def export_model(
    model: Classifier, name: str, path: str, test_df: DataFrame
) -> ModelTables:
    """Export ``model`` as two tables, overwriting any existing export, and read them back.

    The export is committed only after the reloaded model's predictions match those of ``model`` on
    every row of ``test_df``.
    """
    spark = test_df.sparkSession
    now = datetime.now(timezone.utc).replace(tzinfo=None)

    def write_and_validate(version_dir: str) -> None:
        with temporary_folder(spark, "forest") as temp_dir:
            ModelTables.export(spark, model, name, now, temp_dir).write(version_dir)
        reloaded = ModelTables.read(
            spark, version_dir, model.forest.totalNumNodes
        ).load(name)
        if mismatches := _count_prediction_mismatches(model, reloaded, test_df):
            raise VersewoodError(
                f"The export of {name!r} scores {mismatches} songs differently"
            )

    return ModelTables.read(
        spark, VersionedOutput(spark, path).publish(write_and_validate).path
    )


def _count_prediction_mismatches(
    model_a: Classifier, model_b: Classifier, df: DataFrame
) -> int:
    """Count rows that the models score differently, tokenizing once if they count terms alike."""
    scored_df = model_a.score(df.select(TEXT_COLUMN), in_batches=True)
    scored_df = scored_df.withColumnRenamed("distribution", "first")
    if not model_b.counts_like(model_a):
        scored_df = model_b.with_term_counts(scored_df, in_batches=True)
    scored_df = model_b.score_counts(scored_df).withColumnRenamed(
        "distribution", "second"
    )
    within_tolerance = map_zip_with(
        "first", "second", lambda _, a, b: F.abs(a - b) <= _TOLERANCE
    )
    is_match = forall(
        map_values(within_tolerance), lambda is_close: is_close.eqNullSafe(True)
    )
    return scored_df.agg(count_if(~is_match)).first()[0]
