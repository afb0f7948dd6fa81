"""Save and load a classifier as an MLlib ``PipelineModel``.

Each committed version also gets a ``version.json`` file with its ``number`` and ``folder``, so
applications without this library can find the latest one (see :mod:`plain_reader`).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from versewood.errors import ModelLoadError
from versewood.model.classifier import Classifier
from versewood.model.forest import read_pipeline
from versewood.sources import files
from versewood.sources.versions import Version, VersionedOutput

# Exceptions raised when a folder's files are missing, empty or not a saved classifier.
_LOAD_FAILURES = (PySparkException, Py4JJavaError, ValueError)


def save_model(spark: SparkSession, model: Classifier, path: str) -> Version:
    """Publish ``model`` at ``path``. The previous version stays current until the write commits."""
    return publish_model(VersionedOutput(spark, path), model)


def publish_model(
    output: VersionedOutput,
    model: Classifier,
    validate: Callable[[str], None] | None = None,
) -> Version:
    """Save ``model`` as the next version. ``validate`` runs on its folder before readers see it."""

    def write(folder: str) -> None:
        model.pipeline.save(folder)
        if validate:
            validate(folder)

    version = output.publish(write)
    pointer = {"number": version.number, "folder": version.path.rpartition("/")[2]}
    files.create_file(
        output.spark, f"{version.path}/version.json", json.dumps(pointer).encode()
    )
    return version


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the latest committed model at ``path``, or a ``PipelineModel`` saved directly to it.

    Raises:
        ModelLoadError: The model does not exist or is incomplete.
    """
    latest = VersionedOutput(spark, path).latest()
    folder = latest.path if latest else path
    if not files.exists(spark, f"{folder}/metadata"):
        raise ModelLoadError(path, "no finished model was found")
    try:
        return Classifier(read_pipeline(spark, folder))
    except _LOAD_FAILURES as exc:
        raise ModelLoadError(path, str(exc).partition("\n")[0]) from exc
