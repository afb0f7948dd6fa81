"""MLlib's random forest, with a lighter handle on the Python side.

While PySpark looks for the parameters of a fitted forest, it evaluates the cached property
``trees`` and so wraps every tree. That costs some eighty calls into the JVM per tree, for wrappers
that nothing here uses. The JVM objects, and so the saved form, are the stock ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import SparkSession


class Forest(RandomForestClassificationModel):
    """A fitted forest whose trees are wrapped only on demand."""

    @property
    def trees(self):
        return super().trees


class ForestEstimator(RandomForestClassifier):
    """Fits a :class:`Forest`."""

    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)

    def checked_params(self) -> dict:
        """The parameters that are set, by name. Raises as ``fit`` does if one is not valid."""
        self._transfer_params_to_java()
        return {
            param.name: self.getOrDefault(param)
            for param in self.params
            if self.isSet(param)
        }


def read_forest(spark: SparkSession, folder: str) -> Forest:
    """Load a forest that lies in ``folder`` in MLlib's saved form."""
    reader = (
        spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.read()
    )
    return Forest(reader.session(spark._jsparkSession).load(folder))


def read_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Like ``PipelineModel.load``, with a :class:`Forest` for the forest stage."""

    def wrap(stage):
        is_forest = (
            stage.getClass().getSimpleName() == RandomForestClassificationModel.__name__
        )
        return Forest(stage) if is_forest else JavaParams._from_java(stage)

    reader = spark._jvm.org.apache.spark.ml.PipelineModel.read()
    loaded = reader.session(spark._jsparkSession).load(folder)
    return PipelineModel([wrap(stage) for stage in loaded.stages()])._resetUid(
        loaded.uid()
    )
