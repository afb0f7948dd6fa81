"""Load and apply a published model with only PySpark. Can be copied into any application."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count_if, desc, inline, lit, struct


def load_published(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest fully written model under ``path``, or return None if there is none yet."""
    try:
        versions_df = spark.read.json(
            f"{path}/*/version.json", "number long, folder string"
        )
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    latest = versions_df.dropna().orderBy(desc("number"), desc("folder")).first()
    return PipelineModel.load(f"{path}/{latest.folder}") if latest else None


def summarize_genres(model: PipelineModel, texts_df: DataFrame) -> DataFrame:
    """Score ``texts_df`` and return each genre's mean probability and prediction count."""
    (genres,) = (
        stage.labels for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    summaries = (
        struct(
            lit(genre).alias("genre"),
            lit(index).alias("class_index"),
            avg(col("probability")[index]).alias("mean_probability"),
            count_if(col("prediction") == index).alias("top_requests"),
        )
        for index, genre in enumerate(genres)
    )
    scored_df = model.transform(texts_df).withColumn(
        "probability", vector_to_array("probability")
    )
    return scored_df.agg(array(*summaries).alias("genres")).select(inline("genres"))
