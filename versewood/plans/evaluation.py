"""Queries that evaluate the shipped model on the labelled songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from versewood.model.tables import CURRENT, PREVIOUS, ModelTables
from versewood.operators import evaluation, inspection, vocabulary
from versewood.operators.corpus import filter_usable
from versewood.plans import inputs


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the current and previous models with a majority-class baseline."""
    models = ModelTables.read(spark, data_dir).load_each([CURRENT, PREVIOUS])
    return evaluation.compare_models(inputs.songs(spark, data_dir), models)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs for each pair of true and predicted genres."""
    model = inputs.shipped_model(spark, data_dir)
    return evaluation.confusion_matrix(model.score(inputs.songs(spark, data_dir)))


def genre_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each genre."""
    model = inputs.shipped_model(spark, data_dir)
    return evaluation.precision_recall(
        model.score(inputs.songs(spark, data_dir)), model
    )


def top_k_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the true genre is among the top k predictions, for every k."""
    model = inputs.shipped_model(spark, data_dir)
    return evaluation.top_k_accuracy(model.score(inputs.songs(spark, data_dir)), model)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the confidence shown to users with observed accuracy across 20 bins."""
    model = inputs.shipped_model(spark, data_dir)
    return evaluation.calibration_table(
        model.score(inputs.songs(spark, data_dir)), bands=20
    )


def accuracy_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog accuracy by release decade and genre. Unknown years get a null decade."""
    scored_df = inputs.shipped_model(spark, data_dir).score(
        filter_usable(inputs.catalog(spark, data_dir))
    )
    year = col("release_date")
    return evaluation.accuracy(
        scored_df, when(year > 0, year - year % 10).alias("decade"), "genre"
    )


def accuracy_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy using the first 10, 20, ... trees, to help size a cheaper model."""
    model = inputs.shipped_model(spark, data_dir)
    tree_counts = range(10, model.num_trees + 1, 10)
    return inspection.accuracy_by_tree_count(
        model, inputs.songs(spark, data_dir), tree_counts
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy from a random sample of 5000 songs, for a corpus too large to score."""
    model = inputs.shipped_model(spark, data_dir)
    return evaluation.estimate_accuracy(
        filter_usable(inputs.corpus(spark, data_dir)), model, size=5000
    )


def bucket_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importance and top term of each bucket the shipped forest splits on."""
    nodes = ModelTables.read(spark, data_dir).nodes(CURRENT)
    corpus_df = inputs.corpus(spark, data_dir, spread=True)
    usage_df = vocabulary.compute_bucket_usage(
        corpus_df, inspection.get_split_buckets(nodes)
    )
    return (
        inspection.bucket_importance(nodes)
        .join(usage_df, "bucket", "left")
        .fillna({"songs": 0})
    )
