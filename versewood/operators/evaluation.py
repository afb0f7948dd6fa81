"""Evaluate a classifier against ground-truth labels.

``scored`` is always the output of ``Classifier.score`` on labeled rows. A label unknown to the
model can never be predicted, so it counts as a misclassification. Every report scans the songs
once and shuffles only partial counts; window functions run on the aggregated counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    inline_outer,
    least,
    lit,
    map_values,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from versewood.functions.distribution import rank_labels
from versewood.model.classifier import Classifier
from versewood.operators.sampling import sample_fixed_size
from versewood.settings import LABEL_COLUMN, SEED, TEXT_COLUMN
from versewood.sources.small import create_small_dataframe


def is_correct(label: str = LABEL_COLUMN, predicted: str = "predicted") -> Column:
    """Return a predicate that is true when the prediction exactly matches the true label."""
    return col(predicted) == col(label).cast("string")


def _with_accuracy(counts: DataFrame, correct_col: str = "correct") -> DataFrame:
    return counts.withColumn("accuracy", try_divide(correct_col, "songs"))


def accuracy(
    scored: DataFrame, *group_cols: Column | str, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute the ``songs`` and ``correct`` counts and ``accuracy``, overall or per group."""
    return _with_accuracy(
        scored.groupBy(*group_cols).agg(
            count("*").alias("songs"), count_if(is_correct(label)).alias("correct")
        )
    )


def accuracy_with_unknowns(
    scored: DataFrame,
    model: Classifier,
    *group_cols: Column | str,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute :func:`accuracy` for a batch or stream, and count songs with unknown labels."""
    return _with_accuracy(
        scored.groupBy(*group_cols).agg(
            count("*").alias("songs"),
            count_if(is_correct(label)).alias("correct"),
            count_if(~model.knows(label)).alias("unknown_songs"),
        )
    )


def compare_models(
    songs: DataFrame,
    models: Mapping[str, Classifier],
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Return one row per model with its accuracy and the majority-class baseline.

    The songs are scanned once. Consecutive models with the same term count settings reuse counts.
    """
    scored = songs.select(text, label)
    term_count_model = None
    for index, model in enumerate(models.values()):
        if term_count_model is None or not model.counts_like(term_count_model):
            scored = model.with_term_counts(scored, text)
            term_count_model = model
        scored = model.score_counts(scored).withColumn(
            f"correct_{index}", is_correct(label)
        )
    label_counts = scored.groupBy(label).agg(
        count("*").alias("songs"),
        *(
            count_if(f"correct_{index}").alias(f"correct_{index}")
            for index in range(len(models))
        ),
    )

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    results = (
        struct(
            lit(name).alias("model_name"),
            sum_or_zero("songs").alias("songs"),
            sum_or_zero(f"correct_{index}").alias("correct"),
            sum_or_zero(when(~model.knows(label), col("songs"))).alias("unknown_songs"),
            (F.sum(f"correct_{index}") / F.sum("songs")).alias("accuracy"),
            (F.max("songs") / F.sum("songs")).alias("majority_share"),
        )
        for index, (name, model) in enumerate(models.items())
    )
    return label_counts.agg(array(*results).alias("results")).select(
        inline_outer("results")
    )


def _count_confusion_pairs(scored: DataFrame, label: str) -> DataFrame:
    return scored.groupBy(label, "predicted").agg(count("*").alias("songs"))


def confusion_matrix(scored: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Count songs per (true, predicted) label pair, with each pair's share of its true label."""
    label_total = F.sum("songs").over(Window.partitionBy(label))
    return _count_confusion_pairs(scored, label).withColumn(
        "genre_share", col("songs") / label_total
    )


def precision_recall(
    scored: DataFrame, model: Classifier, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute precision, recall and F1 for every label in the data or the model."""
    pair_count = col("songs")
    zero = lit(0).cast("long")
    true_label = col(label).cast("string")

    def build_label_counts(
        label_value: Column, support: Column, predicted: Column, correct: Column
    ) -> Column:
        return struct(
            label_value.alias(label),
            support.alias("songs"),
            predicted.alias("predicted_songs"),
            correct.alias("correct"),
        )

    partial_counts = array(
        build_label_counts(
            true_label,
            pair_count,
            zero,
            when(is_correct(label), pair_count).otherwise(zero),
        ),
        build_label_counts(col("predicted"), zero, pair_count, zero),
    )
    model_labels_df = create_small_dataframe(
        scored.sparkSession, zip(model.labels), "name string"
    ).toDF(label)
    counts = (
        _count_confusion_pairs(scored, label)
        .select(inline(partial_counts))
        .unionByName(model_labels_df, allowMissingColumns=True)
        .groupBy(label)
        .agg(
            *(
                zeroifnull(F.sum(c)).alias(c)
                for c in ("songs", "predicted_songs", "correct")
            )
        )
    )
    f1_denominator = col("songs") + col("predicted_songs")
    return counts.withColumns(
        {
            "precision_score": try_divide("correct", "predicted_songs"),
            "recall_score": try_divide("correct", "songs"),
            "f1_score": try_divide(2 * col("correct"), f1_denominator),
        }
    )


def top_k_accuracy(
    scored: DataFrame, model: Classifier, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute top-k accuracy for each k from 1 to the number of model labels."""
    true_label_rank = array_position(
        rank_labels(col("distribution"))["label"], col(label).cast("string")
    )
    # Songs whose label is unknown to the model get rank 0.
    ranks = scored.select(
        zeroifnull(true_label_rank).alias("k"), lit(1).alias("at_rank")
    )
    k_values = scored.sparkSession.range(1, len(model.labels) + 1, numPartitions=1)
    histogram = (
        ranks.union(k_values.select("id", lit(0)))
        .groupBy(col("k").cast("int").alias("k"))
        .agg(F.sum("at_rank").alias("at_rank"))
    )
    counts = histogram.select(
        "k",
        F.sum("at_rank").over(Window.partitionBy()).alias("songs"),
        F.sum(when(col("k") > 0, col("at_rank")))
        .over(Window.orderBy("k"))
        .alias("hits"),
    )
    return _with_accuracy(counts.filter(col("k") > 0), "hits")


def calibration_table(
    scored: DataFrame, bands: int = 20, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute accuracy per confidence band, plus coverage and accuracy at each band's threshold."""
    confidence = col("confidence")
    band = least(floor(confidence * bands), lit(bands - 1)).cast("int")
    counts = (
        scored.withColumn("confidence", array_max(map_values("distribution")))
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("songs"),
            avg(confidence).alias("mean_confidence"),
            count_if(is_correct(label)).alias("correct"),
        )
    )
    cumulative_window = Window.orderBy(desc("band"))
    cumulative_songs = F.sum("songs").over(cumulative_window)
    return _with_accuracy(counts).select(
        "band",
        "songs",
        "mean_confidence",
        "accuracy",
        (cumulative_songs / F.sum("songs").over(Window.partitionBy())).alias(
            "coverage_from_here"
        ),
        (F.sum("correct").over(cumulative_window) / cumulative_songs).alias(
            "accuracy_from_here"
        ),
    )


def estimate_accuracy(
    songs: DataFrame,
    model: Classifier,
    size: int = 5000,
    seed: int = SEED,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Estimate the accuracy from a uniform sample. Only the sample is tokenized and scored."""
    population_size = songs.count()
    sample_df = sample_fixed_size(
        songs.select(text, label), size, population_size, seed
    )
    repartitioned_df = sample_df.repartition(
        songs.sparkSession.sparkContext.defaultParallelism
    )
    return accuracy(model.score(repartitioned_df, text), label=label).select(
        lit(population_size).cast("long").alias("songs"),
        col("songs").alias("sampled"),
        "accuracy",
    )
