"""Quality filtering: two fixed rules followed by an isolation forest over per-text statistics.

The forest ranks texts by anomaly score without labels. Labels are only used to calibrate the
rejection threshold, which minimizes misclassifications across all labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col

from versewood.llm.batches import map_slices, text_or_empty
from versewood.llm.isolation_forest import IsolationForest
from versewood.llm.labels import sample_training_rows, get_valid_labels
from versewood.llm.staging import ScratchTables, store
from versewood.llm.text_statistics import (
    count,
    ratio,
    compute_ratio_matrix,
    compute_text_statistics,
)
from versewood.sources import files

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

FEATURES = (
    "mean_word_length",
    "symbols_per_word",
    "mark_share",
    "upper_word_share",
    "plain_word_share",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
)

# The threshold is a multiple of 1 / _STEPS.
_STEPS = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. Training uses at most ``trees * points_per_tree`` texts.

    Low-quality texts occur in clusters of similar texts, which are isolated early only in small
    subsamples.
    """

    trees: int = 300
    points_per_tree: int = 128
    seed: int = 42


def fails_base_rules(counts):
    """Check if a text is too short or too repetitive. ``counts`` maps names to columns or arrays."""
    num_words = counts["n_words"]
    num_repeated = counts["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the maximum accepted anomaly score."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        settings: ForestSettings = ForestSettings(),
    ) -> QualityRules:
        """Fit on :func:`compute_text_statistics` rows that pass the base rules. Label 1 means good."""
        passing = statistics.filter(~fails_base_rules(statistics))
        features = passing.select(
            "doc_id", *(ratio(name).alias(name) for name in FEATURES)
        )
        sample = sample_training_rows(
            features, settings.trees * settings.points_per_tree, settings.seed
        )
        matrix = np.column_stack(
            [column.to_numpy() for column in sample.toArrow().columns[1:]]
        )
        forest = IsolationForest.fit(
            matrix, settings.trees, settings.points_per_tree, settings.seed
        )
        labelled = passing.join(get_valid_labels(labels), "doc_id")
        return cls(
            forest,
            _calibrate_threshold(labelled.withColumn("score", _anomaly_score(forest))),
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly_score`` and ``kept`` to :func:`compute_text_statistics` rows."""
        scored = statistics.withColumns(
            {
                "base_failed": fails_base_rules(statistics),
                "anomaly_score": _anomaly_score(self.forest),
            }
        )
        is_inlier = col("anomaly_score") <= self.threshold
        return scored.withColumn("kept", ~col("base_failed") & is_inlier)

    def keeps(self) -> Column:
        """Compute the ``kept`` predicate directly from the ``text`` column, for filters and streams."""

        def evaluate_batch(texts: pa.Array) -> pa.Array:
            counts = count(texts)
            is_inlier = (
                self.forest.scores(compute_ratio_matrix(counts, FEATURES))
                <= self.threshold
            )
            return pa.array(~fails_base_rules(counts) & is_inlier)

        return map_slices(evaluate_batch, text_or_empty(), "boolean")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    folder: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each row's text statistics, ``base_failed``, ``anomaly_score`` and ``kept``.

    Each row is evaluated on its own full text, even if its ID is null or duplicated. A null or empty
    text has no words and fails the base rules. The score threshold is inclusive. The forest rejects
    nothing unless both classes have labelled texts. Empty input returns no rows. The statistics are
    written to the new ``folder``, by default under the shared folder.
    """
    folder = folder or files.new_work_dir(docs.sparkSession, "text-statistics")
    statistics = store(compute_text_statistics(docs), folder)
    return QualityRules.fit(statistics, labels, settings).judge(statistics)


def filter_low_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, unchanged.

    Texts are read twice but never shuffled.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        statistics = scratch.store("text-statistics", compute_text_statistics(docs))
        return docs.filter(QualityRules.fit(statistics, labels, settings).keeps())


def _anomaly_score(forest: IsolationForest) -> Column:
    def anomaly_score(*features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(np.column_stack(features)))

    return arrow_udf(anomaly_score, "double")(*map(ratio, FEATURES))


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the threshold that minimizes errors over all rows, taking the middle one on ties."""
    bin_counts = scored.groupBy("label", ceil(col("score") * _STEPS)).count()
    histogram = np.zeros((2, _STEPS + 1), np.int64)
    for label, bin_idx, num_rows in bin_counts.collect():
        histogram[label, bin_idx] = num_rows
    false_positives, true_positives = histogram.cumsum(axis=1)
    if not false_positives[-1] or not true_positives[-1]:
        return 1.0
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _STEPS
