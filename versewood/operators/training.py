"""Train a classifier on any text column and label column."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import replace
from functools import cache

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from versewood.errors import TrainingDataError
from versewood.model import sparse_forest, stages
from versewood.model.classifier import Classifier
from versewood.model.forest import Forest
from versewood.model.stages import LABEL_INDEX, ROW_WEIGHT, TERM_COUNTS
from versewood.model.trees import to_mllib
from versewood.operators.copies import DUPLICATE_INDEX, with_duplicate_index
from versewood.operators.features import with_term_counts
from versewood.operators.labels import build_label_dictionary, with_balancing_weight
from versewood.settings import DEFAULT_SETTINGS, LABEL_COLUMN, TEXT_COLUMN, Settings
from versewood.sources.small import collect_at_most

# During tree training, MLlib stores a four-byte bin index per bucket for every row, regardless of
# sparsity. Training sets that would exceed this size in dense form use the sparse trainer instead.
_MAX_DENSE_BYTES = 512 << 20
_BYTES_PER_BUCKET = 4

_ROWS_PER_TASK = 40_000
_TASK_MULTIPLE = 8

# Repartitioning is an all-to-all shuffle, so cap the task count and let partitions grow instead.
_MAX_TASKS = 32_768


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, keeping its lineage to recover from executor loss.

    Spark shares one cache entry between identical plans. A unique tag column prevents a finished
    fit from unpersisting data that a concurrent fit still uses.
    """
    tagged_df = df.withColumn("_owner", lit(uuid.uuid4().hex)).persist()
    try:
        yield tagged_df.drop("_owner")
    finally:
        tagged_df.unpersist()


def cached_term_counts(
    df: DataFrame, text: str = TEXT_COLUMN, settings: Settings = DEFAULT_SETTINGS
) -> AbstractContextManager[DataFrame]:
    """Replace the text with ``term_counts``, cached within the context to tokenize only once."""
    return _cached(with_term_counts(df, text, settings, in_batches=True).drop(text))


def fit(
    df: DataFrame,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> Classifier:
    """Fit IDF weights, a label dictionary and a random forest on all input rows.

    Training is deterministic for the same data and settings, regardless of row order, partitioning
    or cluster size. Labels are cast to strings, and null text is treated as empty.

    Raises:
        TrainingDataError: The input is empty or contains unlabelled rows.
    """
    term_counts_df = with_term_counts(
        df.select(text, label), text, settings, in_batches=True
    )
    return fit_from_term_counts(term_counts_df, text, label, settings)


def fit_from_term_counts(
    term_counts_df: DataFrame,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> Classifier:
    """Like :func:`fit`, for a DataFrame that already has a ``term_counts`` column."""
    with training_set(term_counts_df, text, label, settings) as train_classifier:
        return train_classifier(settings)


@contextmanager
def training_set(
    term_counts_df: DataFrame,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
    is_cached: bool = False,
) -> Iterator[Callable[[Settings], Classifier]]:
    """Count labels, repartition the data and fit IDF weights once, for reuse across forests.

    Yields a function that trains a classifier from the given settings, which may differ from
    ``settings`` only in the forest hyperparameters. Term counts are computed once. Set
    ``is_cached`` if ``term_counts_df`` is already cached, to avoid caching a large dataset twice.
    """
    examples_df = term_counts_df.select(
        col(label).cast("string").alias("name"), TERM_COUNTS
    )
    classes = _collect_classes(examples_df, label, settings.max_labels)
    labels = [row.name for row in classes]

    num_rows = sum(row.train_rows for row in classes)
    is_dense = _within_dense_limit(num_rows, settings)
    num_tasks = tasks_to_fit(num_rows, settings)
    partitions = min(_TASK_MULTIPLE * math.ceil(num_tasks / _TASK_MULTIPLE), _MAX_TASKS)
    # Sort by label for CPU cache locality: rows with the same label update the same counters.
    partitioned_df = arrange_by_content(examples_df, partitions, first_by="name")
    with ExitStack() as cache_stack:
        if is_dense or not is_cached:
            examples_df = partitioned_df = cache_stack.enter_context(
                _cached(partitioned_df)
            )
        idf = stages.build_idf_estimator(settings).fit(examples_df)
        encoded_df = stages.build_label_indexer("name", labels).transform(
            partitioned_df
        )
        shared_stages = [
            *stages.build_term_count_stages(text, settings),
            idf,
            stages.build_label_indexer(label, labels),
        ]
        train_forest = cache_stack.enter_context(
            _prepare_dense_trainer(encoded_df, idf, classes)
            if is_dense
            else _prepare_sparse_trainer(
                examples_df, encoded_df, partitions, idf, classes
            )
        )
        yield lambda forest_settings: Classifier(
            PipelineModel([*shared_stages, train_forest(forest_settings)])
        )


@contextmanager
def _prepare_dense_trainer(
    encoded_df: DataFrame, idf: IDFModel, classes: Sequence[Row]
) -> Iterator[Callable[[Settings], Forest]]:
    """Yield a function that trains a random forest with MLlib."""
    weight = lit([row.weight for row in classes])[col(LABEL_INDEX).cast("int")]
    weighted_df = idf.transform(encoded_df).withColumn(ROW_WEIGHT, weight)
    yield lambda settings: stages.build_forest_estimator(settings).fit(weighted_df)


@contextmanager
def _prepare_sparse_trainer(
    examples_df: DataFrame,
    encoded_df: DataFrame,
    partitions: int,
    idf: IDFModel,
    classes: Sequence[Row],
) -> Iterator[Callable[[Settings], Forest]]:
    """Yield a function that trains a forest on sparse rows, binned once per ``max_bins`` value.

    Cut points are computed from ``examples_df``, which holds the rows of ``encoded_df`` in any
    order. Forests that differ only in depth reuse their common tree levels.
    """
    num_rows = sum(row.train_rows for row in classes)
    idf_weights = idf.idf.toArray()
    binning_lock = threading.Lock()

    @cache
    def bin_features(max_bins: int) -> tuple[DataFrame, list]:
        cut_points = sparse_forest.find_cut_points(
            examples_df, num_rows, idf_weights, max_bins, idf.docFreq
        )
        blocks_df = sparse_forest.binned_blocks(
            encoded_df, cut_points, partitions=partitions
        )
        thresholds = [
            bucket_cuts * weight for bucket_cuts, weight in zip(cut_points, idf_weights)
        ]
        return cache_stack.enter_context(_cached(blocks_df)), thresholds

    @cache
    def get_forest_builder(
        settings: Settings,
    ) -> sparse_forest.IncrementalForestBuilder:
        tree_params = sparse_forest.build_tree_params(
            settings, [row.weight for row in classes]
        )
        return sparse_forest.IncrementalForestBuilder(
            *bin_features(settings.max_bins), tree_params, settings.num_trees
        )

    def train_forest(settings: Settings) -> Forest:
        params = stages.build_forest_estimator(settings).checked_params()
        with binning_lock:
            builder = get_forest_builder(
                replace(settings, max_depth=0, stop_words=None)
            )
        trees = builder.trees(settings.max_depth)
        return to_mllib(encoded_df.sparkSession, trees, settings.num_buckets, params)

    with ExitStack() as cache_stack:
        yield train_forest


def _collect_classes(examples_df: DataFrame, label: str, max_labels: int) -> list[Row]:
    """Collect and validate the label dictionary with class weights, ordered by class index."""
    dictionary_df = with_balancing_weight(
        build_label_dictionary(examples_df, "name")
    ).orderBy(LABEL_INDEX)
    classes = collect_at_most(dictionary_df, max_labels, f"values of {label}")
    if not classes:
        raise TrainingDataError("There are no rows to train on")
    if num_unlabelled := sum(row.train_rows for row in classes if not row.name):
        raise TrainingDataError(f"{num_unlabelled} training rows have no {label}")
    return classes


def _within_dense_limit(num_rows: int, settings: Settings) -> bool:
    return num_rows * settings.num_buckets * _BYTES_PER_BUCKET <= _MAX_DENSE_BYTES


def tasks_to_fit(num_rows: int, settings: Settings) -> int:
    """Return the number of tasks needed to hold the training rows for one fit."""
    return (
        1
        if _within_dense_limit(num_rows, settings)
        else math.ceil(num_rows / _ROWS_PER_TASK)
    )


def arrange_by_content(df: DataFrame, partitions: int, first_by: str) -> DataFrame:
    """Repartition and sort rows deterministically, based only on their content.

    MLlib draws bootstrap samples by partition and row position. A deterministic layout makes
    training reproducible and lets a lost partition be recomputed identically.
    Each partition is sorted by ``first_by``.
    """
    return with_duplicate_index(df, partitions, first_by).drop(DUPLICATE_INDEX)
