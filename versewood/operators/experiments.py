"""Experiments that fit multiple classifiers: cross-validation, learning curves and tuning.

Songs are tokenized once for all fits that can share term counts, and each training set is prepared
once for all forests trained on it. IDF weights, labels and trees are always derived from a fit's
own training rows. Only row counts and models are returned to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit

from versewood.concurrency import map_concurrently
from versewood.functions.splits import hash_bucket
from versewood.model.classifier import Classifier
from versewood.operators.evaluation import accuracy
from versewood.operators.training import cached_term_counts, tasks_to_fit, training_set
from versewood.settings import (
    DEFAULT_SETTINGS,
    LABEL_COLUMN,
    TEXT_COLUMN,
    TRAIN_PERCENT,
    Settings,
)

_SLOT = "_slot"
_MAX_CONCURRENT_FITS = 8

# Batch scoring is only worth extracting the forest from MLlib for many rows and small trees.
_BATCHED_ROWS_PER_NODE = 10
_BATCHED_NODES_PER_TREE = 512


@dataclass(frozen=True)
class Trial:
    """The settings and train/test row predicates for a single fit."""

    settings: Settings
    trains_on: Column
    tests_on: Column
    also_score_training_rows: bool = False


@dataclass(frozen=True)
class TrialResult:
    """The result of a trial. Has no model or scores if the training set is empty."""

    settings: Settings
    train_rows: int
    test_rows: int
    model: Classifier | None = None
    correct: int = 0
    accuracy: float | None = None
    train_accuracy: float | None = None


def run_trials(
    counts_df: DataFrame,
    trials: Sequence[Trial],
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
) -> list[TrialResult]:
    """Fit and evaluate each trial on the output of ``cached_term_counts``.

    Fits run concurrently as far as cluster capacity allows, and sequentially otherwise. Maximum
    concurrency is used if the largest fit has at least as many training rows as the rest combined.
    """
    sized_trials = list(zip(trials, _count_trial_rows(counts_df, trials)))

    def run_trial(sized_trial: tuple[Trial, Sequence[int]]) -> TrialResult:
        trial, sizes = sized_trial
        with _prepare_trial(counts_df, trial, sizes, text, label) as fit_and_evaluate:
            return fit_and_evaluate(trial.settings)

    concurrency = min(
        _choose_fit_concurrency(counts_df, n, trial.settings)
        for trial, (n, _) in sized_trials
    )
    *other_sizes, max_size = sorted(n for _, (n, _) in sized_trials)
    if sum(other_sizes) <= max_size:
        concurrency = _MAX_CONCURRENT_FITS
    return map_concurrently(
        counts_df.sparkSession, run_trial, sized_trials, concurrency
    )


def _count_trial_rows(
    counts_df: DataFrame, trials: Sequence[Trial]
) -> list[Sequence[int]]:
    """Return the training and test row counts for each trial."""
    size_exprs = (array(count_if(t.trains_on), count_if(t.tests_on)) for t in trials)
    return counts_df.agg(array(*size_exprs)).first()[0]


def _choose_fit_concurrency(
    counts_df: DataFrame, train_rows: int, settings: Settings
) -> int:
    cores = counts_df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(1, cores // tasks_to_fit(train_rows, settings)), _MAX_CONCURRENT_FITS
    )


@contextmanager
def _prepare_trial(
    counts_df: DataFrame, trial: Trial, sizes: Sequence[int], text: str, label: str
) -> Iterator[Callable[[Settings], TrialResult]]:
    """Yield a reusable function that fits and evaluates a forest on the trial's split."""
    if not sizes[0]:
        yield lambda settings: TrialResult(settings, *sizes)
        return

    train_rows, test_rows = sizes
    is_scored_train = trial.trains_on if trial.also_score_training_rows else lit(False)
    scored_train_rows = train_rows if trial.also_score_training_rows else 0
    split_flags = trial.tests_on.alias("is_test"), is_scored_train.alias("is_seen")

    def fit_and_evaluate(settings: Settings) -> TrialResult:
        model = fit_forest(settings)
        in_batches = _should_score_in_batches(model, test_rows + scored_train_rows)
        scored_df = model.score_counts(
            counts_df.filter(trial.tests_on | is_scored_train), in_batches
        )
        split_metrics = accuracy(scored_df, *split_flags, label=label).collect()
        test_correct = sum(row.correct for row in split_metrics if row.is_test)
        train_correct = sum(row.correct for row in split_metrics if row.is_seen)
        accuracies = _accuracy(test_correct, test_rows), _accuracy(
            train_correct, scored_train_rows
        )
        return TrialResult(settings, *sizes, model, test_correct, *accuracies)

    train_df = counts_df.filter(trial.trains_on)
    with training_set(
        train_df, text, label, trial.settings, is_cached=True
    ) as fit_forest:
        yield fit_and_evaluate


def _should_score_in_batches(model: Classifier, num_rows: int) -> bool:
    max_nodes = min(
        num_rows / _BATCHED_ROWS_PER_NODE, model.num_trees * _BATCHED_NODES_PER_TREE
    )
    return model.forest.totalNumNodes <= max_nodes


def _accuracy(correct: int, total: int) -> float | None:
    return correct / total if total else None


@contextmanager
def _prepare_holdout_runner(
    songs: DataFrame, text: str, label: str, settings: Settings
) -> Iterator[Callable[[Sequence[Settings]], list[TrialResult]]]:
    """Yield a function that evaluates forest settings concurrently on one split keyed by text."""
    trial = _build_holdout_trial(settings)
    with cached_term_counts(
        _assign_slots(songs, text, label, text), text, settings
    ) as counts_df:
        (sizes,) = _count_trial_rows(counts_df, [trial])
        concurrency = _choose_fit_concurrency(counts_df, sizes[0], settings)
        with _prepare_trial(counts_df, trial, sizes, text, label) as fit_and_evaluate:
            yield lambda variants: map_concurrently(
                songs.sparkSession, fit_and_evaluate, variants, concurrency
            )


def _assign_slots(
    songs: DataFrame, text: str, label: str, key: str, num_slots: int = 100
) -> DataFrame:
    return songs.select(text, label, hash_bucket(key, num_slots).alias(_SLOT))


def _build_holdout_trial(settings: Settings) -> Trial:
    return Trial(settings, col(_SLOT) < TRAIN_PERCENT, col(_SLOT) >= TRAIN_PERCENT)


def cross_validate(
    songs: DataFrame,
    group_key: str,
    folds: int = 5,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[TrialResult]:
    """Run grouped k-fold cross-validation. Rows with the same ``group_key`` value share a fold."""
    trials = [
        Trial(settings, col(_SLOT) != fold, col(_SLOT) == fold) for fold in range(folds)
    ]
    with cached_term_counts(
        _assign_slots(songs, text, label, group_key, folds), text, settings
    ) as counts_df:
        return run_trials(counts_df, trials, text, label)


def learning_curve(
    songs: DataFrame,
    train_percents: Sequence[int],
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[TrialResult]:
    """Train on nested subsets of the songs, sized in percent, and evaluate on one holdout set."""
    if max(train_percents) > TRAIN_PERCENT:
        raise ValueError(
            f"Beyond {TRAIN_PERCENT} percent, training would include test songs"
        )
    holdout = replace(_build_holdout_trial(settings), also_score_training_rows=True)
    trials = [
        replace(holdout, trains_on=col(_SLOT) < percent) for percent in train_percents
    ]
    with cached_term_counts(
        _assign_slots(songs, text, label, text), text, settings
    ) as counts_df:
        return run_trials(counts_df, trials, text, label)


def grid_search_sizes(
    songs: DataFrame,
    bucket_counts: Sequence[int],
    tree_counts: Sequence[int],
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[TrialResult]:
    """Evaluate every combination of bucket count and tree count on the same holdout set."""
    results = []
    for num_buckets in bucket_counts:
        bucket_settings = replace(settings, num_buckets=num_buckets)
        with _prepare_holdout_runner(
            songs, text, label, bucket_settings
        ) as run_variants:
            results += run_variants(
                [replace(bucket_settings, num_trees=n) for n in tree_counts]
            )
    return results


def search_depths(
    songs: DataFrame,
    depths: Sequence[int],
    min_gain: float = 0.01,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[TrialResult]:
    """Evaluate depths in order, stopping early once accuracy improves by less than ``min_gain``."""
    variants = [replace(settings, max_depth=depth) for depth in depths]
    with _prepare_holdout_runner(songs, text, label, settings) as run_variants:
        results = run_variants(variants[:2])
        for variant in variants[2:]:
            if _accuracy_gain(*results[-2:]) < min_gain:
                break
            results += run_variants([variant])
    return results


def _accuracy_gain(previous: TrialResult, current: TrialResult) -> float:
    """Compute the gain from counts, since subtracting float accuracies can slightly understate it."""
    return (
        (current.correct - previous.correct) / current.test_rows
        if current.test_rows
        else 0.0
    )


def best(results: Sequence[TrialResult]) -> TrialResult:
    """Return the most accurate result. Ties go to fewer trees, then fewer buckets, then lower depth."""

    def sort_key(result: TrialResult) -> tuple:
        settings = result.settings
        return (
            -(result.accuracy or 0),
            settings.num_trees,
            settings.num_buckets,
            settings.max_depth,
        )

    return min(results, key=sort_key)
