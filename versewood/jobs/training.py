"""Jobs that train, evaluate, save and promote a classifier."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versewood.errors import ModelLoadError
from versewood.functions.text import empty_to_null, is_present
from versewood.jobs.corpus import build_corpus
from versewood.model.classifier import Classifier
from versewood.model.store import load_model, save_model
from versewood.operators import corpus as corpus_ops
from versewood.operators.evaluation import accuracy, compare_models
from versewood.operators.sampling import (
    count_split_sizes,
    split_train_test,
    with_keyed_split,
    with_random_split,
)
from versewood.operators.training import cached_term_counts, fit, fit_from_term_counts
from versewood.settings import DEFAULT_SETTINGS, LABEL_COLUMN, TEXT_COLUMN, Settings
from versewood.sources.csv_files import find_corpus, read_corpus
from versewood.sources.small import collect_at_most, create_small_dataframe

logger = logging.getLogger(__name__)

BUILT = "built"
TRAINED = "trained"
REUSED = "reused"

CANDIDATE = "candidate"
INCUMBENT = "current"


@dataclass(frozen=True)
class TrainingReport:
    """Metrics for one training run. ``accuracy`` is None if the test set is empty."""

    corpus_rows: int
    genre_values: int
    unusable_rows: int
    train_rows: int
    test_rows: int
    accuracy: float | None


@dataclass(frozen=True)
class PreparationResult:
    """The actions taken by :func:`prepare_model` and the resulting saved model."""

    corpus_action: str
    model_action: str
    model: Classifier


def train(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
    infer_types: bool = False,
) -> TrainingReport:
    """Read the CSV corpus at ``corpus_path`` and run :func:`train_on_corpus` on it.

    Columns are read as strings by default. Schema inference requires an extra pass over the files.
    """
    corpus = read_corpus(spark, corpus_path, infer_types=infer_types)
    return train_on_corpus(corpus, model_path, settings, strict)


def train_on_corpus(
    corpus: DataFrame,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> TrainingReport:
    """Train and evaluate a model on a random 80/20 split, then save it without refitting.

    Rows without a genre or lyrics are counted and dropped; with ``strict`` they fail the job.
    The split and model are deterministic for the same rows, regardless of file layout or cluster.
    """
    corpus_ops.require_columns("corpus", corpus)
    if strict:
        corpus_ops.require_ready({"corpus": corpus})
    split_df = with_random_split(
        corpus.select(TEXT_COLUMN, LABEL_COLUMN), seed=settings.seed
    )
    flagged_df = split_df.withColumn("has_text", is_present(TEXT_COLUMN))
    with cached_term_counts(flagged_df, TEXT_COLUMN, settings) as term_counts_df:
        genre_counts_df = term_counts_df.groupBy(
            empty_to_null(col(LABEL_COLUMN).cast("string"))
        ).count()
        genre_counts = dict(
            collect_at_most(
                genre_counts_df, settings.max_labels + 1, f"values of {LABEL_COLUMN}"
            )
        )
        genre_names = ", ".join(sorted(filter(None, genre_counts)))
        logger.info(
            "The corpus has %d genre values: %s", len(genre_counts), genre_names
        )
        usable_df = term_counts_df.filter(col("has_text") & is_present(LABEL_COLUMN))
        train_rows, test_rows, _ = count_split_sizes(usable_df).first()
        corpus_rows = sum(genre_counts.values())
        unusable_rows = corpus_rows - train_rows - test_rows
        logger.info(
            "%d training rows, %d test rows, %d unusable",
            train_rows,
            test_rows,
            unusable_rows,
        )

        train_df, test_df = split_train_test(usable_df)
        model = fit_from_term_counts(train_df, settings=settings)
        test_accuracy = accuracy(model.score_counts(test_df)).first().accuracy
        logger.info("Accuracy on the test rows: %s", test_accuracy)
    save_model(corpus.sparkSession, model, model_path)
    return TrainingReport(
        corpus_rows,
        len(genre_counts),
        unusable_rows,
        train_rows,
        test_rows,
        test_accuracy,
    )


def ensure_corpus(
    spark: SparkSession, sources: Mapping[str, str], corpus_path: str
) -> str:
    """Build the corpus unless a complete one already exists. Returns 'built' or 'reused'."""
    if find_corpus(spark, corpus_path):
        logger.info("Reusing the corpus at %s", corpus_path)
        return REUSED
    build_corpus(spark, sources, corpus_path)
    return BUILT


def ensure_model(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[str, Classifier]:
    """Load the saved model, training a new one if loading fails.

    Returns the action ('trained' or 'reused') and the model as loaded from storage.
    """
    try:
        model = load_model(spark, model_path)
    except ModelLoadError as exc:
        logger.info("%s; training a new one", exc)
    else:
        logger.info("Reusing the model at %s", model_path)
        return REUSED, model
    train(spark, corpus_path, model_path, settings)
    return TRAINED, load_model(spark, model_path)


def prepare_model(
    spark: SparkSession,
    sources: Mapping[str, str],
    corpus_path: str,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    before_training: Callable[[str], None] | None = None,
) -> PreparationResult:
    """Run the pipeline from CSV sources to a saved model, skipping steps that already completed.

    An existing path is not sufficient: a corpus is reused only if it is marked complete, and a
    model only if it loads. If merging the sources fails, the job fails before training starts.

    The ``before_training`` hook is called with the corpus action once the corpus is complete. It
    can raise to abort the job, for example if the corpus fails the caller's validation.
    """
    corpus_action = ensure_corpus(spark, sources, corpus_path)
    if before_training:
        before_training(corpus_action)
    return PreparationResult(
        corpus_action, *ensure_model(spark, corpus_path, model_path, settings)
    )


def retrain_and_promote(
    songs: DataFrame,
    candidate_path: str,
    serving_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a candidate model, and promote it if it outperforms the serving model.

    Both are evaluated on the same held-out songs, and a tie keeps the current model. The serving
    path always holds a loadable model. Returns one row for 'candidate' and one for 'current'.
    """
    spark = songs.sparkSession
    incumbent = load_model(spark, serving_path)
    train_df, test_df = split_train_test(with_keyed_split(songs, TEXT_COLUMN))
    candidate = fit(train_df, settings=settings)
    save_model(spark, candidate, candidate_path)

    comparison_df = compare_models(
        test_df, {CANDIDATE: candidate, INCUMBENT: incumbent}
    )
    results = {row.model_name: row for row in comparison_df.collect()}
    best_model_name = (
        CANDIDATE
        if results[CANDIDATE].correct > results[INCUMBENT].correct
        else INCUMBENT
    )
    if best_model_name == CANDIDATE:
        save_model(spark, candidate, serving_path)
    logger.info("The %s model serves", best_model_name)
    return create_small_dataframe(
        spark,
        [
            (name, row.songs, row.accuracy, name == best_model_name)
            for name, row in results.items()
        ],
        "model_name string, test_rows bigint, accuracy double, serving boolean",
    )
