"""Classifier training queries. Unless noted, the train/test split is keyed on lyrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, to_json, zeroifnull

from versewood.jobs import training as jobs
from versewood.jobs.classification import write_distributions
from versewood.jobs.publishing import export_model
from versewood.model.store import load_model, save_model
from versewood.model.trees import read_nodes
from versewood.operators import experiments
from versewood.operators.answers import predict
from versewood.operators.corpus import filter_usable
from versewood.operators.evaluation import accuracy
from versewood.operators.inspection import build_node_table
from versewood.operators.labels import build_label_dictionary, with_balancing_weight
from versewood.operators.sampling import split_train_test, with_keyed_split
from versewood.operators.training import fit
from versewood.plans import inputs
from versewood.settings import Settings
from versewood.sources.csv_files import write_corpus
from versewood.sources.files import new_work_dir
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import read_table
from versewood.sources.versions import VersionedOutput


def train_evaluate_save(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the corpus, train and evaluate on a random 80/20 split, and save the model."""
    folder = folder or new_work_dir(spark, "training")
    write_corpus(inputs.corpus(spark, data_dir, spread=True), f"{folder}/corpus")
    report = jobs.train(spark, f"{folder}/corpus", f"{folder}/model")
    return create_small_dataframe(
        spark,
        [astuple(report)],
        "corpus_rows bigint, genre_values bigint, unusable_rows bigint, train_rows bigint, "
        "test_rows bigint, accuracy double",
    )


def train_then_classify(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then write the class probabilities for each request."""
    folder = folder or new_work_dir(spark, "training")
    train_df, _ = inputs.holdout(inputs.songs(spark, data_dir))
    save_model(spark, fit(train_df), f"{folder}/model")
    model = load_model(spark, f"{folder}/model")
    return write_distributions(
        model, inputs.requests(spark, data_dir), f"{folder}/results"
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return the predicted genre and confidence per held-out catalog song."""
    return predict_held_out(
        inputs.catalog(spark, data_dir), "song_id", "lyrics", "genre"
    )


def mood_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the mood label and predict the mood code of each held-out catalog song."""
    return predict_held_out(
        inputs.catalog(spark, data_dir), "song_id", "lyrics", "mood"
    )


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents table and predict the language of each held-out document."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    return predict_held_out(documents_df, "doc_id", "text", "lang")


def predict_held_out(df: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """Split the usable rows by text, fit on the training set and predict on the test set."""
    train_df, test_df = split_train_test(
        with_keyed_split(filter_usable(df, text, label), text)
    )
    return predict(fit(train_df, text, label), test_df, key, text, label)


def fitted_forest_nodes(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Fit and save a forest on all labelled catalog songs, and return its nodes."""
    model = fit(filter_usable(inputs.catalog(spark, data_dir)))
    version = save_model(spark, model, folder or new_work_dir(spark, "model"))
    nodes_df = read_nodes(spark, f"{version.path}/stages/*_{model.forest.uid}")
    return build_node_table(nodes_df, model.labels)


def export_model_tables(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Train a forest, export it to two tables as model 'exported', and return their contents.

    The result has one row per genre, IDF weight and node; ``part`` identifies the row type.
    """
    train_df, test_df = inputs.holdout(inputs.songs(spark, data_dir))
    tables = export_model(
        fit(train_df), "exported", folder or new_work_dir(spark, "export"), test_df
    )
    genres_df, idf_df = (
        tables.saved_models.select(
            lit(part).alias("part"),
            lit(None).cast("long").alias("tree_no"),
            posexplode(column).alias("position", part),
        )
        for part, column in (("genre", "genres"), ("idf", "idf"))
    )
    nodes_df = (
        tables.model_nodes.drop("model_name")
        .withColumns({"part": lit("node"), "class_counts": to_json("class_counts")})
        .withColumnRenamed("node_no", "position")
    )
    metadata_df = genres_df.unionByName(idf_df, allowMissingColumns=True)
    return metadata_df.unionByName(nodes_df, allowMissingColumns=True)


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy from five-fold cross-validation grouped by artist."""
    trials = experiments.cross_validate(
        inputs.songs(spark, data_dir), "artist_name", folds=5
    )
    return create_small_dataframe(
        spark,
        [
            (fold, t.train_rows, t.test_rows, t.accuracy)
            for fold, t in enumerate(trials)
        ],
        "fold int, train_rows bigint, test_rows bigint, accuracy double",
    )


def forest_parameter_search(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Grid-search bucket and tree counts, save the best model and return holdout accuracies."""
    songs_df = filter_usable(inputs.catalog(spark, data_dir))
    trials = experiments.grid_search_sizes(
        songs_df, bucket_counts=(2000, 10000), tree_counts=(20, 100)
    )
    return _save_best_model(spark, trials, folder, varied=("num_buckets", "num_trees"))


def tune_tree_depth(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Tune tree depth with early stopping, save the best model and return holdout accuracies."""
    songs_df = filter_usable(inputs.catalog(spark, data_dir))
    trials = experiments.search_depths(songs_df, depths=(5, 8, 11, 14), min_gain=0.01)
    return _save_best_model(spark, trials, folder, varied=("max_depth",))


def _save_best_model(
    spark: SparkSession,
    trials: Sequence[experiments.TrialResult],
    folder: str | None,
    varied: Sequence[str],
) -> DataFrame:
    """Save the best model and return each trial's metrics and ``varied`` hyperparameters."""
    best_trial = experiments.best(trials)
    if best_trial.model:
        save_model(spark, best_trial.model, folder or new_work_dir(spark, "model"))
    rows = [
        [getattr(t.settings, name) for name in varied]
        + [t.train_rows, t.test_rows, t.accuracy, t is best_trial]
        for t in trials
    ]
    params_schema = ", ".join(f"{name} int" for name in varied)
    metrics_schema = (
        "train_rows bigint, test_rows bigint, accuracy double, chosen boolean"
    )
    return create_small_dataframe(spark, rows, f"{params_schema}, {metrics_schema}")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test accuracy after training on 10, 20, 40 and 80% of the catalog."""
    percents = (10, 20, 40, 80)
    trials = experiments.learning_curve(
        filter_usable(inputs.catalog(spark, data_dir)), percents
    )
    return create_small_dataframe(
        spark,
        [
            (percent, t.train_rows, t.test_rows, t.train_accuracy, t.accuracy)
            for percent, t in zip(percents, trials)
        ],
        "slot_limit int, train_rows bigint, test_rows bigint, train_accuracy double, "
        "test_accuracy double",
    )


def balanced_genre_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with balanced class weights and return recall per genre."""
    train_df, test_df = inputs.holdout(filter_usable(inputs.catalog(spark, data_dir)))
    model = fit(train_df, settings=Settings(balance_labels=True))
    weights_df = with_balancing_weight(build_label_dictionary(train_df))
    return weights_df.join(
        accuracy(model.score(test_df), "genre"), "genre", "left"
    ).select(
        "genre",
        "train_rows",
        "weight",
        zeroifnull("songs").alias("test_rows"),
        col("accuracy").alias("recall"),
    )


def cross_source_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the catalog and evaluate it per genre on the contributed songs."""
    sources = inputs.song_sources(spark, data_dir, spread=True)
    train_df = filter_usable(sources["catalog_songs"])
    test_df = filter_usable(sources["contributed_songs"])
    metrics_df = accuracy(fit(train_df).score(test_df), "genre")
    return metrics_df.join(build_label_dictionary(train_df), "genre", "left").select(
        "genre",
        col("songs").alias("test_rows"),
        zeroifnull("train_rows").alias("train_rows"),
        "correct",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Train a candidate and promote it if it beats the serving (initially the shipped) model."""
    folder = folder or new_work_dir(spark, "promotion")
    if VersionedOutput(spark, f"{folder}/serving").latest() is None:
        save_model(spark, inputs.shipped_model(spark, data_dir), f"{folder}/serving")
    songs_df = inputs.songs(spark, data_dir)
    return jobs.retrain_and_promote(
        songs_df, f"{folder}/candidate", f"{folder}/serving"
    )
