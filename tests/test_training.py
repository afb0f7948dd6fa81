from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests import toy_songs
from tests.comparison import assert_rows_equal
from tests.toy_songs import FAST_SETTINGS
from versewood import Classifier, fit
from versewood.errors import TrainingDataError
from versewood.model.stages import build_pipeline
from versewood.operators import experiments
from versewood.operators.evaluation import accuracy
from versewood.operators.training import arrange_by_content, cached_term_counts
from versewood.plans import inputs
from versewood.sources.small import create_small_dataframe


def test_forest_generalizes_to_unseen_songs(spark, toy_model):
    test_df = toy_songs.songs(spark, toy_songs.generate_song_rows(seed=2))
    assert toy_model.labels == ["rock", "pop", "error"]
    assert accuracy(toy_model.score(test_df)).first().accuracy > 0.9


def test_model_does_not_depend_on_order_or_partitioning(spark, toy_model):
    shuffled_df = toy_songs.songs(
        spark, toy_songs.generate_song_rows()[::-1]
    ).repartition(3)
    assert fit(shuffled_df, settings=FAST_SETTINGS).trees(spark) == toy_model.trees(
        spark
    )
    assert fit(shuffled_df, settings=replace(FAST_SETTINGS, seed=1)).trees(
        spark
    ) != toy_model.trees(spark)


def test_skewed_duplicates_are_preserved_and_evenly_partitioned(spark):
    rows = [("hit",)] * 8003 + [("twice",)] * 2 + [(f"song {n}",) for n in range(100)]
    partitioned_df = arrange_by_content(
        create_small_dataframe(spark, rows, "lyrics string"), 8, first_by="lyrics"
    )
    assert_rows_equal(partitioned_df, rows)
    hot_key_df = partitioned_df.withColumn("task", spark_partition_id()).filter(
        "lyrics = 'hit'"
    )
    assert (
        sorted(n for _, n in hot_key_df.groupBy("task").count().collect())
        == [1000] * 5 + [1001] * 3
    )


def test_fit_does_not_unpersist_cache_of_overlapping_fit(spark, capsys):
    songs = toy_songs.songs(spark)
    with cached_term_counts(songs) as cached_df:
        with cached_term_counts(songs):
            pass
        cached_df.filter("genre = 'pop'").explain()
        assert "InMemoryTableScan" in capsys.readouterr().out
    cached_df.filter("genre = 'pop'").explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out


def test_fit_handles_texts_without_terms_and_single_label(spark):
    df = create_small_dataframe(
        spark, [(" ", 5), ("夜", 5), ("the", 5)], "features string, label int"
    )
    model = fit(df, "features", "label", replace(FAST_SETTINGS, num_trees=100))
    assert model.num_votes < model.num_trees
    assert_rows_equal(
        model.score(df, "features").select("distribution"), [({"5": 1.0},)] * 3
    )


def test_fitting_pipeline_directly_learns_same_idf_and_labels(spark, toy_model):
    model = Classifier(
        build_pipeline("lyrics", "genre", FAST_SETTINGS).fit(toy_songs.songs(spark))
    )
    assert model.counts_like(toy_model)
    assert (model.idf(), model.labels) == (toy_model.idf(), toy_model.labels)


def test_fit_rejects_empty_input_and_missing_labels(spark):
    with pytest.raises(TrainingDataError, match="no rows"):
        fit(toy_songs.songs(spark, []), settings=FAST_SETTINGS)
    unlabelled = [("A", "T", "1999", genre, "la") for genre in ("pop", None, "")]
    with pytest.raises(TrainingDataError, match="2 training rows have no genre"):
        fit(toy_songs.songs(spark, unlabelled), settings=FAST_SETTINGS)


def test_label_balancing_equalizes_class_weights_at_root_nodes(spark):
    settings = replace(FAST_SETTINGS, balance_labels=True, num_trees=40, max_depth=1)
    roots = [
        tree[0] for tree in fit(toy_songs.songs(spark), settings=settings).trees(spark)
    ]
    mean_shares = [
        sum(shares) / len(roots) for shares in zip(*(root.shares for root in roots))
    ]
    assert mean_shares == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0], abs=0.03)


def test_fold_with_empty_train_or_test_set_has_no_accuracy(spark):
    null_artist_df = toy_songs.songs(spark).withColumn(
        "artist_name", lit(None).cast("string")
    )
    results = experiments.cross_validate(
        null_artist_df, "artist_name", folds=2, settings=FAST_SETTINGS
    )
    fold_metrics = [(r.train_rows, r.test_rows, r.accuracy) for r in results]
    assert_rows_equal(fold_metrics, [(120, 0, None), (0, 120, None)])


def test_depth_search_stops_early_when_accuracy_plateaus(spark):
    results = experiments.search_depths(
        toy_songs.songs(spark), [0, 8, 9, 10], settings=FAST_SETTINGS
    )
    assert [result.settings.max_depth for result in results] == [0, 8, 9]
    assert experiments.best(results).settings.max_depth == 8


def test_grid_search_prepares_training_data_once_per_bucket_count(spark, monkeypatch):
    arrange_spy = Mock(wraps=arrange_by_content)
    monkeypatch.setattr("versewood.operators.training.arrange_by_content", arrange_spy)
    songs = toy_songs.songs(spark)
    results = experiments.grid_search_sizes(
        songs, [32, 64], [2, 8], settings=FAST_SETTINGS
    )
    assert (len(results), arrange_spy.call_count) == (4, 2)
    standalone_model = fit(inputs.holdout(songs)[0], settings=FAST_SETTINGS)
    assert results[-1].model.trees(spark) == standalone_model.trees(spark)


def test_best_trial_breaks_accuracy_ties_by_smallest_model():
    def make_trial(num_trees, num_buckets, trial_accuracy):
        settings = replace(FAST_SETTINGS, num_trees=num_trees, num_buckets=num_buckets)
        return experiments.TrialResult(settings, 10, 10, accuracy=trial_accuracy)

    trials = [
        make_trial(5, 16, 0.8),
        make_trial(20, 16, 0.9),
        make_trial(10, 64, 0.9),
        make_trial(10, 32, 0.9),
    ]
    assert experiments.best(trials) is trials[-1]


def test_learning_curve_rejects_training_sizes_that_overlap_holdout(spark):
    with pytest.raises(ValueError, match="test songs"):
        experiments.learning_curve(
            toy_songs.songs(spark), [40, 90], settings=FAST_SETTINGS
        )
