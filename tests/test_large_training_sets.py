"""Tests that every training job keeps large training sets sparse. The songs are synthetic."""

from unittest.mock import Mock

import pytest

from tests import toy_songs
from tests.comparison import assert_rows_equal
from tests.toy_songs import WORDS_BY_GENRE, write_csv_file
from versewood import fit, load_model, save_model
from versewood.jobs.classification import write_distributions
from versewood.jobs.publishing import export_model
from versewood.jobs.training import prepare_model
from versewood.model import sparse_forest
from versewood.model.forest import ForestEstimator
from versewood.operators import experiments
from versewood.operators.evaluation import accuracy
from versewood.settings import Settings
from versewood.sources.csv_files import CORPUS_SCHEMA
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import stream_folder
from versewood.streaming import Sink
from versewood.streaming.retraining import retrain_on_arrival
from versewood.streaming.serving import launch_service, read_predictions

NUM_SONGS = 20_000
ALL_FEATURES_SETTINGS = Settings(num_trees=3, feature_subset="all")
REQUEST_SCHEMA = "request_id bigint, lyrics string"


@pytest.fixture(autouse=True)
def no_large_dense_fit(monkeypatch):
    dense_fit = ForestEstimator.fit

    def fit_with_size_check(estimator, df):
        assert (
            df.count() < 0.7 * NUM_SONGS
        ), "many rows were expanded to the full hash width"
        return dense_fit(estimator, df)

    monkeypatch.setattr(ForestEstimator, "fit", fit_with_size_check)


@pytest.fixture(scope="module")
def songs(spark):
    return toy_songs.songs(spark, toy_songs.generate_song_rows(NUM_SONGS))


def test_depth_search_bins_rows_once_for_all_depths(songs, monkeypatch):
    binning_spy = Mock(wraps=sparse_forest.binned_blocks)
    monkeypatch.setattr(sparse_forest, "binned_blocks", binning_spy)
    shallow, deep = experiments.search_depths(
        songs, [1, 5], settings=ALL_FEATURES_SETTINGS
    )
    assert shallow.accuracy < 0.99 < deep.accuracy
    assert binning_spy.call_count == 1


def test_prepared_model_is_reused_after_restart(spark, songs, tmp_path):
    sources = {
        "songs": write_csv_file(
            tmp_path / "songs.csv", toy_songs.generate_song_rows(NUM_SONGS)
        )
    }
    runs = [
        prepare_model(
            spark, sources, f"{tmp_path}/c", f"{tmp_path}/m", ALL_FEATURES_SETTINGS
        )
        for _ in range(2)
    ]
    assert [run.model_action for run in runs] == ["trained", "reused"]
    assert accuracy(runs[1].model.score(songs)).first().accuracy > 0.99


def test_streaming_retraining_uses_all_songs(spark, songs, tmp_path):
    songs.write.parquet(f"{tmp_path}/inbox")
    song_stream = stream_folder(spark, f"{tmp_path}/inbox", CORPUS_SCHEMA)
    sink = Sink.inside(f"{tmp_path}/history")
    retrain_on_arrival(
        song_stream, f"{tmp_path}/model", sink, ALL_FEATURES_SETTINGS
    ).awaitTermination()
    root_weights = [
        tree[0].weight for tree in load_model(spark, f"{tmp_path}/model").trees(spark)
    ]
    assert root_weights == pytest.approx(
        [NUM_SONGS] * ALL_FEATURES_SETTINGS.num_trees, rel=0.03
    )


def test_learning_curve_accuracy_is_consistent_across_dense_and_sparse_training(songs):
    dense, sparse = experiments.learning_curve(
        songs, [10, 80], settings=ALL_FEATURES_SETTINGS
    )
    assert sparse.train_rows + sparse.test_rows == NUM_SONGS
    assert sparse.accuracy == pytest.approx(dense.accuracy, abs=0.005)


def test_reloaded_model_writes_same_distributions_as_fitted_model(
    spark, songs, tmp_path
):
    model = fit(songs, settings=ALL_FEATURES_SETTINGS)
    requests_df = create_small_dataframe(
        spark, [(1, WORDS_BY_GENRE["pop"])], REQUEST_SCHEMA
    )
    save_model(spark, model, f"{tmp_path}/model")
    distributions_df = write_distributions(
        load_model(spark, f"{tmp_path}/model"), requests_df, f"{tmp_path}/a"
    )
    assert_rows_equal(
        distributions_df,
        write_distributions(model, requests_df, f"{tmp_path}/b").collect(),
    )
    assert_rows_equal(
        distributions_df.filter("probability > 0.9").select("genre"), [("pop",)]
    )


def test_exported_nodes_have_consistent_class_counts_and_gains(spark, songs, tmp_path):
    tables = export_model(
        fit(songs, settings=ALL_FEATURES_SETTINGS), "large", str(tmp_path), songs
    )
    for tree in tables.load("large").trees(spark):
        assert len(tree) > 1
        for node in (node for node in tree.values() if not node.is_leaf):
            left = tree[node.left_no]
            right = tree[node.right_no]
            assert node.class_counts == list(
                map(sum, zip(left.class_counts, right.class_counts))
            )
            assert node.class_counts[-1] == 0
            child_impurity = (
                left.weight * left.impurity + right.weight * right.impurity
            ) / node.weight
            assert node.gain == pytest.approx(node.impurity - child_impurity)


def test_launched_service_scores_requests_with_newly_trained_model(
    spark, songs, tmp_path
):
    create_small_dataframe(
        spark, enumerate(WORDS_BY_GENRE.values()), REQUEST_SCHEMA
    ).write.parquet(f"{tmp_path}/inbox")
    request_stream = stream_folder(spark, f"{tmp_path}/inbox", REQUEST_SCHEMA)
    sink = Sink.inside(str(tmp_path))
    service = launch_service(
        {"toy": songs},
        f"{tmp_path}/c",
        f"{tmp_path}/m",
        request_stream,
        sink,
        ALL_FEATURES_SETTINGS,
    )
    service.awaitTermination()
    predictions_df = read_predictions(spark, sink.path).select("request_id", "genre")
    assert_rows_equal(predictions_df, list(enumerate(WORDS_BY_GENRE)))
