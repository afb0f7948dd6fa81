"""Tests that full-table jobs use batched term counting with identical results. Songs are synthetic."""

from unittest.mock import patch

from pyspark.ml.feature import RegexTokenizer

from tests import toy_songs
from tests.comparison import assert_rows_equal
from versewood.jobs.classification import write_distributions
from versewood.jobs.publishing import export_model
from versewood.model import classifier
from versewood.model.store import load_model
from versewood.operators import answers
from versewood.operators.evaluation import accuracy
from versewood.operators.experiments import learning_curve
from versewood.plans import inputs
from versewood.sources.csv_files import CORPUS_SCHEMA
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import stream_folder
from versewood.streaming import Sink
from versewood.streaming.retraining import retrain_on_arrival
from versewood.streaming.serving import launch_service, read_predictions


def forbid_unbatched_tokenization():
    error = AssertionError("texts were tokenized one by one")
    return patch.object(RegexTokenizer, "transform", side_effect=error)


def test_streaming_retraining_matches_direct_fit(spark, toy_model, tmp_path):
    toy_songs.songs(spark).write.parquet(f"{tmp_path}/inbox")
    stream_df = stream_folder(spark, f"{tmp_path}/inbox", CORPUS_SCHEMA)
    sink = Sink.inside(f"{tmp_path}/history")
    with forbid_unbatched_tokenization():
        retrain_on_arrival(
            stream_df, f"{tmp_path}/model", sink, toy_songs.FAST_SETTINGS
        ).awaitTermination()
    assert load_model(spark, f"{tmp_path}/model").trees(spark) == toy_model.trees(spark)


def test_learning_curve_accuracies_match_unbatched_scoring(spark):
    songs_df = toy_songs.songs(spark)
    with forbid_unbatched_tokenization():
        (result,) = learning_curve(songs_df, [80], settings=toy_songs.FAST_SETTINGS)
    expected = [
        accuracy(result.model.score(split_df)).first().accuracy
        for split_df in inputs.holdout(songs_df)
    ]
    assert [result.train_accuracy, result.accuracy] == expected


def create_requests_df(spark):
    texts = [None, "", " ", *toy_songs.WORDS_BY_GENRE.values()]
    return create_small_dataframe(
        spark, enumerate(texts), "request_id bigint, lyrics string"
    )


def test_stored_distributions_match_unbatched_scoring(spark, toy_model, tmp_path):
    requests_df = create_requests_df(spark)
    with forbid_unbatched_tokenization():
        stored_df = write_distributions(toy_model, requests_df, str(tmp_path))
    expected_df = answers.explode_distribution(
        answers.score_requests(toy_model, requests_df), "request_id"
    )
    assert_rows_equal(stored_df, expected_df.collect())


def test_export_counts_test_set_terms_once_for_both_models(spark, toy_model, tmp_path):
    count_patch = patch.object(
        classifier, "count_in_batches", wraps=classifier.count_in_batches
    )
    with forbid_unbatched_tokenization(), count_patch as count_spy:
        export_model(toy_model, "toy", str(tmp_path), toy_songs.songs(spark))
    assert count_spy.call_count == 1


def test_service_predictions_match_unbatched_scoring(spark, tmp_path):
    requests_df = create_requests_df(spark)
    sink = Sink.inside(f"{tmp_path}/answers")
    requests_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = stream_folder(spark, f"{tmp_path}/inbox", requests_df.schema.toDDL())
    sources = {"toy": toy_songs.songs(spark)}
    paths = (f"{tmp_path}/corpus", f"{tmp_path}/model")
    with forbid_unbatched_tokenization():
        launch_service(
            sources, *paths, stream_df, sink, toy_songs.FAST_SETTINGS
        ).awaitTermination()
    predictions_df = read_predictions(spark, sink.path).drop("answered_by")
    expected_df = answers.score_requests(load_model(spark, paths[1]), requests_df)
    assert_rows_equal(
        predictions_df, expected_df.select(predictions_df.columns).collect()
    )
