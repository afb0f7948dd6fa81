"""Batch jobs that are run again, stopped midway or started on leftovers."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests import toy_songs
from tests.comparison import assert_rows_equal
from tests.toy_songs import FAST_SETTINGS, WORDS_BY_GENRE, write_csv_file
from versewood import fit, load_model, save_model
from versewood.errors import SourceError, TrainingDataError
from versewood.jobs import classification, tagging, training
from versewood.sources.csv_files import write_corpus
from versewood.sources.small import create_small_dataframe
from versewood.sources.versions import VersionedTable


def _get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*")}


def test_training_counts_and_drops_unusable_rows_unless_strict(spark, tmp_path):
    unusable_rows = [
        ("A", "T", "1999", None, "la"),
        ("A", "T", "1999", "ska", ""),
        (None,) * 5,
    ]
    corpus_path = write_csv_file(
        tmp_path / "corpus.csv", toy_songs.generate_song_rows() + unusable_rows
    )
    with pytest.raises(TrainingDataError, match="unusable_rows=3"):
        training.train(
            spark, corpus_path, f"{tmp_path}/model", FAST_SETTINGS, strict=True
        )

    report = training.train(
        spark, corpus_path, f"{tmp_path}/model", FAST_SETTINGS, infer_types=True
    )
    assert (report.corpus_rows, report.genre_values, report.unusable_rows) == (
        123,
        5,
        3,
    )
    assert report.train_rows + report.test_rows == 120 and report.accuracy > 0.9
    assert set(load_model(spark, f"{tmp_path}/model").labels) == set(WORDS_BY_GENRE)


def test_training_is_deterministic_across_file_counts_and_row_orders(spark, tmp_path):
    rows = toy_songs.generate_song_rows() + toy_songs.generate_song_rows(20)
    results = []
    for num_files, song_rows in ((1, rows), (23, rows[::-1])):
        corpus_path = f"{tmp_path}/corpus{num_files}"
        model_path = f"{tmp_path}/model{num_files}"
        write_corpus(
            toy_songs.songs(spark, song_rows).repartition(num_files), corpus_path
        )
        report = training.train(spark, corpus_path, model_path, FAST_SETTINGS)
        results.append((report, load_model(spark, model_path).trees(spark)))
    assert results[0] == results[1]


def test_training_requires_all_corpus_columns(spark, tmp_path):
    corpus_path = write_csv_file(
        tmp_path / "corpus.csv", [("pop", "la")], ["genre", "lyrics"]
    )
    with pytest.raises(SourceError, match="artist_name, track_name, release_date"):
        training.train(spark, corpus_path, f"{tmp_path}/model", FAST_SETTINGS)


def test_prepare_model_rebuilds_partial_outputs_and_reuses_complete_ones(
    spark, toy_model, tmp_path
):
    sources = {
        "songs": write_csv_file(tmp_path / "songs.csv", toy_songs.generate_song_rows())
    }
    corpus_path = tmp_path / "out/corpus"
    model_path = tmp_path / "out/model"
    corpus_path.mkdir(parents=True)
    write_csv_file(corpus_path / "part-0.csv", toy_songs.generate_song_rows(3))
    toy_songs.copy_metadata(
        Path(save_model(spark, toy_model, f"{tmp_path}/other").path), model_path
    )

    first_run = training.prepare_model(
        spark, sources, str(corpus_path), str(model_path), FAST_SETTINGS
    )
    assert (first_run.corpus_action, first_run.model_action) == ("built", "trained")
    mtimes_before = _get_file_mtimes(tmp_path / "out")
    second_run = training.prepare_model(
        spark, sources, str(corpus_path), str(model_path), FAST_SETTINGS
    )
    assert (second_run.corpus_action, second_run.model_action) == ("reused", "reused")
    assert _get_file_mtimes(tmp_path / "out") == mtimes_before


def test_failed_merge_aborts_job_before_training(spark, tmp_path):
    with pytest.raises(SourceError, match="'songs'"):
        training.prepare_model(
            spark, {"songs": f"{tmp_path}/x"}, f"{tmp_path}/c", f"{tmp_path}/m"
        )
    assert not list(tmp_path.iterdir())


def test_candidate_is_promoted_only_if_it_outperforms_current_model(spark, tmp_path):
    songs_df = toy_songs.songs(spark)
    serving_path = f"{tmp_path}/serving"
    save_model(
        spark,
        fit(songs_df, settings=replace(FAST_SETTINGS, max_depth=0, num_trees=1)),
        serving_path,
    )

    def retrain_and_get_serving_models():
        comparison_df = training.retrain_and_promote(
            songs_df, f"{tmp_path}/candidate", serving_path, FAST_SETTINGS
        )
        return [row.model_name for row in comparison_df.collect() if row.serving]

    assert retrain_and_get_serving_models() == ["candidate"]
    assert load_model(spark, serving_path).num_trees == FAST_SETTINGS.num_trees
    mtimes_before = _get_file_mtimes(Path(serving_path))
    assert retrain_and_get_serving_models() == ["current"]
    assert _get_file_mtimes(Path(serving_path)) == mtimes_before


def test_tagging_preserves_rows_and_columns_and_is_idempotent(
    spark, toy_model, tmp_path
):
    rows = [
        (1, "ska", WORDS_BY_GENRE["pop"], 1),
        (2, "", WORDS_BY_GENRE["pop"], 2),
        (3, None, "", None),
    ]
    catalog_df = create_small_dataframe(
        spark, rows, "song_id bigint, genre string, lyrics string, mood int"
    )
    tagging.write_catalog(catalog_df, str(tmp_path))
    tagging.fill_missing_genres(spark, toy_model, str(tmp_path))
    tagged_df = tagging.read_catalog(spark, str(tmp_path))
    assert_rows_equal(
        tagged_df.withColumn("probability", col("probability") > 0.5),
        [
            (*rows[0], "given", None),
            (2, "pop", WORDS_BY_GENRE["pop"], 2, "predicted", True),
            (*rows[2], "none", None),
        ],
    )
    tagging.fill_missing_genres(spark, toy_model, str(tmp_path))
    assert_rows_equal(tagging.read_catalog(spark, str(tmp_path)), tagged_df.collect())


def test_interrupted_upsert_completes_on_retry(spark, toy_model, shipped, tmp_path):
    path = str(tmp_path)
    lyrics = [
        WORDS_BY_GENRE["rock"],
        WORDS_BY_GENRE["error"],
        WORDS_BY_GENRE["pop"],
        None,
    ]
    requests_df = create_small_dataframe(
        spark, enumerate(lyrics), "request_id bigint, lyrics string"
    )
    initial_df = requests_df.filter("request_id < 2")
    updates_df = requests_df.filter("request_id > 0")
    initial_rows = sorted(
        classification.upsert_predictions(shipped, "old", initial_df, path).collect()
    )

    failing_expr = expr(
        "if(request_id < 2, request_id, raise_error('made-up failure'))"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        failing_df = updates_df.repartition(2).withColumn("request_id", failing_expr)
        classification.upsert_predictions(toy_model, "new", failing_df, path)
    assert_rows_equal(VersionedTable(spark, path).read(), initial_rows)

    merged_df = classification.upsert_predictions(toy_model, "new", updates_df, path)
    assert_rows_equal(
        merged_df.select(
            "request_id", "genre", "earlier_genre", "earlier_probability", "outcome"
        ),
        [
            (0, initial_rows[0].genre, None, None, "inserted"),
            (1, "error", initial_rows[1].genre, initial_rows[1].probability, "changed"),
            (2, "pop", None, None, "inserted"),
        ],
    )
    assert_rows_equal(
        classification.upsert_predictions(toy_model, "new", updates_df, path),
        merged_df.collect(),
    )
