import logging

import pytest

from tests import toy_songs
from tests.comparison import assert_rows_equal
from tests.toy_songs import write_csv_file
from versewood.errors import SourceError, TrainingDataError
from versewood.jobs.corpus import build_corpus, convert_corpus
from versewood.operators import corpus
from versewood.plans.corpus import training_readiness
from versewood.settings import CORPUS_COLUMNS
from versewood.sources.csv_files import find_corpus, read_corpus, write_corpus
from versewood.sources.small import create_small_dataframe
from versewood.sources.versions import VersionedTable

# Synthetic song records.
SONG = ("NA", "0047", "1999", "pop", 'La,\n"la"')
OTHER_SONG = ("B", "None", "2001-05-03", "rock", None)
NULL_ROW = (None,) * 5


def test_merge_unions_by_name_and_casts_conflicting_types_to_string(spark):
    first_df = create_small_dataframe(
        spark, [(1999, 1, "extra")], "year int, mood int, notes string"
    )
    second_df = create_small_dataframe(
        spark, [(2, "2001-05-03")] * 2, "mood int, year string"
    )
    merged_df = corpus.merge_sources(
        {"first": first_df, "second": second_df}, ["year", "mood"]
    )
    assert merged_df.dtypes == [("year", "string"), ("mood", "int")]
    assert_rows_equal(merged_df, [("1999", 1), ("2001-05-03", 2), ("2001-05-03", 2)])


def test_build_corpus_keeps_all_rows_and_overwrites_previous_output(
    spark, tmp_path, caplog
):
    reordered_rows = [(*row[::-1], "extra") for row in (SONG, OTHER_SONG)]
    header = [*CORPUS_COLUMNS[::-1], "notes"]
    sources = {
        "large": write_csv_file(tmp_path / "large.csv", [SONG, NULL_ROW]),
        "small": write_csv_file(tmp_path / "small.csv", reordered_rows, header),
    }
    build_corpus(spark, {"large": sources["large"]}, f"{tmp_path}/corpus")
    with caplog.at_level(logging.INFO, "versewood"):
        result = build_corpus(spark, sources, f"{tmp_path}/corpus")

    stored_df = read_corpus(spark, f"{tmp_path}/corpus")
    assert stored_df.columns == list(CORPUS_COLUMNS)
    assert_rows_equal(stored_df, [SONG, NULL_ROW, SONG, OTHER_SONG])
    assert (result.rows, result.genre_counts.collect()) == (
        4,
        [("pop", 2), ("rock", 1)],
    )
    assert "Genre 'pop': 2 songs" in caplog.text and "4 rows" in caplog.text


def test_missing_source_or_columns_raise_error_with_source_name(spark, tmp_path):
    valid_path = write_csv_file(tmp_path / "good.csv", [SONG])
    header = ["artist_name", "track_name", "release_date", "Genre", "text"]
    invalid_path = write_csv_file(tmp_path / "bad.csv", [SONG], header)
    with pytest.raises(
        SourceError, match="'handmade' lacks required columns: genre, lyrics"
    ):
        build_corpus(
            spark,
            {"export": valid_path, "handmade": invalid_path},
            f"{tmp_path}/corpus",
        )
    with pytest.raises(SourceError, match="'handmade' was not found"):
        build_corpus(
            spark,
            {"export": valid_path, "handmade": f"{invalid_path}.gone"},
            f"{tmp_path}/corpus",
        )
    (tmp_path / "nothing").mkdir()
    with pytest.raises(SourceError, match="'handmade' lacks required columns"):
        build_corpus(spark, {"handmade": f"{tmp_path}/nothing"}, f"{tmp_path}/corpus")
    assert find_corpus(spark, f"{tmp_path}/corpus") is None


def test_all_genre_counts_are_logged_and_stored_with_corpus(spark, tmp_path, caplog):
    genres = [f"genre {n}" for n in range(150)]
    source_path = write_csv_file(
        tmp_path / "songs.csv", [("A", "T", "1", genre, "la") for genre in genres]
    )
    with caplog.at_level(logging.INFO, "versewood"):
        build_corpus(spark, {"songs": source_path}, f"{tmp_path}/corpus")
    assert all(f"Genre {genre!r}: 1 songs" in caplog.text for genre in genres)
    genre_counts_df = VersionedTable(spark, f"{tmp_path}/corpus/genre_counts").read()
    assert_rows_equal(genre_counts_df, [(genre, 1) for genre in genres])


def test_repeated_conversion_preserves_path_like_and_numeric_genres(spark, tmp_path):
    genres = [
        "007",
        "7",
        "r&b/soul",
        "a=b",
        "100%",
        "%2F",
        "..",
        "soul ",
        "Soul",
        "forró",
        None,
    ]
    genres += ["x" * 300, "x" * 301, "__HIVE_DEFAULT_PARTITION__", "none"]
    rows = [("A", "T", "1999", genre, "la") for genre in genres]
    write_corpus(toy_songs.songs(spark, rows), f"{tmp_path}/csv")
    for compact in (False, True):
        assert_rows_equal(
            convert_corpus(spark, f"{tmp_path}/csv", f"{tmp_path}/table", compact), rows
        )


def test_strict_validation_raises_with_invalid_row_counts(spark, awkward_dir):
    corpus.require_ready({"clean": toy_songs.songs(spark, [SONG])})
    expected_message = "missing_genre=1, missing_lyrics=2, unusable_rows=2"
    with pytest.raises(TrainingDataError, match=expected_message):
        corpus.require_ready(
            {"dirty": toy_songs.songs(spark, [SONG, OTHER_SONG, NULL_ROW])}
        )
    with pytest.raises(TrainingDataError, match="source=catalog_songs"):
        training_readiness(spark, awkward_dir, strict=True)


def test_cleaning_logs_dropped_row_count_and_is_idempotent(spark, caplog):
    with caplog.at_level(logging.INFO, "versewood"):
        cleaned_df = corpus.clean_for_training(
            toy_songs.songs(spark, [SONG, OTHER_SONG, NULL_ROW])
        )
    assert "Dropped 2 of 3 rows" in caplog.text
    assert_rows_equal(corpus.clean_for_training(cleaned_df), [(*SONG[:4], 'la,\n"la"')])
