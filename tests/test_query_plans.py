"""Tests for physical plan properties that determine how operators scale to large tables."""

import re

import pytest

from versewood.operators import (
    answers,
    evaluation,
    features,
    inspection,
    profiles,
    vocabulary,
)
from versewood.operators.corpus import filter_usable
from versewood.operators.uploads import infer_column_types, take_in
from versewood.plans import corpus
from versewood.plans.evaluation import bucket_importance
from versewood.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def catalog(spark, sample_dir):
    return filter_usable(read_table(spark, sample_dir, "catalog_songs"))


# Name -> (operator taking a model and the catalog, maximum number of shuffles allowed).
OPERATORS = {
    "classify": (lambda model, songs: answers.classify(model, songs, "song_id"), 0),
    "respond": (
        lambda model, songs: answers.build_responses(model, songs, "song_id"),
        0,
    ),
    "leading": (
        lambda model, songs: answers.predict_top_genres(model, songs, key="song_id"),
        0,
    ),
    "votes": (
        lambda model, songs: inspection.build_vote_table(model, songs, "song_id"),
        0,
    ),
    "terms": (
        lambda _, songs: features.explode_words(
            features.with_terms(songs), [], "terms", "t"
        ),
        0,
    ),
    "explain": (
        lambda model, songs: inspection.explain(model, songs, key="song_id"),
        1,
    ),
    "tree_count": (
        lambda model, songs: inspection.accuracy_by_tree_count(model, songs, [50]),
        1,
    ),
    "profile": (
        lambda model, songs: profiles.genre_profile(model.score(songs), "artist_name"),
        1,
    ),
    "typical": (
        lambda model, songs: profiles.top_songs_per_genre(model.score(songs)),
        1,
    ),
    "compare": (
        lambda model, songs: evaluation.compare_models(songs, {"a": model, "b": model}),
        2,
    ),
    "precision": (
        lambda model, songs: evaluation.precision_recall(model.score(songs), model),
        2,
    ),
    "collisions": (lambda _, songs: vocabulary.compute_bucket_collisions(songs), 2),
    "usage": (lambda _, songs: vocabulary.compute_bucket_usage(songs, [1, 2]), 2),
    "vocabulary": (lambda _, songs: vocabulary.estimate_vocabulary(songs), 2),
    "frequent": (lambda _, songs: vocabulary.estimate_frequent_terms(songs), 2),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_text_is_scanned_and_tokenized_once_in_jvm(shipped, catalog, plan_of, name):
    operator, max_shuffles = OPERATORS[name]
    plan = plan_of(operator(shipped, catalog))
    assert plan.count("FileScan") == 1
    assert plan.count("UDF(coalesce(lyrics") == 1
    assert len(re.findall(r"- Exchange ", plan)) <= max_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_join_does_not_push_down_hashing_udf_filter(spark, sample_dir, plan_of):
    assert not re.search(
        r"- Filter .*UDF", plan_of(bucket_importance(spark, sample_dir))
    )


def test_scoring_shares_codegen_stage_with_scan(shipped, catalog, plan_of):
    lines = plan_of(answers.classify(shipped, catalog, "song_id")).splitlines()
    assert ["*(1)" in line for line in lines if "UDF(coalesce(lyrics" in line] == [True]


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, shipped, catalog, plan_of
):
    plan = plan_of(evaluation.confusion_matrix(shipped.score(catalog)))
    assert "PushedFilters: [IsNotNull(genre)" in plan
    assert "ReadSchema: struct<genre:string,lyrics:string>" in plan
    for query in (corpus.corpus_summary, corpus.genre_distribution):
        assert (
            plan_of(query(spark, sample_dir)).count("ReadSchema: struct<genre:string>")
            == 2
        )


def test_rankings_apply_window_group_limit_before_shuffle(shipped, catalog, plan_of):
    for ranking in (
        profiles.top_songs_per_genre(shipped.score(catalog)),
        vocabulary.get_top_terms_by_label(catalog),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(ranking))


def test_uploads_are_parsed_once_without_shuffle(spark, sample_dir, plan_of):
    parsed_df = take_in(read_table(spark, sample_dir, "csv_uploads"))
    assert "Exchange" not in plan_of(parsed_df)
    assert (
        plan_of(infer_column_types(parsed_df)).count("regexp_extract_all(concat(piece")
        == 1
    )
