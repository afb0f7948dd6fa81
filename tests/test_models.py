"""Tests for saving, loading, importing and exporting classifiers."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)

from tests import toy_songs
from tests.comparison import assert_rows_equal
from versewood import classify_texts, load_model, save_model
from versewood.errors import ModelLoadError
from versewood.model.tables import ModelTables
from versewood.operators import answers, evaluation, features, inspection
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import SCHEMAS

SAVED_AT = datetime(2025, 1, 2, 3, 4)
LOVE, NIGHT = 6240, 6869

# (node, bucket, threshold, left, right, gain, class counts). Child nodes are not numbered sequentially.
BRANCHING_TREE = [
    (0, LOVE, 2.0, 9, 4, 0.1, [4.0, 4.0, 0.0]),
    (9, NIGHT, 0.0, 2, 1, 0.1, [4.0, 2.0, 0.0]),
    (2, -1, 0.0, -1, -1, 0.0, [2.0, 2.0, 0.0]),
    (1, -1, 0.0, -1, -1, 0.0, [2.0, 0.0, 0.0]),
    (4, -1, 0.0, -1, -1, 0.0, [0.0, 2.0, 0.0]),
]
SINGLE_LEAF_TREE = [(0, -1, 0.0, -1, -1, 0.0, [3.0, 3.0, 0.0])]


def make_model_tables(
    spark,
    trees=(BRANCHING_TREE, SINGLE_LEAF_TREE),
    genres=("rock", "pop"),
    weights=10_000,
):
    model_row = ("tiny", SAVED_AT, 10_000, 2, list(genres), [2.0] * weights)
    node_rows = [
        ("tiny", tree_no, *node) for tree_no, tree in enumerate(trees) for node in tree
    ]
    return ModelTables(
        create_small_dataframe(spark, [model_row], SCHEMAS["saved_models"]),
        create_small_dataframe(spark, node_rows, SCHEMAS["model_nodes"]),
    )


def requests(spark, lyrics):
    return create_small_dataframe(
        spark, enumerate(lyrics), "request_id bigint, lyrics string"
    )


def votes(spark, model):
    return sorted(
        model.score(toy_songs.songs(spark)).select("track_name", "votes").collect()
    )


@pytest.fixture(scope="module")
def tiny(spark):
    return make_model_tables(spark).load("tiny")


def test_threshold_value_goes_left_and_score_and_classify_break_ties_differently(
    spark, tiny
):
    requests_df = requests(spark, ["love", "love LOVE", "the night", " "])
    assert_rows_equal(
        tiny.score(requests_df).select("request_id", "votes", "predicted"),
        [
            (0, [1.0, 1.0, 0.0], "rock"),
            (1, [0.5, 1.5, 0.0], "pop"),
            (2, [1.5, 0.5, 0.0], "rock"),
            (3, [1.0, 1.0, 0.0], "rock"),
        ],
    )
    assert_rows_equal(
        classify_texts(spark, tiny, ["love", "night", "", None]),
        [
            (0, "pop", 0.5, "Predicted Genre: pop (50.00%)", "pop, rock", None),
            (1, "rock", 0.75, "Predicted Genre: rock (75.00%)", "rock, pop", None),
            (2, None, None, None, None, "No lyrics provided"),
            (3, None, None, None, None, "No lyrics provided"),
        ],
    )


def test_explain_returns_only_input_terms_with_positive_contributions(spark, tiny):
    assert_rows_equal(
        inspection.explain(
            tiny, requests(spark, ["Love at night", "night rain", "rain", None])
        ),
        [
            (0, 1, "rock", NIGHT, 1 / 6, "night"),
            (0, 2, "rock", LOVE, 1 / 12, "love"),
            (1, 1, "rock", NIGHT, 1 / 6, "night"),
        ],
    )


def test_explain_groups_terms_in_same_hash_bucket(spark, tiny):
    candidates_df = spark.range(100_000).selectExpr("concat('w', id) AS term")
    colliding_term = (
        features.with_bucket(candidates_df).filter(f"bucket = {NIGHT}").first().term
    )
    explanations_df = inspection.explain(
        tiny, requests(spark, [f"{colliding_term} night night love"]), how_many=1
    )
    assert_rows_equal(
        explanations_df, [(0, 1, "rock", NIGHT, 1 / 6, f"night, {colliding_term}")]
    )


@pytest.mark.parametrize(
    "flaw, reason",
    [
        ({"trees": [BRANCHING_TREE]}, "1 of 2 trees"),
        ({"trees": [BRANCHING_TREE[:-1], SINGLE_LEAF_TREE]}, "node 4 is missing"),
        ({"genres": []}, "no genres"),
        ({"genres": ["rock"]}, "does not count 2 classes"),
        ({"weights": 5}, "5 of 10000 weights"),
    ],
)
def test_incomplete_model_fails_to_load(spark, flaw, reason):
    tables = make_model_tables(spark, **flaw)
    with pytest.raises(ModelLoadError, match=reason):
        tables.load("tiny")
    assert tables.load_complete() == {}


def test_requests_return_error_when_no_model_is_loaded(spark):
    requests_df = create_small_dataframe(
        spark, [("la", None), ("", "x")], "lyrics string, model_name string"
    )
    assert_rows_equal(
        answers.score_with_named_model({}, requests_df, "usual"),
        [
            ("la", "usual", None, "Failed to load model"),
            ("", "x", None, "No lyrics provided"),
        ],
    )


def test_scoring_preserves_input_columns_that_collide_with_internal_names(spark, tiny):
    column_names = [
        "tokens",
        "terms",
        "term_counts",
        "features",
        "votes",
        "prediction",
        "label_index",
    ]
    schema = ", ".join(f"{name} string" for name in [*column_names, "lyrics"])
    scored_df = answers.score_requests(
        tiny, create_small_dataframe(spark, [(*column_names, "night")], schema)
    )
    assert_rows_equal(
        scored_df.select(*column_names, "genre"), [(*column_names, "rock")]
    )


def test_saved_model_scores_identically_when_loaded_by_library_or_mllib(
    spark, toy_model, tiny, tmp_path
):
    save_model(spark, tiny, str(tmp_path))
    assert votes(spark, load_model(spark, str(tmp_path))) == votes(spark, tiny)

    version = save_model(spark, toy_model, str(tmp_path))
    assert votes(spark, load_model(spark, str(tmp_path))) == votes(spark, toy_model)
    mllib_scored_df = PipelineModel.load(version.path).transform(
        toy_songs.songs(spark).drop("genre")
    )
    mllib_votes = sorted(
        (row.track_name, list(row.rawPrediction)) for row in mllib_scored_df.collect()
    )
    assert mllib_votes == votes(spark, toy_model)


def test_loads_and_scores_with_externally_saved_pipeline(spark, tmp_path):
    stages = [
        RegexTokenizer(inputCol="lyrics", outputCol="a"),
        StopWordsRemover(inputCol="a", outputCol="b"),
        HashingTF(inputCol="b", outputCol="c", numFeatures=32),
        IDF(inputCol="c", outputCol="d"),
        StringIndexer(inputCol="genre", outputCol="e"),
        RandomForestClassifier(featuresCol="d", labelCol="e", numTrees=3, seed=1),
    ]
    songs_df = toy_songs.songs(spark)
    pipeline = Pipeline(stages=stages).fit(songs_df)
    pipeline.save(f"{tmp_path}/model")
    labels = pipeline.stages[4].labels
    scored_df = load_model(spark, f"{tmp_path}/model").score(
        pipeline.transform(songs_df)
    )
    for row in scored_df.collect():
        assert row.distribution == pytest.approx(dict(zip(labels, row.probability)))
        assert row.predicted == labels[int(row.prediction)]


def test_missing_or_metadata_only_directory_fails_to_load(spark, toy_model, tmp_path):
    with pytest.raises(ModelLoadError, match="Failed to load model"):
        load_model(spark, f"{tmp_path}/absent")
    complete_model_path = Path(save_model(spark, toy_model, f"{tmp_path}/whole").path)
    toy_songs.copy_metadata(complete_model_path, tmp_path / "hollow")
    with pytest.raises(ModelLoadError, match="Failed to load model"):
        load_model(spark, f"{tmp_path}/hollow")


def test_model_round_trips_through_table_export(spark, toy_model):
    imported_model = ModelTables.export(spark, toy_model, "toy", SAVED_AT).load("toy")
    assert imported_model.labels == toy_model.labels
    assert votes(spark, imported_model) == votes(spark, toy_model)


def test_accuracy_by_tree_count_matches_truncated_forest(spark, toy_model):
    songs_df = toy_songs.songs(spark)

    def count_correct(num_trees):
        truncated_model = toy_model.with_trees(
            spark, toy_model.trees(spark)[:num_trees]
        )
        return evaluation.accuracy(truncated_model.score(songs_df)).first().correct

    report_df = inspection.accuracy_by_tree_count(toy_model, songs_df, [1, 3])
    assert_rows_equal(
        report_df.select("n_trees", "correct"), [(n, count_correct(n)) for n in (1, 3)]
    )


def test_compare_models_supports_different_bucket_counts(spark, toy_model, tiny):
    songs_df = toy_songs.songs(spark)
    models = {"toy": toy_model, "tiny": tiny}
    assert not toy_model.counts_like(tiny)
    assert_rows_equal(
        evaluation.compare_models(songs_df, models).select("model_name", "correct"),
        [
            (name, evaluation.accuracy(model.score(songs_df)).first().correct)
            for name, model in models.items()
        ],
    )
