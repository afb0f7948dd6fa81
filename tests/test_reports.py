"""Tests that compare reports on a small dataset with hand-calculated values.

The ``make_model_tables`` forest predicts rock with probability 0.75 for "night", 0.25 for
"love love" and 0.5 for "rain".
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests import toy_songs
from tests.comparison import assert_rows_equal
from tests.test_models import BRANCHING_TREE, LOVE, NIGHT, make_model_tables
from versewood.operators import (
    answers,
    evaluation,
    inspection,
    monitoring,
    replies,
    vocabulary,
)
from versewood.operators.training import fit
from versewood.plans import inputs, training
from versewood.sources.small import create_small_dataframe

SONGS = [
    ("rock", "night"),
    ("pop", "night"),
    ("pop", "love love"),
    ("rock", "rain"),
    ("ska", "rain"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    return make_model_tables(spark).load("tiny")


@pytest.fixture(scope="module")
def songs(spark):
    return create_small_dataframe(spark, SONGS, "genre string, lyrics string")


def test_precision_and_recall(tiny, songs):
    assert_rows_equal(
        evaluation.precision_recall(tiny.score(songs), tiny),
        [
            ("rock", 2, 4, 2, 0.5, 1.0, 2 / 3),
            ("pop", 2, 1, 1, 1.0, 0.5, 2 / 3),
            ("ska", 1, 0, 0, None, 0.0, 0.0),
        ],
    )


def test_top_k_breaks_ties_by_name_and_counts_unknown_genre_as_miss(tiny, songs):
    report = evaluation.top_k_accuracy(tiny.score(songs), tiny)
    assert_rows_equal(report, [(1, 5, 2, 0.4), (2, 5, 4, 0.8)])


def test_calibration(tiny, songs):
    assert_rows_equal(
        evaluation.calibration_table(tiny.score(songs)),
        [(15, 3, 0.75, 2 / 3, 0.6, 2 / 3), (10, 2, 0.5, 0.5, 1.0, 0.6)],
    )


def test_drift_is_total_variation_distance_of_term_distributions(spark, songs):
    rows = [
        (1, "night love rain"),
        (2, "night night night"),
        (2, "rain"),
        (3, "sun"),
        (4, "the"),
    ]
    request_rows = [(datetime(2025, 3, day), lyrics) for day, lyrics in rows]
    requests = create_small_dataframe(
        spark, request_rows, "received_at timestamp_ntz, lyrics string"
    )
    daily_metrics = [(1, 1, 3, 0.0), (2, 2, 4, 5 / 12), (3, 1, 1, 1.0), (4, 1, 0, None)]
    expected = [(date(2025, 3, day), *metrics) for day, *metrics in daily_metrics]
    assert_rows_equal(monitoring.feature_drift(requests, songs), expected)


def test_importance_is_weighted_gain_normalized_per_tree(spark):
    stump = [(0, NIGHT, 0.0, 2, 1, 0.3, [4.0, 2.0, 0.0]), *BRANCHING_TREE[2:4]]
    nodes = make_model_tables(spark, trees=[BRANCHING_TREE, stump]).nodes("tiny")
    assert_rows_equal(
        inspection.bucket_importance(nodes), [(LOVE, 1, 4 / 14), (NIGHT, 2, 10 / 14)]
    )


def test_top_terms_are_ranked_by_tf_idf(songs):
    assert_rows_equal(
        vocabulary.get_top_terms_by_label(songs, how_many=1),
        [
            ("rock", 1, "night", 1, math.log(2)),
            ("pop", 1, "love", 2, 2 * math.log(3)),
            ("ska", 1, "rain", 1, math.log(2)),
        ],
    )


def test_error_reply_with_trailing_content_is_unreadable(spark):
    # Synthetic bodies: one valid JSON object, then the same object with trailing content.
    bodies = [
        '{"error":"x"}',
        '{"error":"x"}, {"whole":true}',
        '{"error":"x"}]',
        '{"error":"x"} y',
    ]
    parsed = replies.parse_replies(
        create_small_dataframe(spark, zip(bodies), "body string")
    )
    assert_rows_equal(
        parsed["body", "outcome"], zip(bodies, ["error", *["unreadable"] * 3])
    )


def test_malformed_line_is_not_treated_as_empty_request(spark, tiny):
    # Synthetic lines that are invalid JSON or do not match the request schema.
    malformed_lines = [
        '{"request_id":1,"lyrics":"love',
        '{"request_id":"1","lyrics":"love"}',
        '{"request_id":1.5,"lyrics":"love"}',
        '{"request_id":1,"lyrics":"love"} {}',
        '[{"request_id":1,"lyrics":"love"}]',
        '{"lyrics":"love"}',
        "",
    ]
    valid_lines = [
        ' {"lyrics": "night", "request_id": -2, "x": []}',
        '{"request_id":3,"lyrics":null}',
    ]
    lines_df = create_small_dataframe(
        spark, zip(malformed_lines + valid_lines), "value string"
    )
    assert_rows_equal(
        answers.build_responses_from_lines(tiny, lines_df)[
            "request_id", "raw_line", "genre", "error"
        ],
        [(None, line, None, "Failed to make prediction") for line in malformed_lines]
        + [(-2, None, "rock", None), (3, None, None, "No lyrics provided")],
    )


@pytest.fixture
def fitted_models(monkeypatch):
    """Patch the training queries to use fast settings and capture the models they fit."""
    models = []

    def fit_and_capture(*args):
        models.append(fit(*args, settings=toy_songs.FAST_SETTINGS))
        return models[-1]

    monkeypatch.setattr(training, "fit", fit_and_capture)
    return models


def test_held_out_labels_do_not_leak_into_predictions(spark, fitted_models):
    train_df, holdout_df = inputs.holdout(toy_songs.songs(spark))
    predictions = [
        training.predict_held_out(
            train_df.union(test_df), "track_name", "lyrics", "genre"
        )
        for test_df in (holdout_df, holdout_df.withColumn("genre", lit("polka")))
    ]
    assert_rows_equal(
        predictions[0].drop("genre"), predictions[1].drop("genre").collect()
    )
    assert predictions[0].count() > 10 and "polka" not in fitted_models[1].labels


def test_cross_source_evaluation_does_not_train_on_contributed_songs(
    spark, fitted_models, monkeypatch
):
    sources = {"catalog_songs": toy_songs.songs(spark)}
    monkeypatch.setattr(inputs, "song_sources", lambda *_, **__: sources)
    for rows in (
        toy_songs.generate_song_rows(seed=2),
        [("A", "T", "1", "soul", "guitar party")] * 500,
    ):
        sources["contributed_songs"] = toy_songs.songs(spark, rows)
        training.cross_source_evaluation(spark, "unused")
    first, second = ((m.labels, m.idf(), m.trees(spark)) for m in fitted_models)
    assert first == second
