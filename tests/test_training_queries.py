"""Tests for queries that train full-size forests: row counts against SQL, and holdout accuracy."""

from collections import defaultdict
from statistics import mean

import pytest

from tests.comparison import assert_rows_equal, fetch_sql_rows
from versewood import load_model
from versewood.model.trees import paths
from versewood.operators.corpus import filter_usable
from versewood.operators.evaluation import accuracy
from versewood.plans import corpus_sql, inputs, scoring_sql, streams, training
from versewood.plans.shared_sql import SCORED_CTE, SONGS_CTE, USABLE_ROW_FILTER, slot

HOLDOUT_FILTER = f"{slot('lyrics')} >= 80"
CATALOG_SPLIT_COUNTS_SQL = f"""
    SELECT count(*) FILTER (NOT {HOLDOUT_FILTER}), count(*) FILTER ({HOLDOUT_FILTER})
    FROM catalog_songs WHERE {USABLE_ROW_FILTER}"""


@pytest.mark.parametrize(
    "query, table, key, text, label, floor",
    [
        (
            training.holdout_predictions,
            "catalog_songs",
            "song_id",
            "lyrics",
            "genre",
            0.55,
        ),
        (training.mood_classifier, "catalog_songs", "song_id", "lyrics", "mood", 0.65),
        (training.language_classifier, "documents", "doc_id", "text", "lang", 0.85),
    ],
)
def test_holdout_predictions_meet_min_accuracy(
    spark, sample_dir, query, table, key, text, label, floor
):
    rows = query(spark, sample_dir).collect()
    holdout_sql = f"""SELECT {key}, {label} FROM {table}
                   WHERE {label}::VARCHAR <> '' AND {text} <> '' AND {slot(text)} >= 80"""
    assert_rows_equal(
        [row[:2] for row in rows], fetch_sql_rows(sample_dir, holdout_sql)
    )
    labels = {row[label] for row in rows}
    assert all(1 / len(labels) <= row.probability <= 1 for row in rows)
    assert mean(row.predicted == row[label] for row in rows) >= floor


def test_training_report_row_counts_are_consistent(spark, sample_dir):
    (report,) = training.train_evaluate_save(spark, sample_dir).collect()
    ((usable_count,),) = fetch_sql_rows(
        sample_dir, f"WITH {SONGS_CTE} SELECT count(*) FROM songs"
    )
    assert report[:2] == fetch_sql_rows(sample_dir, corpus_sql.CORPUS_SUMMARY)[0][:2]
    assert report.train_rows + report.test_rows == usable_count
    assert report.corpus_rows - report.unusable_rows == usable_count
    assert (
        abs(report.test_rows - 0.2 * usable_count) <= 5 * (0.16 * usable_count) ** 0.5
    )
    assert report.accuracy >= 0.5


def _assert_agrees_with_shipped_model(
    data_dir: str, top_genres: dict[int, str | None]
) -> None:
    baseline = fetch_sql_rows(
        data_dir,
        f"""SELECT request_id, genre, length(lyrics) > 500
            FROM ({scoring_sql.CLASSIFIED_REQUESTS}) JOIN lyric_requests USING (request_id)""",
    )
    assert {k: not genre for k, genre in top_genres.items()} == {
        k: not g for k, g, _ in baseline
    }
    assert (
        mean(top_genres[k] == genre for k, genre, is_long in baseline if is_long) > 0.5
    )


def test_reloaded_model_returns_distribution_per_request(spark, sample_dir):
    distributions = defaultdict(dict)
    for row in training.train_then_classify(spark, sample_dir).collect():
        assert row.error == (None if row.genre else "No lyrics provided")
        distributions[row.request_id][row.genre] = row.probability
    for probs in distributions.values():
        assert probs == {None: None} or sum(probs.values()) == pytest.approx(1)
    top_genres = {k: max(probs, key=probs.get) for k, probs in distributions.items()}
    _assert_agrees_with_shipped_model(sample_dir, top_genres)


def test_train_then_serve_returns_one_result_per_request(spark, sample_dir):
    rows = streams.train_then_serve_stream(spark, sample_dir).collect()
    top_genres = {row.request_id: row.genre for row in rows}
    assert len(top_genres) == len(rows)
    _assert_agrees_with_shipped_model(sample_dir, top_genres)


def test_forest_nodes_form_bootstrapped_gini_trees(spark, sample_dir, tmp_path):
    rows = training.fitted_forest_nodes(
        spark, sample_dir, folder=str(tmp_path)
    ).collect()
    model = load_model(spark, str(tmp_path))
    expected = [
        (
            tree_no,
            n.node_no,
            len(ancestors),
            n.weight,
            model.labels[n.commonest_class],
            n.impurity,
        )
        for tree_no, tree in enumerate(model.trees(spark))
        for *ancestors, n in paths(tree)
    ]
    assert_rows_equal([row[:6] for row in rows], expected)
    nodes = {(row.tree_no, row.node_no): row for row in rows}
    children = []
    for node in rows:
        if node.left_no is None:
            assert node[-4:] == (None,) * 4
            continue
        pair = [nodes[node.tree_no, node.left_no], nodes[node.tree_no, node.right_no]]
        children += pair
        assert node.depth < 5 and {child.depth for child in pair} == {node.depth + 1}
        assert sum(child.weight for child in pair) == node.weight
        assert (
            sum(child.weight * child.impurity for child in pair)
            <= node.weight * node.impurity
        )

    roots = [nodes[tree_no, 0] for tree_no in range(100)]
    assert sorted(roots + children) == sorted(rows)
    song_count = sum(fetch_sql_rows(sample_dir, CATALOG_SPLIT_COUNTS_SQL)[0])
    assert mean(root.weight for root in roots) == pytest.approx(song_count, rel=0.1)
    assert len({root.split_bucket for root in roots}) > 20


def test_cross_validation_folds_are_grouped_by_artist(spark, sample_dir):
    rows = training.cross_validated_accuracy(spark, sample_dir).collect()
    folds_sql = f"""WITH {SONGS_CTE}
                SELECT {slot("artist_name", 5)}, sum(count(*)) OVER () - count(*), count(*)
                FROM songs GROUP BY 1"""
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(sample_dir, folds_sql))
    assert all(row.accuracy >= 0.3 for row in rows)


def _assert_best_is_chosen(data_dir: str, rows: list) -> None:
    (split_counts,) = fetch_sql_rows(data_dir, CATALOG_SPLIT_COUNTS_SQL)
    assert all((row.train_rows, row.test_rows) == split_counts for row in rows)
    (chosen,) = [row for row in rows if row.chosen]
    assert chosen.accuracy == max(row.accuracy for row in rows) >= 0.55


def test_grid_search_covers_all_combinations_and_saves_best_model(
    spark, sample_dir, tmp_path
):
    rows = training.forest_parameter_search(
        spark, sample_dir, folder=str(tmp_path)
    ).collect()
    model = load_model(spark, str(tmp_path))
    assert [row[:2] for row in rows if row.chosen] == [
        (len(model.idf()), model.num_trees)
    ]
    assert_rows_equal(
        [row[:2] for row in rows], [(2000, 20), (2000, 100), (10000, 20), (10000, 100)]
    )
    assert all(row.accuracy >= 0.4 for row in rows)
    _assert_best_is_chosen(sample_dir, rows)


def test_depth_tuning_stops_early_when_accuracy_plateaus(spark, sample_dir, tmp_path):
    rows = sorted(
        training.tune_tree_depth(spark, sample_dir, folder=str(tmp_path)).collect()
    )
    model = load_model(spark, str(tmp_path))
    _, holdout_df = inputs.holdout(filter_usable(inputs.catalog(spark, sample_dir)))
    depth = max(len(path) for tree in model.trees(spark) for path in paths(tree)) - 1
    measured = depth, accuracy(model.score(holdout_df)).first().accuracy
    assert [(row.max_depth, row.accuracy) for row in rows if row.chosen] == [measured]
    assert all(row.accuracy >= 0.55 for row in rows)
    assert [row.max_depth for row in rows] == [5, 8, 11, 14][: len(rows)]
    *earlier_gains, last_gain = (
        b.accuracy - a.accuracy for a, b in zip(rows, rows[1:])
    )
    assert all(gain >= 0.01 for gain in earlier_gains) and (
        last_gain < 0.01 or len(rows) == 4
    )
    _assert_best_is_chosen(sample_dir, rows)


def test_learning_curve_accuracy_improves_with_more_data(spark, sample_dir):
    rows = sorted(training.learning_curve(spark, sample_dir).collect())
    counts_sql = f"""SELECT percent, count(*) FILTER ({slot("lyrics")} < percent),
                       count(*) FILTER ({HOLDOUT_FILTER})
                FROM (SELECT *, unnest([10, 20, 40, 80]) AS percent FROM catalog_songs)
                WHERE {USABLE_ROW_FILTER} GROUP BY 1"""
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(sample_dir, counts_sql))
    assert rows[0].test_accuracy < rows[-1].test_accuracy
    assert min(rows[-1].train_accuracy, rows[-1].test_accuracy) >= 0.55


def test_balanced_training_meets_min_macro_recall(spark, sample_dir):
    rows = training.balanced_genre_training(spark, sample_dir).collect()
    weights_sql = f"""SELECT genre, count(*) FILTER (NOT {HOLDOUT_FILTER}) AS n,
                         sum(n) OVER () / (n * count(*) OVER ()), count(*) FILTER ({HOLDOUT_FILTER})
                  FROM catalog_songs WHERE {USABLE_ROW_FILTER} GROUP BY genre"""
    assert_rows_equal(
        [row[:4] for row in rows], fetch_sql_rows(sample_dir, weights_sql)
    )
    assert mean(row.recall for row in rows) >= 0.7


def test_cross_source_predictions_are_correct_only_for_catalog_genres(
    spark, sample_dir
):
    rows = training.cross_source_evaluation(spark, sample_dir).collect()
    counts_sql = f"""WITH {SONGS_CTE}
                SELECT genre, count(*) FILTER (source = 'contributed_songs') AS n, count(*) - n
                FROM songs GROUP BY genre HAVING n > 0"""
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(sample_dir, counts_sql))
    assert not any(row.correct for row in rows if not row.train_rows)
    known_genre_rows = sum(row.test_rows for row in rows if row.train_rows)
    assert sum(row.correct for row in rows) >= 0.55 * known_genre_rows


def test_candidate_is_promoted_only_if_more_accurate(spark, sample_dir):
    candidate, current = sorted(
        training.retrain_and_promote(spark, sample_dir).collect()
    )
    expected_sql = f"""WITH RECURSIVE {SONGS_CTE},
                texts AS (SELECT *, 'current' AS model_name FROM songs WHERE {HOLDOUT_FILTER}), {SCORED_CTE}
                SELECT 'current', count(*), avg(hit::INTEGER) FROM scored"""
    assert_rows_equal([current[:3]], fetch_sql_rows(sample_dir, expected_sql))
    assert candidate.test_rows == current.test_rows and candidate.accuracy >= 0.5
    assert (
        candidate.serving == (candidate.accuracy > current.accuracy) != current.serving
    )
