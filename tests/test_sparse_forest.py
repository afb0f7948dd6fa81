"""Tests for sparse forest training, used when the training set is too large for dense vectors."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from tests import toy_songs
from versewood import fit, save_model
from versewood.model import histograms, sparse_forest, stages
from versewood.model.forest import ForestEstimator
from versewood.model.trees import from_mllib, paths
from versewood.operators import experiments
from versewood.operators.evaluation import accuracy
from versewood.plans import inputs
from versewood.settings import Settings

ALL_FEATURES_SETTINGS = Settings(num_trees=3, feature_subset="all")


@pytest.fixture
def no_dense_rows(monkeypatch):
    mock_dense_fit = Mock(
        side_effect=AssertionError("rows were expanded to the full hash width")
    )
    monkeypatch.setattr(ForestEstimator, "fit", mock_dense_fit)


@pytest.fixture
def always_sparse(monkeypatch, no_dense_rows):
    monkeypatch.setattr("versewood.operators.training._MAX_DENSE_BYTES", 0)


@pytest.fixture(scope="module")
def many_songs(spark):
    return toy_songs.songs(spark, toy_songs.generate_song_rows(30_000))


def test_large_folds_train_without_densifying_rows(many_songs, no_dense_rows):
    results = experiments.cross_validate(
        many_songs, "track_name", folds=2, settings=ALL_FEATURES_SETTINGS
    )
    assert [result.train_rows + result.test_rows for result in results] == [30_000] * 2
    for result in results:
        assert result.accuracy > 0.99
        for tree in result.model.trees(many_songs.sparkSession):
            assert tree[0].weight == pytest.approx(result.train_rows, rel=0.03)


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"max_bins": 3},
        {"min_gain": 0.02},
        {"balance_labels": True},
        {"max_depth": 0},
    ],
)
def test_tree_matches_mllib_on_same_bootstrap_sample(spark, changes):
    settings = Settings(num_buckets=12, num_trees=1, max_depth=4, min_rows_per_node=25)
    settings = replace(settings, **changes)
    class_weights = [0.5, 1.0, 3.0]
    rng = np.random.default_rng(5)
    labels = rng.integers(3, size=1500)
    counts = rng.poisson(rng.random((3, 12))[labels] * np.arange(1, 13) / 4).clip(max=5)
    params = sparse_forest.build_tree_params(settings, class_weights)
    sample = np.repeat(
        np.arange(1500), histograms.bootstrap(np.arange(1500), 0, params)
    )

    def make_training_df(indices):
        vectors = (
            Vectors.sparse(12, {b: n for b, n in enumerate(row) if n}) for row in counts
        )
        rows = [(y, class_weights[y], x, x) for y, x in zip(labels.tolist(), vectors)]
        columns = [
            stages.LABEL_INDEX,
            stages.ROW_WEIGHT,
            stages.TERM_COUNTS,
            stages.FEATURES,
        ]
        return spark.sparkContext.parallelize([rows[n] for n in indices], 1).toDF(
            columns
        )

    sampled_df = make_training_df(sample)
    cuts = sparse_forest.find_cut_points(
        sampled_df, len(sample), np.ones(12), settings.max_bins
    )
    blocks = sparse_forest.binned_blocks(make_training_df(range(1500)), cuts)
    (actual,) = sparse_forest.grow_trees(blocks, cuts, params, 1, settings.max_depth)
    mllib_estimator = stages.build_forest_estimator(settings).setBootstrap(False)
    (expected,) = from_mllib(spark, mllib_estimator.fit(sampled_df))

    for (*_, node), (*_, expected_node) in zip(
        paths(actual), paths(expected), strict=True
    ):
        assert (node.split_bucket, node.threshold) == (
            expected_node.split_bucket,
            expected_node.threshold,
        )
        assert node.class_counts == [*expected_node.class_counts, 0.0]
        assert node.gain == pytest.approx(expected_node.gain)


def test_node_class_counts_match_sampled_rows_reaching_node(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(3, size=2000)
    counts = rng.poisson(rng.random((3, 40))[labels] ** 3)
    vectors = (
        Vectors.sparse(40, {b: n for b, n in enumerate(row) if n}) for row in counts
    )
    rows = spark.sparkContext.parallelize(list(zip(labels.tolist(), vectors)), 3)
    rows = rows.toDF([stages.LABEL_INDEX, stages.TERM_COUNTS])
    ids = np.ravel(rows.selectExpr("monotonically_increasing_id()").collect())
    params = sparse_forest.build_tree_params(
        Settings(num_buckets=40, subsampling_rate=0.7), [1.0] * 3
    )
    cuts = sparse_forest.find_cut_points(rows, 2000, np.ones(40), params.max_bins)
    trees = sparse_forest.grow_trees(
        sparse_forest.binned_blocks(rows, cuts), cuts, params, 4, 7
    )

    for tree_no, tree in enumerate(trees):
        weights_by_node = {0: histograms.bootstrap(ids, tree_no, params)}
        assert [weights_by_node[0].mean(), weights_by_node[0].var()] == pytest.approx(
            [0.7, 0.7], abs=0.1
        )
        for *_, node in paths(tree):
            weights = weights_by_node[node.node_no]
            assert node.class_counts == np.bincount(labels, weights, 4).tolist()
            left_mask = counts[:, node.split_bucket] <= node.threshold
            weights_by_node[node.left_no], weights_by_node[node.right_no] = (
                weights * left_mask,
                weights * ~left_mask,
            )


def test_sparse_fit_is_deterministic_and_loads_in_plain_pyspark(
    spark, always_sparse, tmp_path
):
    songs = toy_songs.songs(spark)
    model = fit(songs, settings=toy_songs.FAST_SETTINGS)
    shuffled_df = toy_songs.songs(
        spark, toy_songs.generate_song_rows()[::-1]
    ).repartition(3)
    assert fit(shuffled_df, settings=toy_songs.FAST_SETTINGS).trees(
        spark
    ) == model.trees(spark)
    assert accuracy(model.score(songs)).first().accuracy > 0.9

    pipeline = PipelineModel.load(save_model(spark, model, str(tmp_path)).path)
    assert pipeline.stages[-1].getMaxDepth() == toy_songs.FAST_SETTINGS.max_depth
    votes = [
        list(row.rawPrediction)
        for row in pipeline.transform(songs.drop("genre")).collect()
    ]
    assert votes == [row.votes for row in model.score(songs).collect()]


def test_texts_without_terms_and_empty_samples_produce_single_leaf_trees(
    spark, always_sparse
):
    songs = toy_songs.songs(
        spark, [("A", "T", "1999", "pop", text) for text in (" ", "夜", None)]
    )
    model = fit(songs, settings=replace(toy_songs.FAST_SETTINGS, num_trees=100))
    assert model.num_votes < model.num_trees == model.forest.totalNumNodes
    assert [row.distribution for row in model.score(songs).collect()] == [
        {"pop": 1.0}
    ] * 3


def test_depth_search_splits_each_level_once_and_matches_standalone_fits(
    spark, always_sparse, monkeypatch
):
    songs = toy_songs.songs(spark)
    split_level_spy = Mock(wraps=sparse_forest._split_level)
    monkeypatch.setattr(sparse_forest, "_split_level", split_level_spy)
    results = experiments.search_depths(
        songs, [2, 3, 1], min_gain=-1, settings=toy_songs.FAST_SETTINGS
    )
    assert split_level_spy.call_count == 3
    for result in results[1:]:
        standalone_model = fit(inputs.holdout(songs)[0], settings=result.settings)
        assert result.model.trees(spark) == standalone_model.trees(spark)


def test_precomputed_document_frequencies_do_not_change_cut_points(spark):
    counts = np.random.default_rng(9).poisson(np.arange(12) / 2, (300, 12)) * (
        [1] * 11 + [2]
    )
    vectors = [
        (Vectors.sparse(12, {b: n for b, n in enumerate(row) if n}),) for row in counts
    ]
    df = spark.createDataFrame(vectors, [stages.TERM_COUNTS])
    with_doc_freq, without_doc_freq = (
        [
            cuts.tolist()
            for cuts in sparse_forest.find_cut_points(df, 300, np.ones(12), 4, doc_freq)
        ]
        for doc_freq in (np.count_nonzero(counts, axis=0).tolist(), None)
    )
    assert with_doc_freq == without_doc_freq


def test_merge_histograms_limits_repeated_sorting(monkeypatch):
    add_spy = Mock(wraps=histograms.add)
    monkeypatch.setattr(histograms, "add", add_spy)
    merged = histograms.merge_histograms(
        np.array([[0, cell], [1, 2]]) for cell in range(1, 501)
    )
    assert merged.tolist() == [list(range(501)), [500] + [2] * 500]
    assert (
        sum(part.shape[1] for call in add_spy.call_args_list for part in call.args)
        < 2000
    )
