"""Tests that learning curve optimizations for large datasets preserve results. The songs are synthetic."""

import threading
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests import toy_songs
from tests.toy_songs import FAST_SETTINGS
from versewood import fit
from versewood.model import classifier, histograms, sparse_forest, stages
from versewood.model.trees import Node
from versewood.operators import experiments, training
from versewood.operators.evaluation import accuracy
from versewood.plans import inputs
from versewood.settings import Settings


def spy_on(monkeypatch, module, name):
    spy = Mock(wraps=getattr(module, name))
    monkeypatch.setattr(module, name, spy)
    return spy


def assert_same_scores(model, songs_df):
    term_counts_df = model.with_term_counts(songs_df.select("lyrics"))
    batch_scored_df = model.score_counts(term_counts_df, in_batches=True)
    assert batch_scored_df.collect() == model.score_counts(term_counts_df).collect()


def test_batched_votes_match_mllib_exactly(spark, shipped, data_dir):
    assert_same_scores(shipped, inputs.corpus(spark, data_dir))


@pytest.mark.parametrize("depths", [(0, 0), (0, 1, 3, 9)])
def test_batched_votes_match_mllib_for_single_leaves_deep_trees_and_edge_case_thresholds(
    spark, toy_model, depths
):
    rng = np.random.default_rng(3)
    idf = toy_model.idf()

    def make_node(node_no, depth):
        class_counts = rng.random(4).tolist()
        bucket = int(rng.integers(FAST_SETTINGS.num_buckets))
        if node_no >= 2**depth - 1:
            return Node(node_no, -1, 0.0, -1, -1, 0.0, class_counts)
        threshold = idf[bucket] * int(rng.integers(-1, 3))
        return Node(
            node_no,
            bucket,
            threshold,
            2 * node_no + 1,
            2 * node_no + 2,
            0.1,
            class_counts,
        )

    trees = [
        {n: make_node(n, depth) for n in range(2 ** (depth + 1) - 1)}
        for depth in depths
    ]
    zero_weight_tree = {0: Node(0, -1, 0.0, -1, -1, 0.0, [0.0] * 4)}
    rows = toy_songs.generate_song_rows() + [
        ("A", "T", "1999", "pop", text) for text in ("", "夜", None)
    ]
    model = toy_model.with_trees(spark, [*trees, zero_weight_tree])
    assert_same_scores(model, toy_songs.songs(spark, rows))


def test_large_dataset_is_cached_once_and_scored_in_one_batched_pass(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_MAX_DENSE_BYTES", 0)
    cache_spy = spy_on(monkeypatch, training, "_cached")
    accuracy_spy = spy_on(monkeypatch, experiments, "accuracy")
    vote_spy = spy_on(monkeypatch, classifier, "vote_in_batches")
    songs_df = toy_songs.songs(spark, toy_songs.generate_song_rows(1500) * 2)
    (result,) = experiments.learning_curve(
        songs_df, [80], settings=replace(FAST_SETTINGS, max_depth=2)
    )
    assert (
        sum(
            stages.TERM_COUNTS in call.args[0].columns
            for call in cache_spy.call_args_list
        )
        == 1
    )
    assert accuracy_spy.call_count == vote_spy.call_count == 1

    splits = inputs.holdout(songs_df)
    baseline_model = fit(splits[0], settings=result.settings)
    assert (result.model.idf(), result.model.trees(spark)) == (
        baseline_model.idf(),
        baseline_model.trees(spark),
    )
    baseline_accuracies = [
        accuracy(baseline_model.score(split_df)).first().accuracy for split_df in splits
    ]
    assert [result.train_accuracy, result.accuracy] == baseline_accuracies


def test_smaller_fits_run_concurrently_with_fit_that_uses_all_cores(spark, monkeypatch):
    barrier = threading.Barrier(2, timeout=30)
    build_training_set = experiments.training_set

    def build_after_barrier(*args, **kwargs):
        barrier.wait()
        return build_training_set(*args, **kwargs)

    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(experiments, "tasks_to_fit", lambda rows, settings: num_cores)
    monkeypatch.setattr(experiments, "training_set", build_after_barrier)
    small, large = experiments.learning_curve(
        toy_songs.songs(spark), [40, 80], settings=FAST_SETTINGS
    )
    assert 0 < small.train_rows < large.train_rows


def test_coalescing_partitions_does_not_change_trees(spark):
    rng = np.random.default_rng(11)
    num_cores = spark.sparkContext.defaultParallelism
    labels = rng.integers(3, size=600)
    counts = rng.poisson(rng.random((3, 12))[labels])
    vectors = (
        Vectors.sparse(12, {bucket: count for bucket, count in enumerate(row) if count})
        for row in counts
    )
    training_data = spark.sparkContext.parallelize(
        list(zip(labels.tolist(), vectors)), 2 * num_cores
    )
    training_data = training_data.toDF([stages.LABEL_INDEX, stages.TERM_COUNTS])
    tree_params = sparse_forest.build_tree_params(Settings(num_buckets=12), [1.0] * 3)
    cut_points = sparse_forest.find_cut_points(
        training_data, 600, np.ones(12), tree_params.max_bins
    )
    uncoalesced, coalesced = (
        sparse_forest.binned_blocks(training_data, cut_points, partitions=n)
        for n in (0, 2 * num_cores)
    )
    assert (uncoalesced.count(), coalesced.count()) == (2 * num_cores, num_cores)
    forests = [
        sparse_forest.grow_trees(blocks, cut_points, tree_params, 3, 2)
        for blocks in (uncoalesced, coalesced)
    ]
    assert forests[0] == forests[1]


def test_packed_block_stores_each_entry_once_and_round_trips_rows():
    bins = np.random.default_rng(13).poisson(0.5, (2000, 300))
    row_indices, buckets = bins.nonzero()
    entries = np.count_nonzero(bins, axis=1), buckets, bins[row_indices, buckets]
    packed_block = histograms.pack_block(
        [(np.arange(2000), np.zeros(2000, np.int32), *entries)], 300
    )
    assert len(packed_block) < 3.2 * len(row_indices)

    row_entries = histograms.build_row_entries(
        histograms.unpack_block(packed_block), tried=100 * 300
    )
    rebuilt_bins = np.zeros_like(bins)
    rebuilt_bins[
        np.arange(2000).repeat(np.diff(row_entries.offsets)), row_entries.buckets
    ] = row_entries.bins
    assert (rebuilt_bins == bins).all()
