"""Batch computation of MLlib random forest votes on IDF-weighted term counts.

MLlib searches a row's sparse vector at every node the row visits. This module evaluates each
distinct split condition once, then processes each node as a vector with one byte per row. The cost
scales with the number of nodes, so it suits shallow forests. Leaf probabilities are summed in tree
order, which makes the votes bit-identical to MLlib's.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, unwrap_udt

from versewood.functions.vectors import sparse_indices
from versewood.model.trees import Tree, paths

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_BATCH = 1 << 24


class _SplitThresholds(NamedTuple):
    """A forest's split thresholds grouped by bucket, with each bucket's start offset."""

    offsets: np.ndarray
    thresholds: np.ndarray


class _FlatTree(NamedTuple):
    """A flattened tree with children indexed before their parents, so the root is last.

    ``splits`` holds the node, condition, left child and right child indices of each internal node.
    """

    splits: list[tuple[int, int, int, int]]
    shares: np.ndarray


def vote_in_batches(
    trees: Sequence[Tree], idf: Sequence[float], counts_col: str
) -> Column:
    """Sum the leaf class probabilities across trees for each sparse vector in ``counts_col``."""
    weights, (conditions, flat_trees) = np.array(idf), _flatten_forest(trees, len(idf))
    batch_size = max(
        1,
        _BYTES_PER_BATCH
        // (len(conditions.thresholds) + flat_trees[0].shares[0].nbytes),
    )

    def score_batch(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        sizes = buckets.value_lengths().to_numpy()
        buckets = buckets.flatten().to_numpy()
        sums = _votes(
            flat_trees,
            _evaluate_splits(
                conditions, weights, sizes, buckets, counts.flatten().to_numpy()
            ),
        )
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    @arrow_udf("array<double>")
    def votes(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + batch_size)
            for start in range(0, max(1, len(buckets)), batch_size)
        )
        return pa.concat_arrays(
            [score_batch(buckets[batch], counts[batch]) for batch in batches]
        )

    return votes(sparse_indices(counts_col), unwrap_udt(counts_col)["values"])


def _flatten_forest(
    trees: Sequence[Tree], num_buckets: int
) -> tuple[_SplitThresholds, list[_FlatTree]]:
    splits = (node for tree in trees for node in tree.values() if not node.is_leaf)
    conditions = sorted({(node.split_bucket, node.threshold) for node in splits})
    buckets, thresholds = np.reshape(conditions, (-1, 2)).T.copy()
    condition_ids = {
        condition: condition_id for condition_id, condition in enumerate(conditions)
    }
    offsets = np.searchsorted(buckets, np.arange(num_buckets + 1))
    return _SplitThresholds(offsets, thresholds), [
        _flatten_tree(tree, condition_ids) for tree in trees
    ]


def _flatten_tree(tree: Tree, condition_ids: dict[tuple[int, float], int]) -> _FlatTree:
    nodes = [path[-1] for path in paths(tree)][::-1]
    positions = {node.node_no: index for index, node in enumerate(nodes)}
    splits = [
        (
            index,
            condition_ids[node.split_bucket, node.threshold],
            positions[node.left_no],
            positions[node.right_no],
        )
        for index, node in enumerate(nodes)
        if not node.is_leaf
    ]
    counts = np.array([node.class_counts for node in nodes], np.float64)
    # Use cumsum to match MLlib's left-to-right summation order.
    totals = counts.cumsum(axis=1)[:, -1:]
    return _FlatTree(
        splits, np.divide(counts, totals, out=np.zeros_like(counts), where=totals != 0)
    )


def _evaluate_splits(
    conditions: _SplitThresholds,
    weights: np.ndarray,
    sizes: np.ndarray,
    buckets: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return a mask of the rows that go right, per condition. ``sizes`` is the entries per row."""
    exceeds = (conditions.thresholds < 0).repeat(len(sizes))
    entries = np.flatnonzero((np.diff(conditions.offsets) > 0).take(buckets))
    rows, buckets = np.arange(len(sizes)).repeat(sizes).take(entries), buckets.take(
        entries
    )
    features = counts.take(entries) * weights.take(buckets)
    condition_ids, ends = conditions.offsets.take(buckets), conditions.offsets[1:].take(
        buckets
    )
    while len(rows):
        exceeds[condition_ids * len(sizes) + rows] = (
            features > conditions.thresholds.take(condition_ids)
        )
        condition_ids += 1
        remaining = np.flatnonzero(condition_ids < ends)
        rows, features, condition_ids, ends = (
            x.take(remaining) for x in (rows, features, condition_ids, ends)
        )
    return exceeds.reshape(len(conditions.thresholds), len(sizes))


def _votes(flat_trees: Sequence[_FlatTree], exceeds: np.ndarray) -> np.ndarray:
    """Compute each row's vote vector by propagating leaf indices from children up to the root."""
    votes = np.zeros((exceeds.shape[1], flat_trees[0].shares.shape[1]))
    goes_right = list(exceeds.view(np.uint8))
    for splits, probs in flat_trees:
        leaves_by_node = dict(
            enumerate(np.arange(len(probs), dtype=np.min_scalar_type(len(probs))))
        )
        for node, condition_id, left, right in splits:
            left_leaves = leaves_by_node.pop(left)
            leaves_by_node[node] = (
                left_leaves
                - (left_leaves - leaves_by_node.pop(right)) * goes_right[condition_id]
            )
        votes += probs.take(leaves_by_node[len(probs) - 1], axis=0)
    return votes
