"""Isolation forests (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(num_samples: int) -> float:
    """Return the mean leaf depth of a random binary tree that isolates ``num_samples`` samples."""
    if num_samples <= 2:
        return max(num_samples - 1, 0)
    return (
        2 * (math.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as arrays with one row per tree.

    Nodes are in heap order: node ``i`` has children ``2i`` and ``2i + 1``. A sample goes right if
    its feature exceeds the threshold. Thresholds at and below a leaf are infinite, so every
    traversal takes ``height`` steps and ends at the node that stores the leaf's path length.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    height: int
    points_per_tree: int

    @classmethod
    def fit(
        cls, samples: np.ndarray, num_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subset of the rows of ``samples``."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(samples))
        height = max(sample_size - 1, 0).bit_length()
        shape = (num_trees, 2 << height)
        forest = cls(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros(shape),
            height,
            sample_size,
        )
        for tree in range(num_trees):
            forest._grow(
                tree,
                1,
                samples[rng.choice(len(samples), sample_size, replace=False)],
                rng,
            )
        return forest

    def _grow(
        self, tree: int, node: int, samples: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            path_length = depth + expected_path_length(len(samples))
            self.path_lengths[tree, node << (self.height - depth)] = path_length
            return
        feature = rng.choice(splittable_features)
        values = samples[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree, node], self.thresholds[tree, node] = feature, threshold
        self._grow(tree, 2 * node, samples[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, samples[values > threshold], rng)

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where shorter paths score higher.

        All scores are 0.5 if the forest was fitted on fewer than two samples.
        """
        if self.points_per_tree < 2:
            return np.full(len(samples), 0.5)
        row_indices = np.arange(len(samples))
        total_length = np.zeros(len(samples))
        for features, thresholds, lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(samples), int)
            for _ in range(self.height):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_length += lengths[nodes]
        return 2 ** (
            -total_length
            / len(self.features)
            / expected_path_length(self.points_per_tree)
        )
