"""Classifier hyperparameters and default column names."""

from __future__ import annotations

from dataclasses import dataclass

TEXT_COLUMN = "lyrics"
LABEL_COLUMN = "genre"

# Required columns for every song source, in corpus column order.
CORPUS_COLUMNS = ("artist_name", "track_name", "release_date", "genre", "lyrics")

SEED = 42
TRAIN_PERCENT = 80


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for text feature extraction and random forest training.

    Attributes:
        token_pattern: Java regular expression that matches one token of the lowercased text.
            The default matches runs of ASCII letters, digits and underscores.
        stop_words: Tokens to drop. None uses Spark's English list.
        num_buckets: Dimension of the hashed feature space.
        min_doc_freq: Buckets with a lower document frequency get an IDF weight of zero.
        num_trees: Number of trees. Each is trained on its own bootstrap sample.
        max_depth: Maximum number of splits from root to leaf.
        max_bins: Maximum number of bins used to discretize each feature.
        feature_subset: Features considered per node; "auto" is the square root of their count.
        subsampling_rate: Size of a bootstrap sample relative to the training set.
        min_rows_per_node: Minimum number of rows in each child node after a split.
        min_gain: Minimum decrease in Gini impurity required for a split.
        balance_labels: Weight rows so that all classes contribute equally, regardless of size.
        max_labels: Maximum number of distinct labels; exceeding it fails the fit. Every tree node
            stores a count per label, so this guards against fitting to an ID column by mistake.
        seed: Random seed for bootstrap and feature sampling.
    """

    token_pattern: str = r"\w+"
    stop_words: tuple[str, ...] | None = None
    num_buckets: int = 10_000
    min_doc_freq: int = 0
    num_trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    feature_subset: str = "auto"
    subsampling_rate: float = 1.0
    min_rows_per_node: int = 1
    min_gain: float = 0.0
    balance_labels: bool = False
    max_labels: int = 10_000
    seed: int = SEED


DEFAULT_SETTINGS = Settings()
