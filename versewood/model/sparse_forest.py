"""Random forest training on sparse term counts, with cost proportional to the nonzero entries.

The algorithm follows MLlib: Poisson bootstrap sampling, a random subset of buckets per node, binned
thresholds, Gini gain, and merging of sibling leaves that predict the same class. One Spark job
trains a level of all trees. Tasks build partial histograms, which are shuffled and summed by tree,
and only the chosen splits are collected to the driver.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    posexplode,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from versewood.functions.vectors import sparse_indices
from versewood.model.histograms import (
    LevelSplits,
    TreeParams,
    merge_histograms,
    candidates,
    choose_splits,
    count,
    histogram_of_totals,
    count_open_nodes,
    pack_block,
    build_row_entries,
    unpack_block,
)
from versewood.model.stages import LABEL_INDEX, TERM_COUNTS
from versewood.model.trees import Node, Tree
from versewood.settings import Settings

BLOCK_ENTRIES = 3 << 20

# Python task startup costs about as much as counting a block, so each task gets several partitions.
_MAX_PARTITIONS_PER_TASK = 8

# Limits the size of the candidate bucket broadcast. Wider levels are split across several jobs.
_CANDIDATES_PER_PASS = 1 << 24

_SPLITS_SCHEMA = (
    "tree_no int, position int, counts array<double>, bucket int, cut int, gain double, "
    "left array<bigint>, right array<bigint>"
)


def find_cut_points(
    df: DataFrame,
    size: int,
    idf: np.ndarray,
    max_bins: int,
    doc_freq: Sequence[int] | None = None,
) -> list[np.ndarray]:
    """Compute each bucket's candidate cut points, as term counts, from all ``size`` rows.

    A bucket with zero IDF weight is a constant feature and gets no cuts. Most term counts are 1, so
    if the document frequencies are given as ``doc_freq``, only counts above 1 are aggregated.
    """
    values = posexplode(unwrap_udt(TERM_COUNTS)["values"]).alias("place", "value")
    entries_df = df.select(sparse_indices(TERM_COUNTS).alias("buckets"), values)
    frequencies = (
        (entries_df if doc_freq is None else entries_df.where(col("value") > 1))
        .select(get("buckets", "place").alias("bucket"), "value")
        .groupBy("bucket", "value")
        .count()
        .toArrow()
        .sort_by([("bucket", "ascending"), ("value", "ascending")])
    )
    buckets, values, counts = (column.to_numpy() for column in frequencies.columns)
    if doc_freq is not None:
        num_ones = doc_freq - np.bincount(buckets, counts, len(idf)).astype(np.int64)
        buckets_with_ones = np.flatnonzero(num_ones)
        positions = np.searchsorted(buckets, buckets_with_ones)
        buckets, values = np.insert(buckets, positions, buckets_with_ones), np.insert(
            values, positions, 1
        )
        counts = np.insert(counts, positions, num_ones[buckets_with_ones])
    starts = np.searchsorted(buckets, np.arange(1, len(idf)))
    return [
        _compute_cut_points(*value_counts, size, max_bins) if weight else np.empty(0)
        for weight, *value_counts in zip(
            idf, np.split(values, starts), np.split(counts, starts)
        )
    ]


def _compute_cut_points(
    values: np.ndarray, counts: np.ndarray, size: int, max_bins: int
) -> np.ndarray:
    """Return the midpoints between values, reduced to approximate quantiles if too many."""
    if num_zeros := size - counts.sum():
        values = np.append(0, values)
        counts = np.append(num_zeros, counts)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cuts = []
    for midpoint, cumulative_count, next_count in zip(
        midpoints, np.cumsum(counts), counts[1:]
    ):
        if cumulative_count + next_count / 2 > (len(cuts) + 1) * size / max_bins:
            cuts.append(midpoint)
    return np.array(cuts)


def binned_blocks(
    df: DataFrame,
    cuts: Sequence[np.ndarray],
    block_entries: int = BLOCK_ENTRIES,
    partitions: int | None = None,
) -> DataFrame:
    """Pack ``label_index`` and binned ``term_counts`` in blocks of about ``block_entries`` entries.

    Bootstrap sampling depends on a row's partition and its position within it. If the partition
    count is given as ``partitions``, they are coalesced to suit the number of cores. This happens
    after row ids are assigned, so it does not affect the trees.
    """
    num_buckets = len(cuts)
    sizes = [len(bucket_cuts) for bucket_cuts in cuts]
    offsets = np.cumsum([0, *sizes])
    cut_keys = (np.repeat(np.arange(num_buckets), sizes) << 32) + np.concatenate(
        cuts
    ).astype(np.int64)

    def assign_bins(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        entry_keys = (buckets.astype(np.int64) << 32) + values.astype(np.int64)
        return (np.searchsorted(cut_keys, entry_keys) - offsets[buckets]).astype(
            np.int32
        )

    unit_count_bins = assign_bins(np.arange(num_buckets), np.ones(num_buckets))

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids, labels, buckets, values = batch.columns
        lengths = buckets.value_lengths().to_numpy()
        buckets = buckets.flatten().to_numpy()
        values = values.flatten().to_numpy()
        bins = unit_count_bins.take(buckets)
        repeated = np.flatnonzero(values != 1)
        bins[repeated] = assign_bins(buckets[repeated], values[repeated])
        return ids.to_numpy(), labels.to_numpy(), lengths, buckets, bins

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, num_entries = [], 0
        for batch in batches:
            parts.append(bin_batch(batch))
            num_entries += len(batch) + len(parts[-1][-1])
            if num_entries >= block_entries:
                yield pa.record_batch({"block": [pack_block(parts, num_buckets)]})
                parts, num_entries = [], 0
        if parts:
            yield pa.record_batch({"block": [pack_block(parts, num_buckets)]})

    indexed_df = df.select(
        monotonically_increasing_id().alias("id"),
        col(LABEL_INDEX).cast("int"),
        sparse_indices(TERM_COUNTS).alias("buckets"),
        unwrap_udt(TERM_COUNTS)["values"].alias("values"),
    )
    if partitions:
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(partitions / (num_cores * _MAX_PARTITIONS_PER_TASK))
        indexed_df = indexed_df.coalesce(num_cores * num_waves)
    return indexed_df.mapInArrow(to_blocks, "block binary")


def build_tree_params(settings: Settings, class_weights: Sequence[float]) -> TreeParams:
    """Build the training parameters for tasks. The last class is reserved for unknown labels."""
    weights = class_weights if settings.balance_labels else [1.0] * len(class_weights)
    return TreeParams(
        settings.num_buckets,
        _feature_subset_size(settings),
        settings.max_bins,
        settings.subsampling_rate,
        settings.min_rows_per_node,
        settings.min_gain,
        np.array([*weights, 1.0]),
        settings.seed % (1 << 64),
    )


def _feature_subset_size(settings: Settings) -> int:
    num_buckets = settings.num_buckets
    strategy = settings.feature_subset.lower()
    size_by_strategy = {
        "auto": num_buckets if settings.num_trees == 1 else math.sqrt(num_buckets),
        "all": num_buckets,
        "sqrt": math.sqrt(num_buckets),
        "log2": max(1, math.log2(num_buckets)),
        "onethird": num_buckets / 3,
    }
    if strategy in size_by_strategy:
        return math.ceil(size_by_strategy[strategy])
    return (
        min(int(strategy), num_buckets)
        if strategy.isdigit()
        else math.ceil(float(strategy) * num_buckets)
    )


def grow_trees(
    blocks: DataFrame,
    thresholds: Sequence[np.ndarray],
    params: TreeParams,
    num_trees: int,
    max_depth: int,
) -> list[Tree]:
    """Train trees on :func:`binned_blocks`. ``thresholds`` are the cut points as feature values."""
    return IncrementalForestBuilder(blocks, thresholds, params, num_trees).trees(
        max_depth
    )


class IncrementalForestBuilder:
    """Grows trees lazily to the requested depth, computing each level only once.

    Random sampling is independent of the final depth, so a shallow forest matches the top levels
    of any deeper one.
    """

    def __init__(
        self,
        blocks: DataFrame,
        thresholds: Sequence[np.ndarray],
        params: TreeParams,
        num_trees: int,
    ):
        self._blocks = blocks
        self._thresholds = thresholds
        self._rules = params
        self._saplings = [_TreeBuilder(params.class_weights) for _ in range(num_trees)]
        self._growing = threading.Lock()

    def trees(self, max_depth: int) -> list[Tree]:
        """Return the trees with at most ``max_depth`` splits on any root-to-leaf path."""
        with self._growing:
            while active_trees := self._next_pass(max(1, max_depth)):
                for tree_no, splits in _split_level(
                    self._blocks, active_trees, self._rules
                ).items():
                    self._saplings[tree_no].extend(splits, self._thresholds)
            return [builder.pruned(max_depth) for builder in self._saplings]

    def _next_pass(self, max_depth: int) -> dict[int, _TreeBuilder]:
        """Select the trees that need another level, up to the candidate limit of one broadcast."""
        active_trees, num_candidates = {}, 0
        for tree_no, tree in enumerate(self._saplings):
            if (
                len(tree.levels) < max_depth
                and count_open_nodes(tree.levels)
                and num_candidates < _CANDIDATES_PER_PASS
            ):
                active_trees[tree_no] = tree
                num_candidates += count_open_nodes(tree.levels) * self._rules.tried
        return active_trees


def _split_level(
    blocks: DataFrame, active_trees: dict[int, _TreeBuilder], params: TreeParams
) -> dict[int, list[Row]]:
    """Find the best splits for each active tree's open nodes, ordered by node position."""
    sc = blocks.sparkSession.sparkContext
    broadcast_state = sc.broadcast(_to_broadcast_state(active_trees, params))
    schema = StructType.fromDDL(_SPLITS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_candidates = sum(
            candidate_buckets.size
            for _, candidate_buckets, _ in broadcast_state.value.values()
        )
        for block in (
            unpack_block(blob.as_buffer())
            for batch in batches
            for blob in batch["block"]
        ):
            row_entries = build_row_entries(block, num_candidates)
            for tree_no, (
                levels,
                candidate_buckets,
                _,
            ) in broadcast_state.value.items():
                levels = list(map(LevelSplits._make, levels))
                histogram = count(
                    block, tree_no, levels, candidate_buckets, params, row_entries
                )
                yield pa.record_batch(
                    {"tree_no": [tree_no], "histogram": [histogram.tobytes()]}
                )

    def reduce_to_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for tree_no, tree_rows in groupby(rows, lambda row: row[0].as_py()):
            partials = (
                np.frombuffer(blob.as_py(), np.int64).reshape(2, -1)
                for _, blob in tree_rows
            )
            _, candidate_buckets, totals = broadcast_state.value[tree_no]
            splits = choose_splits(
                merge_histograms(chain(partials, [totals])),
                tree_no,
                candidate_buckets,
                params,
            )
            yield pa.RecordBatch.from_pylist(list(splits), arrow_schema)

    try:
        best_splits = (
            blocks.mapInArrow(build_histograms, "tree_no bigint, histogram binary")
            .repartitionById(
                min(len(active_trees), sc.defaultParallelism),
                col("tree_no").cast("int"),
            )
            .sortWithinPartitions("tree_no")
            .mapInArrow(reduce_to_splits, schema)
            .collect()
        )
    finally:
        broadcast_state.destroy()
    splits_by_tree = defaultdict(list)
    for split in sorted(best_splits, key=lambda split: split.position):
        splits_by_tree[split.tree_no].append(split)
    return splits_by_tree


def _to_broadcast_state(
    active_trees: dict[int, _TreeBuilder], params: TreeParams
) -> dict[int, tuple]:
    """Return each tree's levels, candidate buckets and known totals.

    Uses plain tuples because broadcast variables do not serialize class definitions.
    """
    return {
        tree_no: (
            [tuple(level) for level in tree.levels],
            candidates(tree_no, tree.levels, params),
            histogram_of_totals(np.array(tree.totals, ndmin=2), params),
        )
        for tree_no, tree in active_trees.items()
    }


def _make_leaf(node_no: int, class_counts: Sequence[float]) -> Node:
    return Node(node_no, -1, 0.0, -1, -1, 0.0, class_counts)


class _TreeBuilder:
    """Builds a tree level by level. The children of node n are 2n + 1 and 2n + 2.

    Below the root, ``totals`` holds each open node's sampled row count per class.
    """

    def __init__(self, class_weights: np.ndarray):
        self.nodes: Tree = {}
        self.levels: list[LevelSplits] = []
        self.totals: list[Sequence[int]] = []
        self._open = [0]
        self._class_weights = class_weights

    def extend(self, splits: Sequence[Row], thresholds: Sequence[np.ndarray]) -> None:
        """Split the open nodes. Their impure children become the next level's open nodes."""
        num_nodes = len(splits)
        level = LevelSplits(
            np.zeros(num_nodes, int),
            np.zeros(num_nodes, int),
            np.full((num_nodes, 2), -1),
        )
        parents, self._open, self.totals = self._open, [], []
        for node_no, (_, position, counts, bucket, cut, gain, *child_totals) in zip(
            parents, splits
        ):
            if bucket is None:
                self.nodes[node_no] = _make_leaf(node_no, counts)
                continue
            threshold = float(thresholds[bucket][cut])
            children = (2 * node_no + 1, 2 * node_no + 2)
            self.nodes[node_no] = Node(
                node_no, bucket, threshold, *children, gain, counts
            )
            level.buckets[position], level.cuts[position] = bucket, cut
            for side, (child_no, totals) in enumerate(zip(children, child_totals)):
                self.nodes[child_no] = _make_leaf(
                    child_no, (self._class_weights * totals).tolist()
                )
                if np.count_nonzero(totals) > 1:
                    level.children[position, side] = len(self._open)
                    self._open.append(child_no)
                    self.totals.append(totals)
        self.levels.append(level)

    def pruned(self, max_depth: int) -> Tree:
        """Return the tree pruned to ``max_depth``, merging sibling leaves of the same class."""
        tree = {
            node_no: (
                node
                if node_no < 2**max_depth - 1
                else _make_leaf(node_no, node.class_counts)
            )
            for node_no, node in self.nodes.items()
            if node_no < 2 ** (max_depth + 1) - 1
        }
        for node in sorted(tree.values(), reverse=True):
            if node.is_leaf:
                continue
            left = tree[node.left_no]
            right = tree[node.right_no]
            if (
                left.is_leaf
                and right.is_leaf
                and left.commonest_class == right.commonest_class
            ):
                del tree[node.left_no], tree[node.right_no]
                tree[node.node_no] = _make_leaf(node.node_no, node.class_counts)
        return tree
