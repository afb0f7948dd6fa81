"""Executor-side training for one forest level: histogram sparse row blocks and choose splits.

Each bucket's values are binned, and only entries above bin 0 are stored and counted. Bin 0 counts
are derived from the node totals. All counts are integers, so their sums do not depend on how the
rows are partitioned into blocks.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOOKUP_CELLS = 1 << 21
_ENTRIES_PER_BATCH = 1 << 16
_MAX_POISSON_DRAWS = 13

# Approximate cost of reading an entry by row, relative to reading it by bucket.
_ROW_COST = 3

# Sorting a block by row is worthwhile once bucket scans would exceed this many reads per entry.
_SORT_COST = 32


class TreeParams(NamedTuple):
    """Tree training parameters. ``tried`` is the number of candidate buckets per node."""

    num_buckets: int
    tried: int
    max_bins: int
    subsampling_rate: float
    min_rows: int
    min_gain: float
    class_weights: np.ndarray
    seed: int


class LevelSplits(NamedTuple):
    """The splits of one tree level's open nodes. Rows up to and including bin ``cut`` go left.

    ``children`` holds the left and right child's positions among the next level's open nodes, or
    -1 for rows that have reached a leaf.
    """

    buckets: np.ndarray
    cuts: np.ndarray
    children: np.ndarray


class Block(NamedTuple):
    """A block of training rows, with entries in bucket-major (CSC) order."""

    ids: np.ndarray
    labels: np.ndarray
    bucket_offsets: np.ndarray
    bucket_rows: np.ndarray
    bucket_bins: np.ndarray


class RowEntries(NamedTuple):
    """A block's entries in row-major (CSR) order."""

    offsets: np.ndarray
    buckets: np.ndarray
    bins: np.ndarray


def pack_block(parts: Sequence[tuple[np.ndarray, ...]], num_buckets: int) -> bytes:
    """Serialize (ids, labels, entries per row, buckets, bins) tuples into one :class:`Block`."""
    ids, labels, sizes, buckets, bins = map(np.concatenate, zip(*parts))
    rows = np.repeat(_downcast(np.arange(len(ids))), sizes)
    if not bins.all():
        rows, buckets, bins = (values[bins > 0] for values in (rows, buckets, bins))
    buffer = io.BytesIO()
    for array in Block(
        ids, labels, *_to_bucket_major(rows, buckets, _downcast(bins), num_buckets)
    ):
        np.save(buffer, array)
    return buffer.getvalue()


def _to_bucket_major(
    rows: np.ndarray, buckets: np.ndarray, bins: np.ndarray, num_buckets: int
) -> tuple:
    """Sort entries by (bucket, bin, row) and return the bucket offsets, rows and bins."""
    row_bits, bin_bits = (
        int(values.max(initial=0)).bit_length() for values in (rows, bins)
    )
    keys = buckets.astype(np.int64)
    for bits, values in ((bin_bits, bins), (row_bits, rows)):
        keys <<= bits
        keys |= values
    keys.sort()
    offsets = np.searchsorted(keys, np.arange(num_buckets + 1) << (bin_bits + row_bits))
    rows = keys.astype(rows.dtype) & ((1 << row_bits) - 1)
    keys >>= row_bits
    return offsets, rows, keys.astype(bins.dtype) & ((1 << bin_bits) - 1)


def unpack_block(content: pa.Buffer | bytes) -> Block:
    """Deserialize a block written by :func:`pack_block`."""
    reader = pa.BufferReader(content)
    return Block(*(np.load(reader) for _ in Block._fields))


def build_row_entries(block: Block, tried: int) -> RowEntries | None:
    """Build row-major entries if the total candidate count ``tried`` justifies the sort."""
    sizes = np.diff(block.bucket_offsets)
    if tried <= _SORT_COST * len(sizes):
        return None
    buckets = _downcast(np.arange(len(sizes))).repeat(sizes)
    return RowEntries(
        *_to_bucket_major(buckets, block.bucket_rows, block.bucket_bins, len(block.ids))
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bootstrap(ids: np.ndarray, tree_no: int, params: TreeParams) -> np.ndarray:
    """Return each row's bootstrap count for a tree, as a Poisson draw from a hash of its id."""
    salt = np.random.SeedSequence([params.seed, tree_no]).generate_state(1, np.uint64)
    hashes = ids.astype(np.uint64)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes += salt
    shifted = np.empty_like(hashes)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= np.right_shift(hashes, np.uint64(shift), out=shifted)
        hashes *= np.uint64(factor)
    hashes >>= np.uint64(32)
    uniform = hashes.astype(np.uint32)
    rate = params.subsampling_rate
    cdf = 0.0
    sample_counts = np.zeros(len(ids), np.uint8)
    for k in range(_MAX_POISSON_DRAWS):
        cdf += math.exp(-rate) * rate**k / math.factorial(k)
        exceeds_cdf = uniform > np.uint32(min(cdf, 1) * 0xFFFFFFFF)
        if not exceeds_cdf.any():
            break
        sample_counts += exceeds_cdf.view(np.uint8)
    return sample_counts


def count_open_nodes(levels: Sequence[LevelSplits]) -> int:
    """Count the nodes in the next level that may still be split."""
    return int(levels[-1].children.max()) + 1 if levels else 1


def candidates(
    tree_no: int, levels: Sequence[LevelSplits], params: TreeParams
) -> np.ndarray:
    """Sample candidate buckets for each open node, independently of the final tree depth."""
    rng = np.random.default_rng([params.seed, tree_no, len(levels) + 1])
    nodes = range(count_open_nodes(levels))
    candidate_buckets = np.sort(
        [rng.choice(params.num_buckets, params.tried, replace=False) for _ in nodes]
    )
    return _downcast(candidate_buckets)


def _scan_by_bucket(
    block: Block,
    row_node_ids: np.ndarray,
    node_ids: np.ndarray,
    candidate_buckets: np.ndarray,
    nodes: np.ndarray,
) -> Iterator[tuple]:
    """Scan each node's candidate buckets, yielding (candidate index, row, bin) for its rows."""
    subset_size = candidate_buckets.shape[1]
    buffer = block.bucket_rows.data
    indices = (nodes[:, None] * subset_size + np.arange(subset_size)).ravel()
    buckets = candidate_buckets.take(indices)
    bucket_node_ids = node_ids.take(indices // subset_size)
    starts = block.bucket_offsets.take(buckets)
    ends = block.bucket_offsets[1:].take(buckets)
    sizes = ends - starts
    offsets = _sizes_to_offsets(sizes)
    bounds = np.unique(
        np.searchsorted(offsets, np.arange(0, offsets[-1], _ENTRIES_PER_BATCH))
    )
    for first, last in zip(bounds, [*bounds[1:], len(sizes)]):
        batch = slice(first, last)
        runs = [
            buffer[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        rows = np.frombuffer(b"".join(runs), block.bucket_rows.dtype).astype(np.intp)
        (hits,) = (
            row_node_ids.take(rows, mode="wrap")
            == bucket_node_ids[batch].repeat(sizes[batch])
        ).nonzero()
        batch_offsets = offsets[first : last + 1] - offsets[first]
        hits_per_run = np.diff(hits.searchsorted(batch_offsets))
        bins = block.bucket_bins.take(
            hits + (starts[batch] - batch_offsets[:-1]).repeat(hits_per_run)
        )
        yield indices[batch].repeat(hits_per_run), rows.take(hits), bins


def _scan_by_row(
    entries: RowEntries,
    num_buckets: int,
    row_node_ids: np.ndarray,
    node_ids: np.ndarray,
    candidate_buckets: np.ndarray,
    nodes: np.ndarray,
) -> Iterator[tuple]:
    """Yield the same entries as :func:`_scan_by_bucket` by scanning each node's rows instead."""
    subset_size = candidate_buckets.shape[1]
    batch_size = max(1, _LOOKUP_CELLS // num_buckets)
    for start in range(0, len(nodes), batch_size):
        batch = nodes[start : start + batch_size]
        lookup_offsets = np.full(len(node_ids), -1)
        lookup_offsets[batch] = np.arange(len(batch)) * num_buckets
        lookup = np.zeros(len(batch) * num_buckets, np.min_scalar_type(subset_size))
        lookup[lookup_offsets[batch, None] + candidate_buckets[batch]] = np.arange(
            1, subset_size + 1
        )
        position_by_id = np.full(int(node_ids.max()) + 2, -1)
        position_by_id[node_ids[batch]] = batch
        rows = np.flatnonzero((position_by_id >= 0).take(row_node_ids, mode="clip"))
        rows = rows[np.argsort(row_node_ids[rows], kind="stable")]
        node_positions, buffer = (
            position_by_id.take(row_node_ids[rows]),
            entries.buckets.data,
        )
        starts, ends = entries.offsets[rows], entries.offsets[rows + 1]
        runs = [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        cells = lookup_offsets[node_positions].repeat(ends - starts)
        cells += np.frombuffer(b"".join(runs), entries.buckets.dtype)
        slots = lookup.take(cells, mode="wrap")
        offsets = _sizes_to_offsets(ends - starts)
        hits = np.flatnonzero(slots > 0)
        run_indices = offsets.searchsorted(hits, side="right") - 1
        bins = entries.bins[hits + starts[run_indices] - offsets[run_indices]]
        yield node_positions[run_indices] * subset_size + slots[hits] - 1, rows[
            run_indices
        ], bins


def _route(
    block: Block, is_sampled: np.ndarray, levels: Sequence[LevelSplits]
) -> tuple:
    """Route rows to nodes and return each row's node id, plus each open node's id and row count.

    Most rows have no entry in the split bucket, so a left child inherits its parent's id and only
    the rows that go right are updated. Those rows are stored at the end of the bucket.
    """
    id_dtype = np.min_scalar_type(1 + sum(len(level.cuts) for level in levels))
    row_node_ids = is_sampled.astype(id_dtype)
    nodes = [(1, np.count_nonzero(is_sampled))]
    new_id = 1
    for level in levels:
        parents, nodes = nodes, []
        for (node_id, size), bucket, cut, children in zip(
            parents, *(array.tolist() for array in level)
        ):
            new_id, right_rows = new_id + 1, ()
            if size and max(children) >= 0:
                start, end = block.bucket_offsets[bucket : bucket + 2].tolist()
                if cut:
                    start += np.count_nonzero(block.bucket_bins[start:end] <= cut)
                rows = block.bucket_rows[start:end].astype(np.intp)
                right_rows = rows.compress(row_node_ids.take(rows) == node_id)
                row_node_ids[right_rows] = new_id
            sides = (node_id, size - len(right_rows)), (new_id, len(right_rows))
            nodes += [side for side, child in zip(sides, children) if child >= 0]
    node_ids, sizes = np.transpose(nodes)
    return row_node_ids, node_ids.astype(id_dtype), sizes


def histogram_of_totals(totals: np.ndarray, params: TreeParams) -> np.ndarray:
    """Build a histogram holding only ``totals``, the sampled row counts per open node and class."""
    nodes, labels = totals.nonzero()
    cells_per_node = params.tried * params.max_bins * len(params.class_weights)
    return np.stack(
        [nodes * cells_per_node + labels, totals[nodes, labels].astype(np.int64)]
    )


def count(
    block: Block,
    tree_no: int,
    levels: Sequence[LevelSplits],
    candidate_buckets: np.ndarray,
    params: TreeParams,
    row_entries: RowEntries | None = None,
) -> np.ndarray:
    """Build a sparse histogram of a tree's sample: one row of sorted cells and one of counts.

    A cell encodes an open node, one of its :func:`candidates`, a bin and a class. Bin 0 of a node's
    first bucket is reserved for its totals. Only the root's totals are counted, since a split
    determines those of its children. Each node is scanned by bucket, or by row if ``row_entries``
    is given and that is cheaper.
    """
    sample_counts = bootstrap(block.ids, tree_no, params)
    num_classes = len(params.class_weights)
    row_node_ids, node_ids, sizes = _route(block, sample_counts > 0, levels)
    totals = [] if levels else np.bincount(block.labels, sample_counts)
    partials = [histogram_of_totals(np.array([totals]), params)]

    row_reads = sizes * (len(block.bucket_rows) / len(row_node_ids))
    bucket_reads = (
        block.bucket_offsets[1:].take(candidate_buckets)
        - block.bucket_offsets.take(candidate_buckets)
    ).sum(1)
    use_row_scan = (row_reads * _ROW_COST <= bucket_reads) & (row_entries is not None)
    bucket_scan_nodes, row_scan_nodes = (
        np.flatnonzero(mask & (sizes > 0)) for mask in (~use_row_scan, use_row_scan)
    )
    for indices, rows, bins in chain(
        _scan_by_bucket(
            block, row_node_ids, node_ids, candidate_buckets, bucket_scan_nodes
        ),
        _scan_by_row(
            row_entries,
            params.num_buckets,
            row_node_ids,
            node_ids,
            candidate_buckets,
            row_scan_nodes,
        ),
    ):
        cells = (indices * params.max_bins + bins) * num_classes + block.labels.take(
            rows
        )
        partials.append(_sum_adjacent_duplicates(cells, sample_counts.take(rows)))
    return add(*partials)


def _sum_adjacent_duplicates(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = np.ones(len(cells), bool)
    is_run_start[1:] = cells[1:] != cells[:-1]
    (run_starts,) = is_run_start.nonzero()
    return cells[run_starts], np.add.reduceat(counts, run_starts, dtype=np.int64)


def add(*histograms: np.ndarray) -> np.ndarray:
    """Sum histograms by cell."""
    cells, counts = map(np.concatenate, zip(*histograms))
    order = np.argsort(cells, kind="stable")
    return np.stack(_sum_adjacent_duplicates(cells[order], counts[order]))


def merge_histograms(histograms: Iterable[np.ndarray]) -> np.ndarray:
    """Sum histograms incrementally, re-sorting once new cells exceed three times the sum's size."""
    pending, num_cells = [], 0
    for histogram in histograms:
        pending.append(histogram)
        num_cells += histogram.shape[1]
        if num_cells > 4 * pending[0].shape[1]:
            pending = [add(*pending)]
            num_cells = pending[0].shape[1]
    return add(*pending)


def choose_splits(
    histogram: np.ndarray,
    tree_no: int,
    candidate_buckets: np.ndarray,
    params: TreeParams,
) -> Iterator[dict]:
    """Yield each open node's class ``counts`` and its best split, if any reduces Gini impurity.

    ``counts`` is class-weighted; a split's ``left`` and ``right`` are unweighted row counts.
    """
    num_classes = len(params.class_weights)
    cells_per_node = params.tried * params.max_bins * num_classes
    starts = np.searchsorted(
        histogram[0], np.arange(1, len(candidate_buckets)) * cells_per_node
    )
    for position, (cells, counts) in enumerate(np.split(histogram, starts, axis=1)):
        keys, key_indices = np.unique(
            cells % cells_per_node // num_classes, return_inverse=True
        )
        bin_counts = np.zeros((max(1, len(keys)), num_classes), np.int64)
        bin_counts[key_indices, cells % num_classes] = counts
        slots, bins = np.divmod(keys[1:], params.max_bins)
        split = _find_best_split(
            bin_counts[0],
            bin_counts[1:],
            candidate_buckets[position][slots],
            bins,
            params,
        )
        weighted_counts = bin_counts[0] * params.class_weights
        yield {
            "tree_no": tree_no,
            "position": position,
            "counts": weighted_counts,
            **split,
        }


def _find_best_split(
    totals: np.ndarray,
    bin_counts: np.ndarray,
    buckets: np.ndarray,
    bins: np.ndarray,
    params: TreeParams,
) -> dict:
    """Evaluate a cut just below each bin and return the best split. Ties go to the first."""
    cumulative = np.cumsum(bin_counts, axis=0)
    right = (
        cumulative[np.searchsorted(buckets, buckets, side="right") - 1]
        - cumulative
        + bin_counts
    )
    left = totals - right
    valid_splits = np.flatnonzero(
        np.minimum(left.sum(axis=1), right.sum(axis=1)) >= params.min_rows
    )
    if not len(valid_splits):
        return {}
    child_totals = left, right
    left, right = (
        counts[valid_splits] * params.class_weights for counts in child_totals
    )
    left_weight = left.sum(axis=1)
    right_weight = right.sum(axis=1)
    # This form of the Gini gain is exactly 0 when both children have the same class distribution.
    distance = np.square(
        left / left_weight[:, None] - right / right_weight[:, None]
    ).sum(axis=1)
    gains = (
        distance * left_weight * right_weight / np.square(left_weight + right_weight)
    )
    best = gains.argmax()
    if gains[best] <= 0 or gains[best] < params.min_gain:
        return {}
    index = valid_splits[best]
    return {
        "bucket": int(buckets[index]),
        "cut": bins[index - 1] if index and buckets[index - 1] == buckets[index] else 0,
        "gain": gains[best],
        "left": child_totals[0][index],
        "right": child_totals[1][index],
    }
