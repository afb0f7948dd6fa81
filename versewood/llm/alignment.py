"""Near-duplicate verification using shingle sequence alignment.

The similarity of two texts is ``matched / (a + b - matched)``, where ``a`` and ``b`` are their
shingle counts and ``matched`` is the length of their longest common subsequence (LCS). For edits
that do not reorder content, this equals the Jaccard similarity of their shingles.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from versewood.llm.order_minhash import Shingles

_INITIAL_BAND_MARGIN = 16
_MAX_CELLS_PER_BATCH = 1 << 22


def min_required_matches(count_a, count_b, threshold: float):
    """Return the minimum matches needed to reach a similarity threshold, given shingle counts."""
    return np.ceil((count_a + count_b) * threshold / (1 + threshold) - 1e-9).astype(
        np.int64
    )


def banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Return the LCS length within a band that has ``margin`` extra diagonals on each side.

    Uses a bit-parallel algorithm that stores each band row as one integer (Hyyrö, 2004). A zero
    bit marks a column where the LCS grows, and is counted when it is shifted out of the band.
    """
    width = len(longer) - len(shorter) + 2 * margin + 1
    windows = sliding_window_view(np.pad(longer, margin), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(longer), bool), margin), width)
    row = (1 << width) - 1
    high_bit = 1 << (width - 1)
    shifted_matches = 0
    batch_size = max(1, _MAX_CELLS_PER_BATCH // width)
    for start in range(0, len(shorter), batch_size):
        rows = slice(start, start + batch_size)
        is_equal = (windows[rows] == shorter[rows, None]) & in_bounds[rows]
        masks = np.packbits(is_equal, axis=1, bitorder="little")
        for mask in (
            np.ascontiguousarray(masks).view(f"V{masks.shape[1]}").ravel().tolist()
        ):
            match_bits = row & int.from_bytes(mask, "little")
            row = (row + match_bits) | (row - match_bits)
            shifted_matches += ~row & 1
            row = row >> 1 | high_bit
    return shifted_matches + width - row.bit_count()


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity of two shingle sequences is at least ``threshold``.

    The alignment band is widened until the result is conclusive.
    """
    shorter, longer = sorted((a, b), key=len)
    required_matches = int(min_required_matches(len(a), len(b), threshold))
    # An alignment outside this margin skips too many shingles of the shorter text to qualify.
    max_margin = len(shorter) - required_matches
    margin = -1
    while margin < max_margin:
        margin = min(max(8 * margin, _INITIAL_BAND_MARGIN), max_margin)
        if banded_lcs_length(shorter, longer, margin) >= required_matches:
            return True
    return False


def merge_similar_clusters(
    shingles: Shingles, cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge clusters that contain similar texts, keeping the smaller cluster id.

    Texts in the same cluster are never compared, so a group of near-duplicates needs one alignment
    per text. Pairs ruled out by their lengths or parity bitmaps are also skipped.
    """
    cluster_ids = cluster_ids.copy()
    counts = shingles.counts
    bitmaps = _parity_bitmaps(shingles)
    for i in range(len(counts) - 1):
        candidates = i + 1 + np.flatnonzero(cluster_ids[i + 1 :] != cluster_ids[i])
        if not len(candidates):
            break
        sizes = counts[candidates]
        max_unmatched = (
            counts[i] + sizes - 2 * min_required_matches(counts[i], sizes, threshold)
        )
        length_mask = np.abs(sizes - counts[i]) <= max_unmatched
        candidates = candidates[length_mask]
        max_unmatched = max_unmatched[length_mask]
        excess = (
            np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(1, np.int64)
            - max_unmatched
        )
        eligible = np.flatnonzero(excess <= 0)
        for j in candidates[eligible[np.argsort(excess[eligible])]]:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            if min_id != max_id and are_similar(
                *map(shingles.of_text, (i, j)), threshold
            ):
                cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids


def _parity_bitmaps(shingles: Shingles) -> np.ndarray:
    """Build one bitmap per text by toggling a bit for each labelled shingle.

    Matched shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on
    the number of unmatched shingles.
    """
    num_texts = len(shingles.counts)
    bitmap_words = 1 + 4 * len(shingles.hashes) // (64 * num_texts)
    bit_indices = shingles.owners * 64 * bitmap_words + (
        shingles.labelled % (64 * bitmap_words)
    ).view(np.int64)
    bitmaps = np.zeros(num_texts * bitmap_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps, bit_indices >> 6, np.uint64(1) << (bit_indices & 63).view(np.uint64)
    )
    return bitmaps.reshape(num_texts, bitmap_words)
