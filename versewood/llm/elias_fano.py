"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value.

The low bits of the values are packed contiguously. For the high bits, value ``i`` sets bit
``high + i`` of a bit vector. Lookups are vectorised and operate directly on the packed arrays,
which may be memory-mapped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from versewood.llm.batches import sizes_to_offsets

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BITS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence.

    ``ones`` and ``zeros`` count the set and unset bits before each 64-bit word of ``high``.
    """

    low_width: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of integers in the range ``[0, 2 ** 56)``."""
        width = max(int(values[-1]) // len(values), 1).bit_length() - 1
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(
            as_bytes, axis=1, count=max(width, 1), bitorder="little"
        )
        low = np.pad(np.packbits(low_bits[:, :width], bitorder="little"), (0, 8))

        positions = (values >> width) + np.arange(len(values))
        bits = np.zeros((positions[-1] // 64 + 2) * 64, bool)
        bits[positions] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = sizes_to_offsets(np.bitwise_count(high))
        zeros = 64 * np.arange(len(ones)) - ones
        return cls(
            np.array([width]),
            low,
            high,
            ones.astype(np.uint32),
            zeros.astype(np.uint32),
        )

    @property
    def size(self) -> int:
        return int(self.ones[-1])

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``."""
        high = self._select(indices, ones=True) - indices
        return high << self.low_width[0] | self._low_at(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The index is ``size`` if there is no such value.
        """
        high = np.minimum(targets >> self.low_width[0], int(self.zeros[-1]) - 1)
        low = targets - (high << self.low_width[0])
        # Values that share these high bits lie between two consecutive zeros of the bit vector.
        end = self._select(high, ones=False) - high
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) >> 1
            difference = self._low_at(middle) - low[active]
            is_below = difference < 0
            start[active[is_below]] = middle[is_below] + 1
            end[active[~is_below]] = middle[~is_below]
            is_equal[active[difference == 0]] = True
            active = active[start[active] < end[active]]
        return start, is_equal

    def _low_at(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=1)
        bit_offsets = indices * self.low_width[0]
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.low_width[0]) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the set (if ``ones``) or unset bits at zero-based ``ranks``."""
        prefix_counts = self.ones if ones else self.zeros
        word_indices = (
            np.searchsorted(
                prefix_counts, ranks.astype(prefix_counts.dtype), side="right"
            )
            - 1
        )
        words = self.high[word_indices] if ones else ~self.high[word_indices]
        local_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = local_ranks >= lower_popcount
            shift = in_upper_half * np.uint8(8 * half_dtype().itemsize)
            words = (words >> shift).astype(half_dtype)
            local_ranks -= lower_popcount * in_upper_half
            bit_offsets += shift
        return (
            64 * word_indices
            + bit_offsets
            + _SET_BITS[8 * words.astype(np.int64) + local_ranks]
        )
