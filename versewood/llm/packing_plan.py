"""Build a bin-packing plan for training sequences from a histogram of chunk lengths.

Time and memory depend on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """An ordered layout of chunk ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


class _SumIndex:
    """Index for finding one, two or three available lengths that add up to a target sum."""

    def __init__(self, available: Counter[int], capacity: int):
        self._stock = available
        self._lengths = sorted(available, reverse=True)
        # Key each pair by its sum and store only the longer length.
        self._pairs: dict[int, list[int]] = defaultdict(list)
        for longer, shorter in combinations_with_replacement(self._lengths, 2):
            if longer + shorter < capacity:
                self._pairs[longer + shorter].append(longer)

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of lengths that sum to ``gap``, with fewer and longer chunks first.

        The available counts may decrease during iteration.
        """
        yield (gap,) if gap else ()
        yield from self._pairs_in_stock(gap)
        # Look up each triple by the sum of its two shorter lengths.
        for longest in self._lengths:
            if gap <= 3 * longest and self._stock[longest]:
                pairs = self._pairs_in_stock(gap - longest)
                yield from ((longest, *pair) for pair in pairs if pair[0] <= longest)

    def _pairs_in_stock(self, total: int) -> list[tuple[int, int]]:
        available = self._stock
        self._pairs[total] = [
            a for a in self._pairs[total] if available[a] and available[total - a]
        ]
        return [(longer, total - longer) for longer in self._pairs[total]]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use each length exactly ``counts[length]`` times.

    Each pattern starts with the longest available chunk and repeats as often as the counts allow.
    """
    available = +Counter(counts)
    if not all(length and 0 < length <= capacity for length in available):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    index = _SumIndex(available, capacity)
    patterns = []
    for longest in sorted(available, reverse=True):
        while available[longest]:
            pattern = _complete_pattern((longest,), capacity, available, index)
            for length in pattern.lengths:
                available[length] -= pattern.sequences
            patterns.append(pattern)
    return patterns


def _complete_pattern(
    lengths: tuple[int, ...], capacity: int, available: Counter[int], index: _SumIndex
) -> PackingPattern:
    """Fill the remaining capacity exactly if possible; otherwise add the best-fit chunk and retry.

    Gaps with no exact fit are handled immediately. If they were deferred, patterns for shorter
    chunks would use up all the chunks that fit.
    """
    while True:
        gap = capacity - sum(lengths)
        for complement in index.complements(gap):
            if num_sequences := _max_pattern_repeats(lengths + complement, available):
                return PackingPattern(lengths + complement, num_sequences)
        best_fit = next(
            (n for n in range(gap, 0, -1) if available[n] > lengths.count(n)), None
        )
        if best_fit is None:
            return PackingPattern(lengths, _max_pattern_repeats(lengths, available))
        lengths += (best_fit,)


def _max_pattern_repeats(lengths: tuple[int, ...], available: Counter[int]) -> int:
    """Return how many sequences with these lengths can be built from the available chunks."""
    return min(available[length] // lengths.count(length) for length in set(lengths))
