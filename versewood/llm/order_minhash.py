"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

Each shingle is labelled with its number of prior occurrences, so repeats count separately.
Each hash function selects the few smallest labelled shingles and keeps them in text order. Two texts
match on such a vector only if they share those shingles *and* their order, so the match rate
reflects edit similarity rather than just set overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from versewood.llm.batches import sizes_to_offsets, concat_ranges
from versewood.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64, hash_windows

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Shingles:
    """Ordered shingle hashes for a batch of texts; text ``t`` starts at ``offsets[t]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts are padded to one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        sizes = np.maximum(words.counts, width)
        starts = sizes_to_offsets(sizes)[:-1]
        padded = np.zeros(sizes.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.entry_hashes()[words.ids]
        counts = sizes - width + 1
        return cls(
            hash_windows(padded, width)[concat_ranges(starts, counts)],
            sizes_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of shingles in each text, at least 1."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    @cached_property
    def labelled(self) -> np.ndarray:
        """A hash of each shingle and its number of prior occurrences in the same text."""
        hashed = mix64(self.hashes)
        keys = hashed + self.owners.view(np.uint64)
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
        repeats = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1]) + 1
        is_run_start = np.diff(repeats, prepend=-1) != 1
        prior_counts = repeats - np.maximum.accumulate(
            np.where(is_run_start, repeats - 1, 0)
        )
        hashed[order[repeats]] = mix64(
            hashed[order[repeats]] + prior_counts.astype(np.uint64)
        )
        return hashed

    def sketch(self, num_vectors: int, bottom_k: int, seed: int) -> np.ndarray:
        """Hash the ``bottom_k`` smallest shingles in text order, for each text and hash function."""
        starts = self.offsets[:-1]
        positions = np.arange(len(self.hashes), dtype=np.uint64)
        multipliers = (
            mix64(mix64(np.array([seed])) + np.arange(num_vectors, dtype=np.uint64)) | 1
        )
        sketch = np.empty((len(starts), num_vectors), np.uint64)
        for vector_idx, multiplier in enumerate(multipliers):
            # Pack the rank into the high 32 bits and the position into the low 32, so min gives both.
            ranks = self.labelled * multiplier
            ranks &= ~_LOW_32_BITS_MASK
            ranks |= positions
            selected = np.empty((bottom_k, len(starts)), np.int64)
            for i in range(bottom_k):
                selected[i] = np.minimum.reduceat(ranks, starts) & _LOW_32_BITS_MASK
                ranks[selected[i]] |= ~_LOW_32_BITS_MASK
            digest = np.full(len(starts), multiplier)
            for shingle_idx in np.sort(selected, axis=0):
                digest = mix64(digest * GOLDEN_GAMMA + self.hashes[shingle_idx])
            sketch[:, vector_idx] = digest
        return sketch
