"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002) with a Nystrom approximation.

Two words are similar if they share subsequences of three to five characters, including word
boundary markers. A subsequence may skip up to two characters, and its weight decays with each
skip, so the kernel tolerates an inserted letter. Subsequences are identified by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np

from versewood.llm.batches import sizes_to_offsets, concat_ranges

LENGTHS = (3, 4, 5)
MAX_SKIPPED = 2
DECAY = 0.6

_HASH_BITS = 22
# Multiplicative hashing constant: an odd integer close to 2 ** 32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)

_WORDS_PER_BATCH = 256


class _EncodedWords:
    """Words encoded as a flat character array, with boundary markers around each word."""

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.owners = np.repeat(np.arange(len(words)), self.sizes)
        self._room = sizes_to_offsets(self.sizes)[1:][self.owners] - np.arange(
            len(self.owners)
        )
        padded_text = "^" + "$^".join(words) + "$" * (max(LENGTHS) + MAX_SKIPPED)
        char_hashes = (
            np.frombuffer(padded_text.encode("utf-32-le"), "<u4") * _MULTIPLIER
        )
        self._characters = char_hashes ^ char_hashes >> 15

    def subsequences(self) -> Iterator[tuple[np.ndarray, int, float]]:
        """Yield ``(hashes, span, weight)`` for each gap pattern, with one hash per start position."""
        n_chars = len(self.owners)
        stack = [(self._characters[:n_chars] * _MULTIPLIER, 1, 1)]
        while stack:
            hashes, length, span = stack.pop()
            if length in LENGTHS:
                yield hashes >> (32 - _HASH_BITS), span, DECAY ** (span - length)
            if length < max(LENGTHS):
                for offset in range(span, length + MAX_SKIPPED + 1):
                    extended_hashes = (
                        hashes + self._characters[offset : offset + n_chars]
                    ) * _MULTIPLIER
                    stack.append((extended_hashes, length + 1, offset + 1))

    def fits(self, span: int) -> np.ndarray:
        """Return a mask of positions with at least ``span`` characters remaining in their word."""
        return self._room >= span

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each word's weight vector, assuming no subsequence repeats."""
        squared_norms = np.zeros(len(self.sizes))
        for length in LENGTHS:
            for skipped in range(MAX_SKIPPED + 1):
                n_starts = np.maximum(self.sizes - length - skipped + 1, 0)
                squared_norms += (
                    comb(length - 2 + skipped, skipped)
                    * n_starts
                    * DECAY ** (2 * skipped)
                )
        return np.sqrt(np.maximum(squared_norms, 1))

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and normalised weight of every subsequence occurrence."""
        parts, norms = [], self.norms()
        for hashes, span, weight in self.subsequences():
            word_indices = self.owners[self.fits(span)]
            parts.append(
                (word_indices, hashes[self.fits(span)], weight / norms[word_indices])
            )
        return tuple(np.concatenate(column) for column in zip(*parts))


@dataclass(frozen=True)
class KernelExpansion:
    """The function ``bias + sum of coefficient * kernel(word, landmark)`` over all landmarks.

    Landmarks are pre-aggregated into one weight per subsequence, so the cost of scoring a word is
    linear in its length and independent of the number of landmarks.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, words: list[str]) -> np.ndarray:
        weight_table = np.zeros(1 << _HASH_BITS, np.float32)
        weight_table[self.hashes] = self.weights
        scores = [np.zeros(0)]
        for start in range(0, len(words), 32 * _WORDS_PER_BATCH):
            encoded = _EncodedWords(words[start : start + 32 * _WORDS_PER_BATCH])
            sums_by_span: dict[int, np.ndarray] = {}
            for hashes, span, weight in encoded.subsequences():
                sums_by_span[span] = sums_by_span.get(
                    span, 0
                ) + weight * weight_table.take(hashes)
            position_scores = sum(
                sums * encoded.fits(span) for span, sums in sums_by_span.items()
            )
            scores.append(
                np.bincount(encoded.owners, position_scores) / encoded.norms()
            )
        return np.concatenate(scores) + self.bias


class NystromFeatureMap:
    """Maps words to low-dimensional vectors whose dot products approximate the kernel (Nystrom)."""

    def __init__(self, words: list[str]):
        self._count = len(words)
        word_indices, hashes, weights = _EncodedWords(words).features()
        keys, inverse = np.unique(
            hashes.astype(np.int64) * len(words) + word_indices, return_inverse=True
        )
        self._hashes, self._owners = np.divmod(keys, len(words))
        self._weights = np.bincount(inverse, weights)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        is_significant = eigenvalues > 1e-6
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def kernel(self, words: list[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        word_indices, hashes, weights = _EncodedWords(words).features()
        starts = np.searchsorted(self._hashes, hashes)
        match_counts = np.searchsorted(self._hashes, hashes, side="right") - starts
        match_indices = concat_ranges(starts, match_counts)
        flat_indices = (
            np.repeat(word_indices, match_counts) * self._count
            + self._owners[match_indices]
        )
        products = np.repeat(weights, match_counts) * self._weights[match_indices]
        return np.bincount(flat_indices, products, len(words) * self._count).reshape(
            len(words), -1
        )

    def embed(self, words: list[str]) -> np.ndarray:
        """Return one embedding per word. ``words`` must not be empty."""
        batches = (
            words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(words), _WORDS_PER_BATCH)
        )
        return np.vstack(
            [
                (self.kernel(batch) @ self._whitening).astype(np.float32)
                for batch in batches
            ]
        )

    def expansion(self, embedding_weights: np.ndarray, bias: float) -> KernelExpansion:
        """Build the kernel expansion equivalent to ``embed(word) @ embedding_weights + bias``."""
        coefficients = self._whitening @ embedding_weights
        hashes, inverse = np.unique(self._hashes, return_inverse=True)
        weights = np.bincount(inverse, self._weights * coefficients[self._owners])
        return KernelExpansion(
            hashes.astype(np.int32), weights.astype(np.float32), bias
        )
