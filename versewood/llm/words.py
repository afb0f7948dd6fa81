"""Tokenize a batch of texts into flat arrays so expensive work runs once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from versewood.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return mixed ^ (mixed >> 31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, split on ASCII whitespace (space and U+0009 to U+000D).

    Word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``. The words of text ``t``
    lie between ``offsets[t]`` and ``offsets[t + 1]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def entry_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def total_by_entry(self, entry_values: np.ndarray | pa.Array) -> np.ndarray:
        """Like :meth:`total`, but with one input value per vocabulary entry."""
        return self.total(np.asarray(entry_values)[self.ids])
