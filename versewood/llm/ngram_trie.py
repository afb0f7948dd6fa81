"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level ``k`` lists the last words of all ``k``-grams, sorted by context. ``pointers`` gives the range
of each context's children. A child is stored as its word ID offset by the last value before its
range, so each level is a single increasing sequence, and looking up a word in a context is a
successor search for that sum. Node probabilities are quantized to one-byte codes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from versewood.llm.batches import sizes_to_offsets
from versewood.llm.elias_fano import EliasFano

# Sentinel code for an unseen n-gram.
ABSENT = 255

ID_BITS = 32
_ID_MASK = (1 << ID_BITS) - 1

# Small enough for the search arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def pack_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two IDs into one integer that sorts by the first ID."""
    return first.astype(np.uint64) << ID_BITS | second.astype(np.uint64)


def unpack_ids(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ID pairs created by :func:`pack_ids`."""
    return (pairs >> ID_BITS).view(np.int64), (pairs & _ID_MASK).view(np.int64)


class Trigrams(NamedTuple):
    """Sorted distinct trigrams. Trigram ``i`` is ``pairs[contexts[i]]`` followed by ``words[i]``."""

    pairs: np.ndarray
    contexts: np.ndarray
    words: np.ndarray

    @classmethod
    def among(cls, pairs: np.ndarray, words: np.ndarray) -> tuple[Trigrams, np.ndarray]:
        """Deduplicate the trigrams and return them with the inverse indices."""
        distinct_pairs, contexts = np.unique(pairs, return_inverse=True)
        keys, inverse = np.unique(pack_ids(contexts, words), return_inverse=True)
        return cls(distinct_pairs, *unpack_ids(keys)), inverse


class ProbabilityCodes(NamedTuple):
    """Codes for ``u v w``: P(v | u), the backoff weight of ``u v``, and the trigram term for ``w``."""

    bigram: np.ndarray
    backoff: np.ndarray
    trigram: np.ndarray


class _TrieLevel(NamedTuple):
    pointers: EliasFano
    words: EliasFano

    @classmethod
    def build(cls, parents: np.ndarray, words: np.ndarray) -> _TrieLevel:
        """Build a level from nodes sorted by parent and word. Every parent must have a child."""
        pointers = sizes_to_offsets(np.bincount(parents))
        bases = sizes_to_offsets(words[pointers[1:] - 1] + 1)
        values = np.concatenate([[0], bases[parents] + words + 1])
        return cls(EliasFano.encode(pointers), EliasFano.encode(values))

    def find(
        self, parents: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each word's node under ``parents[context]``, or -1 if it or its parent is missing."""
        nodes = []
        for start in range(0, len(words), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            first, last = contexts[batch][[0, -1]]
            batch_parents = parents[first : last + 1]
            nodes.append(
                self._search(batch_parents, contexts[batch] - first, words[batch])
            )
        return np.concatenate(nodes)

    def _search(
        self, parents: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        is_known = parents >= 0
        bases, ends = np.zeros((2, len(parents)), np.int64)
        bases[is_known] = self.words.at(self.pointers.at(parents[is_known]))
        ends[is_known] = self.pointers.at(parents[is_known] + 1)

        query_idx = np.flatnonzero(is_known[contexts])
        positions, is_equal = self.words.successor(
            bases[contexts[query_idx]] + words[query_idx] + 1
        )
        nodes = np.full(len(words), -1)
        nodes[query_idx] = np.where(
            is_equal & (positions <= ends[contexts[query_idx]]), positions - 1, -1
        )
        return nodes


class Trie(NamedTuple):
    """A three-level trie with probability codes for its bigram and trigram nodes."""

    levels: list[_TrieLevel]
    codes: ProbabilityCodes

    @classmethod
    def build(cls, trigrams: Trigrams, codes: ProbabilityCodes) -> Trie:
        """Build a trie from one or more trigrams."""
        return cls(
            [
                _TrieLevel.build(*prefixes)
                for prefixes in _get_prefixes_by_level(trigrams)
            ],
            codes,
        )

    def look_up(self, trigrams: Trigrams) -> ProbabilityCodes:
        """Return the three probability codes for each trigram."""
        nodes = [np.zeros(1, np.int64)]
        for level, (contexts, words) in zip(
            self.levels, _get_prefixes_by_level(trigrams)
        ):
            nodes.append(level.find(nodes[-1], contexts, words))
        bigram_nodes = nodes[2][trigrams.contexts]
        lookups = zip(self.codes, (bigram_nodes, bigram_nodes, nodes[3]))
        return ProbabilityCodes(
            *(np.where(idx >= 0, codes[idx], ABSENT) for codes, idx in lookups)
        )

    def write(self, stream: pa.NativeFile) -> None:
        """Write the trie as a single-row Arrow IPC file with one list column per array."""
        arrays = [
            array for level in self.levels for sequence in level for array in sequence
        ]
        columns = [
            pa.ListArray.from_arrays([0, len(a)], a) for a in (*arrays, *self.codes)
        ]
        batch = pa.record_batch(columns, names=[str(i) for i in range(len(columns))])
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def view(cls, buffer: pa.Buffer) -> Trie:
        """Return a zero-copy view of a serialized trie without decoding it."""
        arrays = (
            column.values.to_numpy() for column in pa.ipc.open_file(buffer).get_batch(0)
        )

        def read_sequence() -> EliasFano:
            return EliasFano(*(next(arrays) for _ in EliasFano._fields))

        return cls(
            [_TrieLevel(read_sequence(), read_sequence()) for _ in range(3)],
            ProbabilityCodes(*arrays),
        )


def _get_prefixes_by_level(trigrams: Trigrams) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each level's distinct prefixes as arrays of context indices and last words."""
    first, second = unpack_ids(trigrams.pairs)
    is_new = np.diff(first, prepend=-1) != 0
    return [
        (np.zeros(is_new.sum(), np.int64), first[is_new]),
        (is_new.cumsum() - 1, second),
        (trigrams.contexts, trigrams.words),
    ]
