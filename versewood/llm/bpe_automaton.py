"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the paths from the start state are exactly the token sequences
that BPE can produce. A word is encoded by finding the unique path whose labels concatenate to it.

Construction starts from a single state with a self-loop for each base symbol, then applies each
merge ``left right -> merged`` in order:

* every ``left`` arc gets a sibling arc ``merged`` to the state reached by ``left right``;
* the ``left`` arcs are redirected to a copy of their target state that has no ``right`` arc.

All arcs with the same label share a target, so a state is fully described by its missing labels.
Tokens are ordered so that each merge removes one contiguous interval of labels. The transition
table is stored as a sorted list of these intervals instead of a dense state-by-token matrix.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from versewood.llm.batches import sizes_to_offsets

# A symbol is a byte value, offset by WORD_END for a word's last byte if the vocabulary marks it.
WORD_END = 256
_ALPHABET_SIZE = 512

_START_STATE = 0
_NONE = -1

# Words are encoded in a vectorised batch, one arc per step. Words above this length would stall
# the batch, so they are encoded individually.
_LONG_WORD_THRESHOLD = 128

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class LabelTrie:
    """A trie for longest-prefix matching of arc labels.

    Bit ``node * _ALPHABET_SIZE + symbol`` of ``edges`` is set if the node has a child for that
    symbol. The child's node id is the bit's rank: the number of set bits up to and including it.
    """

    edges: np.ndarray
    edges_before: np.ndarray
    longest_token: np.ndarray

    @classmethod
    def build(
        cls, token_symbols: list[tuple[int, ...]]
    ) -> tuple[LabelTrie, np.ndarray]:
        """Return the trie and, for each token, the longest token that is a proper prefix of it."""
        tokens = {
            symbols: token for token, symbols in enumerate(token_symbols) if symbols
        }
        prefixes = {
            symbols[:size] for symbols in tokens for size in range(1, len(symbols) + 1)
        }
        node_ids = {(): 0}
        longest_token = [_NONE]
        keys = []
        prefix_tokens = np.full(len(token_symbols), _NONE)
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent = node_ids[prefix[:-1]]
            node_ids[prefix] = len(longest_token)
            keys.append(parent * _ALPHABET_SIZE + prefix[-1])
            longest_token.append(tokens.get(prefix, longest_token[parent]))
            if prefix in tokens:
                prefix_tokens[tokens[prefix]] = longest_token[parent]
        keys = np.array(keys, np.uint64)
        edges = np.zeros(len(longest_token) * _ALPHABET_SIZE // 64, np.uint64)
        np.bitwise_or.at(edges, keys >> 6, np.uint64(1) << (63 - (keys & 63)))
        edges_before = sizes_to_offsets(np.bitwise_count(edges)).astype(np.int32)
        return cls(edges, edges_before, np.array(longest_token)), prefix_tokens

    def longest(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest prefix token of each ``symbols`` range. Ranges must be non-empty."""
        deepest_nodes = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        nodes = deepest_nodes
        positions = starts
        while len(active):
            keys = nodes * _ALPHABET_SIZE + symbols[positions]
            block_indices = keys >> 6
            prefix_bits = self.edges[block_indices] >> (~keys & 63).view(np.uint64)
            matched = np.flatnonzero((prefix_bits & 1) != 0)
            nodes = self.edges_before[block_indices[matched]] + np.bitwise_count(
                prefix_bits[matched]
            )
            active = active[matched]
            positions = positions[matched] + 1
            deepest_nodes[active] = nodes
            unfinished = np.flatnonzero(positions < ends[active])
            active = active[unfinished]
            positions = positions[unfinished]
            nodes = nodes[unfinished].astype(np.int64)
        return self.longest_token[deepest_nodes]


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the BPE automaton, indexed by token id.

    ``state`` has an outgoing arc for ``token`` unless ``state * len(places) + places[token]`` falls
    in one of the intervals whose bounds are listed in ``missing``. It leads to ``targets[token]``.
    """

    lengths: np.ndarray
    targets: np.ndarray
    places: np.ndarray
    missing: np.ndarray
    labels: LabelTrie
    shorter: np.ndarray

    @classmethod
    def compile(
        cls, base_tokens: dict[int, int], merges: Sequence[Merge], vocab_size: int
    ) -> TokenAutomaton:
        """Build the automaton from a mapping of base symbols to token ids and the merge rules.

        All token ids must be less than ``vocab_size``.
        """
        token_symbols: list[tuple[int, ...]] = [()] * vocab_size
        for symbol, token in base_tokens.items():
            token_symbols[token] = (symbol,)
        targets = [_START_STATE] * vocab_size
        parent_states = [_START_STATE]
        for left, right, merged in merges:
            if token_symbols[merged] or not (
                token_symbols[left] and token_symbols[right]
            ):
                raise ValueError("Each merge must make a new token of two earlier ones")
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
            targets[merged] = targets[right]
            parent_states.append(targets[left])
            targets[left] = len(parent_states) - 1

        positions, removed = _arrange_labels(
            list(base_tokens.values()), merges, vocab_size
        )
        missing = _compute_missing_arc_bounds(
            np.unique(targets), np.array(parent_states), removed, vocab_size
        )
        applicable = _find_applicable_merges(
            merges, positions, np.array(parent_states), removed
        )
        for (left, right, merged), is_applicable in zip(merges, applicable):
            if not (is_applicable and token_symbols[left] and token_symbols[right]):
                token_symbols[merged] = ()
        lengths = np.array([len(symbols) for symbols in token_symbols])
        return cls(
            lengths,
            np.array(targets),
            positions,
            missing,
            *LabelTrie.build(token_symbols),
        )

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        keys = (states * len(self.places) + self.places[tokens]).astype(
            self.missing.dtype
        )
        # Searching in sorted order improves cache locality, which outweighs the cost of sorting.
        order = np.argsort(keys)
        has_arc = np.empty(len(keys), bool)
        has_arc[order] = (
            np.searchsorted(self.missing, keys[order], side="right") & 1 == 0
        )
        return has_arc

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` into a flat token array and per-word offsets.

        The search tries the longest label first and backtracks from dead ends. Each prefix of a
        word has a unique path, so no position is entered twice and time is linear in word length.
        """
        token_ending_at = np.full(len(symbols), _NONE, np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > _LONG_WORD_THRESHOLD
        for start, end in zip(starts[is_long], ends[is_long]):
            path = self._walk_alone(symbols[start:end])
            token_ending_at[start + np.cumsum(self.lengths[path]) - 1] = path
        is_batched = ~is_long & (starts < ends)
        self._walk_together(
            symbols, starts[is_batched], ends[is_batched], token_ending_at
        )
        token_ends = np.flatnonzero(token_ending_at != _NONE)
        return token_ending_at[token_ends], np.searchsorted(token_ends, offsets)

    def _walk_alone(self, word: np.ndarray) -> list[int]:
        size = len(word)
        longest_token = memoryview(
            self.labels.longest(word, np.arange(size), np.full(size, size))
        )
        tables = self.lengths, self.targets, self.places, self.missing, self.shorter
        lengths, targets, label_positions, missing, prefix_tokens = map(
            memoryview, tables
        )
        path, position, token = [], 0, longest_token[0]
        while True:
            state = targets[path[-1]] if path else _START_STATE
            if token == _NONE:
                position -= lengths[path[-1]]
                token = prefix_tokens[path.pop()]
            elif (
                bisect_right(
                    missing, state * len(label_positions) + label_positions[token]
                )
                & 1
            ):
                token = prefix_tokens[token]
            else:
                path.append(token)
                position += lengths[token]
                if position == size:
                    return path
                token = longest_token[position]

    def _walk_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_ending_at: np.ndarray,
    ) -> None:
        """Run a vectorised :meth:`_walk_alone`, updating paths in ``token_ending_at`` in place."""
        positions, tokens = starts.copy(), self.labels.longest(symbols, starts, ends)
        while len(positions):
            states = np.where(
                positions > starts,
                self.targets[token_ending_at[positions - 1]],
                _START_STATE,
            )
            has_arc = self.has_arcs(states, tokens)

            advancing = np.flatnonzero(has_arc)
            positions[advancing] += self.lengths[tokens[advancing]]
            token_ending_at[positions[advancing] - 1] = tokens[advancing]
            advancing = advancing[positions[advancing] < ends[advancing]]
            tokens[advancing] = self.labels.longest(
                symbols, positions[advancing], ends[advancing]
            )

            backtracking = np.flatnonzero(~has_arc)
            while len(backtracking):
                tokens[backtracking] = self.shorter[tokens[backtracking]]
                backtracking = backtracking[tokens[backtracking] == _NONE]
                tokens[backtracking] = token_ending_at[positions[backtracking] - 1]
                token_ending_at[positions[backtracking] - 1] = _NONE
                positions[backtracking] -= self.lengths[tokens[backtracking]]

            active = np.flatnonzero(positions < ends)
            starts, ends, positions, tokens = (
                a[active] for a in (starts, ends, positions, tokens)
            )


def _arrange_labels(
    base_tokens: list[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's sort position and, for each state, the interval that its merge removed.

    A state that is missing an arc is also missing the siblings that later merges add for that arc.
    To keep these contiguous, each token is followed by its descendants, most recent merge first.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    positions = [0] * vocab_size
    ends = [0] * vocab_size
    offset = 0
    for token in base_tokens:
        positions[token], ends[token] = offset, offset + subtree_sizes[token]
        offset = ends[token]
    removed = [(0, 0)]
    for left, right, merged in merges:
        removed.append((positions[right], ends[right]))
        positions[merged], ends[merged] = ends[left] - subtree_sizes[merged], ends[left]
        ends[left] = positions[merged]
    return np.array(positions), np.array(removed)


def _iter_ancestor_gadgets(
    states: np.ndarray, parent_states: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``states`` and the corresponding ancestor states, one level at a time.

    Begins with the states themselves and stops before the start state. Each yielded state
    identifies the gadget (the construction step for one merge) that created it.
    """
    indices = np.arange(len(states))
    while len(indices := indices[states != _START_STATE]):
        states = states[states != _START_STATE]
        yield indices, states
        states = parent_states[states]


def _find_applicable_merges(
    merges: Sequence[Merge],
    positions: np.ndarray,
    parent_states: np.ndarray,
    removed: np.ndarray,
) -> np.ndarray:
    """Return a mask of the merges whose ``left right`` path still exists when they are applied.

    A merge only adds its arc if that path exists.
    """
    right_positions = positions[[right for _, right, _ in merges]]
    applicable = np.ones(len(merges), bool)
    for indices, ancestors in _iter_ancestor_gadgets(parent_states[1:], parent_states):
        starts, ends = removed[ancestors].T
        applicable[indices] &= (right_positions[indices] < starts) | (
            ends <= right_positions[indices]
        )
    return applicable


def _compute_missing_arc_bounds(
    states: np.ndarray, parent_states: np.ndarray, removed: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the sorted interval bounds of the states' missing arcs, including inherited ones."""
    intervals = [np.empty((0, 2), np.int64)]
    for indices, ancestors in _iter_ancestor_gadgets(states, parent_states):
        intervals.append(states[indices, None] * vocab_size + removed[ancestors])
    # Merge overlapping intervals. With starts and ends sorted independently, the union has a gap
    # wherever an end precedes the next start.
    bounds = np.sort(np.concatenate(intervals), axis=0)
    is_outer = np.ones(bounds.shape, bool)
    is_outer[1:, 0] = is_outer[:-1, 1] = bounds[:-1, 1] < bounds[1:, 0]
    return bounds[is_outer].astype(np.min_scalar_type(len(parent_states) * vocab_size))
