"""Probability smoothing and 8-bit quantisation for the trigram model.

Each n-gram order is smoothed towards the next lower by a Dirichlet prior (MacKay and Peto, 1995)::

    P(w)       = (c(w) + 0.1) / (N + 0.1 (V + 1))
    P(w | v)   = (c(v w) + prior P(w)) / (c(v) + prior)
    P(w | u v) = (c(u v w) + prior P(w | v)) / (c(u v) + prior)

This needs only a context's total count, not its other successors, so even the most frequent
context can be split across shards. The first word of a document uses the end token as its context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from versewood.llm.ngram_trie import ABSENT, ProbabilityCodes, unpack_ids

PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class Smoothing:
    """Unigram counts and Dirichlet priors for the trigram model.

    Token ids are sorted by descending count, so the counts are run-length encoded: ids below
    ``tier_ends[t]`` that are not in an earlier tier have count ``tier_counts[t]``. The last tier
    holds only the out-of-vocabulary id, with a count of 0.
    """

    tier_ends: np.ndarray
    tier_counts: np.ndarray
    bigram_prior: float
    trigram_prior: float

    @property
    def words(self) -> int:
        """V, the training vocabulary size. Also the id of all out-of-vocabulary words."""
        return int(self.tier_ends[-1]) - 1

    @property
    def tokens(self) -> int:
        """N, the number of training tokens."""
        return int(np.diff(self.tier_ends, prepend=0) @ self.tier_counts)

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self.tier_counts[np.searchsorted(self.tier_ends, ids, side="right")]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDOCOUNT) / (self.tokens + PSEUDOCOUNT * (self.words + 1))

    def pair_codes(
        self, pairs: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the ``bigram`` and ``backoff`` codes for word pairs with the given ``counts``."""
        context_counts, word_counts = map(self.counts, unpack_ids(pairs))
        bigram = (counts + self.bigram_prior * self.unigram(word_counts)) / (
            context_counts + self.bigram_prior
        )
        backoff = self.trigram_prior / (counts + self.trigram_prior)
        return self._quantise(bigram), self._quantise(backoff)

    def trigram_codes(
        self, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        return self._quantise(counts / (context_counts + self.trigram_prior))

    def interpolate(
        self, counts: np.ndarray, codes: ProbabilityCodes, doc_starts: np.ndarray
    ) -> np.ndarray:
        """Return each token's interpolated probability for documents beginning at ``doc_starts``.

        The inputs hold each token's unigram count and the codes of the trigram centred on it.
        """
        codebook = np.append(10 ** (-self.step * np.arange(ABSENT)), 0)
        unseen = (
            self.bigram_prior
            * self.unigram(counts)
            / (np.roll(counts, 1) + self.bigram_prior)
        )
        bigram = np.where(codes.bigram == ABSENT, unseen, codebook[codes.bigram])
        backoff = codebook[np.where(codes.backoff == ABSENT, 0, codes.backoff)]
        trigram = np.roll(codebook[codes.trigram], 1) + np.roll(backoff, 1) * bigram
        trigram[doc_starts] = bigram[doc_starts]
        return np.minimum(trigram, 1)

    @property
    def step(self) -> float:
        """The log10 quantisation step, sized so the codes cover every storable probability."""
        return np.log10(self.tokens + self.bigram_prior + self.trigram_prior) / (
            ABSENT - 1
        )

    def _quantise(self, probabilities: np.ndarray) -> np.ndarray:
        return (
            np.rint(-np.log10(probabilities) / self.step)
            .clip(0, ABSENT - 1)
            .astype(np.uint8)
        )
