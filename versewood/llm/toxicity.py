"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

Scores are max-pooled: a sentence takes the score of its most toxic word (its *witness*) and a text
that of its most toxic sentence, so a single insult counts regardless of text length. The SVM is
trained on labelled sentences. Longer texts use multiple-instance learning (Andrews et al., 2002):
all sentences of a clean text are labelled clean, and the top-scoring sentence of a toxic text is
labelled toxic, a selection that improves along with the model. The next highest-scoring sentences
are also labelled toxic if their witness rarely appears in clean texts.

To handle obfuscation, punctuation within words is stripped and words spelt out letter by letter
are merged. The kernel's gap matching tolerates inserted letters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode_outer,
    tanh,
    transform,
)

from versewood.llm.batches import (
    sizes_to_offsets,
    map_slices,
    to_struct_array,
    text_or_empty,
)
from versewood.llm.labels import sample_training_rows, get_valid_labels
from versewood.llm.linear_models import fit_sigmoid, fit_svm
from versewood.llm.staging import ScratchTables
from versewood.llm.string_kernel import KernelExpansion, NystromFeatureMap
from versewood.llm.words import TokenizedTexts

# The SVM's target margin for clean text. Used for texts without words and as a floor for all others.
CLEAN_MARGIN = -1.0

_SLICE_BYTES = 4 << 20
_STEM_LETTERS = 5
_SENTENCES_PER_TEXT = 3
_INSERTED_LETTER = "?"
_STRONG_INDICATOR_SHARE = 0.75
_EVIDENCE_BINS = 1000

WordScorer = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class ToxicitySettings:
    """SVM size, misclassification cost and training set limits.

    Training uses at most ``max_rows`` labelled texts. Each pass adds at most ``max_words``
    distinct witnesses per label, each up to ``max_word_length`` characters long. These limits do
    not apply to scoring.
    """

    landmarks: int = 512
    cost: float = 10.0
    passes: int = 3
    max_rows: int = 30_000
    max_words: int = 3000
    max_word_length: int = 40
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the linear calibration that maps a text's evidence score to log-odds."""

    margins: KernelExpansion
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit on labelled sentences or longer texts. Label 1 means toxic.

        Invalid labels are ignored (see :func:`get_valid_labels`). If either class has no words,
        the model always predicts the proportion of toxic labels, with add-one smoothing.
        """
        sampled_labels = sample_training_rows(
            get_valid_labels(labels), settings.max_rows, settings.seed
        )
        with ScratchTables(docs.sparkSession) as scratch:
            labelled = docs.select("doc_id", "text").join(
                broadcast(sampled_labels), "doc_id"
            )
            sample = scratch.store(
                "toxicity-sample", labelled.select("label", "text").distinct()
            )
            term_stats = scratch.store("clues", _compute_term_stats(sample, settings))
            scorer, clean_words = _build_initial_scorer(
                term_stats, settings
            ), _get_common_clean_words(term_stats, settings)
            for _ in range(settings.passes):
                sentences = scratch.store(
                    "sentences", _label_sentences(sample, scorer, term_stats)
                )
                toxic_words = _select_witness_words(sentences, 1, settings)
                clean_words = (
                    _select_witness_words(sentences, 0, settings) | clean_words
                )
                if not (toxic_words and clean_words):
                    return cls._constant(sample)
                scorer = _fit_svm(toxic_words, clean_words, settings)
            return cls(scorer, *_calibrate(sample, scorer))

    @classmethod
    def _constant(cls, sample: DataFrame) -> ToxicityModel:
        total, num_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
        constant_scorer = KernelExpansion(
            np.zeros(0, np.int32), np.zeros(0), CLEAN_MARGIN
        )
        return cls(
            constant_scorer, 0.0, math.log((num_toxic + 1) / (total - num_toxic + 1))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and ``witness`` (its most toxic word).

        Rows are scored independently on their full text without a shuffle, even if their ids are
        null or duplicated. Null texts and texts without words score as clean with a null witness.
        Ties between words go to the first occurrence. Empty input returns no rows.
        """
        top_sentences = docs.select(
            "doc_id", get(_most_toxic_sentences(self.margins, 1), 0).alias("worst")
        )
        log_odds = self.slope * _evidence(col("worst")) + self.intercept
        return top_sentences.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "worst.witness"
        )


def _tokenize_sentences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return lowercased words stripped of punctuation and symbols, and an end-of-sentence mask."""
    raw = TokenizedTexts.of(texts)
    is_sentence_end = np.asarray(
        pc.match_substring_regex(raw.vocabulary, r"[.!?][\"')]?$")
    )[raw.ids]
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    encoded = normalized.dictionary_encode()
    vocabulary, ids = encoded.dictionary, encoded.indices.to_numpy()[raw.ids]

    # Merge three or more consecutive single letters into one word, which replaces the first letter.
    letter_indices = np.flatnonzero((np.asarray(pc.utf8_length(vocabulary)) == 1)[ids])
    run_bounds = np.flatnonzero(
        np.diff(letter_indices + raw.owners[letter_indices], prepend=-2, append=-2) != 1
    )
    letter_runs = [
        letter_indices[run_bounds[i] : run_bounds[i + 1]]
        for i in np.flatnonzero(np.diff(run_bounds) >= 3)
    ]
    merged_words = [
        "".join(vocabulary.take(ids[run]).to_pylist()) for run in letter_runs
    ]
    ids[[run[0] for run in letter_runs]] = len(vocabulary) + np.arange(
        len(merged_words)
    )
    vocabulary = pa.concat_arrays([vocabulary, pa.array(merged_words, vocabulary.type)])
    return TokenizedTexts(vocabulary, ids, raw.owners, raw.offsets), is_sentence_end


def _most_toxic_sentences(scorer: WordScorer, top_k: int) -> Column:
    """Return ``margin`` and ``witness`` for each text's ``top_k`` sentences, most toxic first."""

    def rank_sentences(texts: pa.Array) -> pa.Array:
        words, is_sentence_end = _tokenize_sentences(texts)
        terms = words.vocabulary.to_numpy(zero_copy_only=False)
        margins = np.where(terms != "", scorer(terms.tolist()), -np.inf)[words.ids]
        is_sentence_start = np.roll(is_sentence_end, 1) | (
            np.diff(words.owners, prepend=-1) != 0
        )
        sentence_ids = np.cumsum(is_sentence_start) - 1
        max_margins = np.maximum.reduceat(margins, np.flatnonzero(is_sentence_start))
        top_indices = np.flatnonzero(
            (margins == max_margins[sentence_ids]) & (margins > -np.inf)
        )
        top_indices = top_indices[np.diff(sentence_ids[top_indices], prepend=-1) != 0]

        top_indices = top_indices[
            np.lexsort((-margins[top_indices], words.owners[top_indices]))
        ]
        sizes = np.bincount(words.owners[top_indices], minlength=len(texts))
        top_indices = top_indices[
            np.arange(len(top_indices)) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
            < top_k
        ]
        top_sentences = to_struct_array(
            margin=margins[top_indices],
            witness=words.vocabulary.take(words.ids[top_indices]),
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.minimum(sizes, top_k)), top_sentences
        )

    result_type = "array<struct<margin double, witness string>>"
    return map_slices(rank_sentences, text_or_empty(), result_type, _SLICE_BYTES)


def _evidence(top_sentence: Column) -> Column:
    """Squash the margin with tanh so obfuscated insults score nearly as high as plain ones."""
    return tanh(greatest(top_sentence["margin"], lit(CLEAN_MARGIN)))


def _label_sentences(
    sample: DataFrame, scorer: WordScorer, term_stats: DataFrame
) -> DataFrame:
    """Count the ``sentences`` whose ``label`` can be inferred, grouped by ``witness``."""
    ranked = sample.select(
        "label", _most_toxic_sentences(scorer, _SENTENCES_PER_TEXT).alias("worst")
    )
    strong_indicators = term_stats.filter(
        col("share") >= _STRONG_INDICATOR_SHARE
    ).select("clue")
    return (
        ranked.select("label", posexplode_outer("worst").alias("place", "sentence"))
        .select("label", "place", "sentence.*")
        .groupBy("label", "witness", (col("place") == 0).alias("is_worst"))
        .agg(F.count("*").alias("sentences"), F.max("margin").alias("margin"))
        .join(strong_indicators, col("witness") == col("clue"), "left")
        .filter((col("label") == 0) | col("is_worst") | col("clue").isNotNull())
    )


def _select_witness_words(
    sentences: DataFrame, label: int, settings: ToxicitySettings
) -> Counter[str]:
    """Return sentence counts for the most frequent toxic witnesses or the hardest negatives."""
    is_eligible = (col("label") == label) & (
        length("witness") <= settings.max_word_length
    )
    count = F.sum("sentences")
    priority = count if label else F.max("margin")
    witness_counts = (
        sentences.filter(is_eligible)
        .groupBy("witness")
        .agg(count, priority.alias("first"))
    )
    rows = witness_counts.orderBy(desc("first"), "witness").take(settings.max_words)
    return Counter({word: count for word, count, _ in rows})


def _compute_term_stats(sample: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Compute ``texts`` and ``toxic`` counts and a smoothed ratio per word and stem (``*`` suffix)."""

    def get_distinct_words(texts: pa.Array) -> pa.Array:
        words, _ = _tokenize_sentences(texts)
        pairs = np.sort(words.owners << 32 | words.ids)
        text_indices, ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, words.vocabulary.take(ids))

    words = map_slices(get_distinct_words, text_or_empty(), "array<string>")
    stems = transform("words", lambda w: concat(left(w, lit(_STEM_LETTERS)), lit("*")))
    return (
        sample.select("label", words.alias("words"))
        .select("label", explode(concat("words", array_distinct(stems))).alias("clue"))
        .filter(length("clue").between(1, settings.max_word_length))
        .groupBy("clue")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .withColumn("share", col("toxic") / (col("texts") + 5))
    )


def _build_initial_scorer(
    term_stats: DataFrame, settings: ToxicitySettings
) -> WordScorer:
    """Build the first-pass scorer from how often a word and its stem co-occur with label 1."""
    ranked = term_stats.select("clue", "share").orderBy(desc("share"), "clue")
    toxic_rates = dict(ranked.take(10 * settings.max_words))

    def score_words(words: list[str]) -> np.ndarray:
        scores = (
            toxic_rates.get(w, 0) + toxic_rates.get(f"{w[:_STEM_LETTERS]}*", 0)
            for w in words
        )
        return np.fromiter(scores, float, len(words))

    return score_words


def _get_common_clean_words(
    term_stats: DataFrame, settings: ToxicitySettings
) -> Counter[str]:
    """Return the words with the highest document frequency in clean texts, as easy negatives."""
    clean_count = col("texts") - col("toxic")
    words = term_stats.filter((clean_count > 0) & ~col("clue").endswith("*")).orderBy(
        clean_count.desc(), "clue"
    )
    return Counter(row.clue for row in words.take(settings.max_words))


def _fit_svm(
    toxic_words: Counter[str], clean_words: Counter[str], settings: ToxicitySettings
) -> KernelExpansion:
    """Fit the SVM with each label's top witnesses as landmarks, adding obfuscated toxic variants."""
    toxic_landmarks = list(toxic_words)[: settings.landmarks // 2]
    feature_map = NystromFeatureMap(
        list(dict.fromkeys([*toxic_landmarks, *clean_words]))[: settings.landmarks]
    )
    obfuscated_words = {
        word[:pos] + _INSERTED_LETTER + word[pos:]: toxic_words[word] / len(word)
        for word in toxic_landmarks
        for pos in range(1, len(word))
    }
    words, sample_weights = zip(
        *toxic_words.items(), *obfuscated_words.items(), *clean_words.items()
    )
    signs = np.where(np.arange(len(words)) < len(words) - len(clean_words), 1, -1)
    costs = settings.cost * np.array(sample_weights)
    return feature_map.expansion(*fit_svm(feature_map.embed(list(words)), signs, costs))


def _calibrate(sample: DataFrame, scorer: KernelExpansion) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of per-text evidence scores."""
    evidence = _evidence(get(_most_toxic_sentences(scorer, 1), 0))
    evidence_bin = F.round(evidence * _EVIDENCE_BINS).alias("step")
    histogram = (
        sample.select("label", evidence_bin)
        .groupBy("step")
        .agg(F.sum("label"), F.count("*"))
    )
    bins, toxic_counts, total_counts = np.array(sorted(histogram.collect())).T
    return fit_sigmoid(bins / _EVIDENCE_BINS, toxic_counts, total_counts - toxic_counts)
