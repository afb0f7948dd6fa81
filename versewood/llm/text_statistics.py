"""Counts and ratios used as text quality features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from versewood.llm.batches import (
    flatten_string_array,
    sizes_to_offsets,
    map_slices,
    to_struct_array,
    text_or_empty,
)
from versewood.llm.words import TokenizedTexts, mix64, hash_windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Punctuation that commonly surrounds a word in prose.
_PROSE_MARKS = ".,;:?\"'()"
_SHORT_WORD_LENGTH = 3

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_marks": "ASCII punctuation characters",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_upper_words": "words in capitals",
    "n_plain_words": "words of letters only, but for the marks of prose around them",
    "n_short_words": "plain words of up to three letters, which are mostly function words",
}
COUNTS_TYPE = ", ".join(f"{name} long" for name in COUNTS)

# Ratio name -> (numerator, denominator). A denominator of 0 is treated as 1.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "mark_share": ("n_marks", "word_chars"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNTS`` of each row's full text, all 0 for null or empty text."""
    counts = map_slices(
        lambda texts: to_struct_array(**count(texts)), text_or_empty(), COUNTS_TYPE
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def ratio(name: str) -> Column:
    """Compute one of the ``RATIOS`` from the columns of :func:`compute_text_statistics`."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def compute_ratio_matrix(
    counts: dict[str, np.ndarray], names: tuple[str, ...]
) -> np.ndarray:
    """Compute the named ``RATIOS`` from the result of :func:`count`, with one row per text."""
    terms = (RATIOS[name] for name in names)
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in terms]
    )


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for a slice of texts."""
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    trimmed = pc.ascii_trim(vocabulary, _PROSE_MARKS)
    is_alpha = pc.utf8_is_alpha(trimmed)
    is_short = pc.and_(
        is_alpha, pc.less_equal(pc.utf8_length(trimmed), _SHORT_WORD_LENGTH)
    )
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total_by_entry(pc.utf8_length(vocabulary)),
        "n_symbols": words.total_by_entry(_count_ascii_chars(vocabulary, SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_marks": words.total_by_entry(
            _count_ascii_chars(vocabulary, string.punctuation)
        ),
        "n_distinct_words": _count_distinct(words.owners, words.ids, len(texts)),
        "n_stutters": words.total(repeats_previous),
        "n_upper_words": words.total_by_entry(pc.utf8_is_upper(vocabulary)),
        "n_plain_words": words.total_by_entry(is_alpha),
        "n_short_words": words.total_by_entry(is_short),
    }


def _count_ascii_chars(strings: pa.Array, characters: str) -> np.ndarray:
    data, offsets = flatten_string_array(strings)
    is_target_byte = np.isin(np.arange(256), list(characters.encode()))
    return np.diff(sizes_to_offsets(is_target_byte[data])[offsets])


def _count_distinct(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.and_not(
        pc.not_equal(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    return np.bincount(text_indices, minlength=len(texts)), _count_distinct(
        text_indices, ids, len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Flag words in a window that repeats within the same text, compared by 64-bit hash."""
    window_hashes = hash_windows(mix64(words.ids), REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(window_hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    keys = mix64(window_hashes[starts]) + words.owners[starts].astype(np.uint64)
    _, inverse, occurrences = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_starts = starts[occurrences[inverse] > 1]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
