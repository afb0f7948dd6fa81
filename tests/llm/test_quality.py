"""Tests for text statistics and the two quality operators that use them."""

import math
import re
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_low_quality_text,
    labels,
    generate_prose,
    split_words,
)
from versewood.llm.isolation_forest import IsolationForest
from versewood.llm.linear_models import fit_lasso
from versewood.llm.quality_rules import filter_low_quality, evaluate_quality
from versewood.llm.rule_ensemble import (
    EnsembleSettings,
    RuleEnsemble,
    extract_quality_features,
)
from versewood.llm.text_statistics import count

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

ROWS = [
    (n, generate_low_quality_text(n) if n % 11 == 0 else generate_prose(n))
    for n in range(600)
]
VALID_LABELS = [(n, int(n % 11 != 0)) for n in range(400)]
INVALID_LABELS = [
    (None, 1),
    (400, None),
    (401, 7),
    (402, 0),
    (402, 1),
    (1, 1),
    (10**9, 0),
]

_TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "b ", "a b a b ", "é#", *"\n\r\x0b\xa0\x1c<"]
)


def compute_counts_brute_force(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5
    )
)
def test_counts_match_brute_force(texts):
    counts = count(pa.array(["skipped", *texts]).slice(1))
    rows = list(zip(*(counts[name] for name in BASE_COUNTS)))
    assert rows == [compute_counts_brute_force(text) for text in texts]


def test_isolation_forest_detects_outlier_and_handles_zero_variance():
    points = np.vstack([np.random.default_rng(0).normal(size=(500, 3)), [[9, -9, 9]]])
    scores = IsolationForest.fit(points, 100, 128, seed=1).scores(points)
    assert scores.argmax() == 500 and np.median(scores) < 0.5 < 0.7 < scores[500]
    for size in (0, 1, 50):
        zero_variance_forest = IsolationForest.fit(np.ones((size, 3)), 10, 128, seed=1)
        assert zero_variance_forest.scores(points[:2]) == pytest.approx(0.5)


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(spark, ROWS + EDGE_CASE_ROWS), labels(
        spark, VALID_LABELS + INVALID_LABELS
    )


@pytest.fixture(scope="module")
def verdicts(corpus):
    return evaluate_quality(*corpus).collect()


def test_counts_and_base_rules_cover_all_rows_including_edge_cases(verdicts):
    expected = [
        (doc_id, *compute_counts_brute_force(text))
        for doc_id, text in ROWS + EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        [[row[name] for name in ("doc_id", *BASE_COUNTS)] for row in verdicts], expected
    )
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_quality_rules_generalize_to_unlabelled_documents(verdicts):
    unlabelled = [row for row in verdicts if row.doc_id in range(400, 600)]
    assert not any(row.base_failed for row in unlabelled)
    assert sum(row.kept != (row.doc_id % 11 != 0) for row in unlabelled) <= 2


def test_filter_matches_evaluation_and_preserves_columns(corpus, verdicts):
    filtered_df = filter_low_quality(corpus[0].repartition(3), corpus[1]).drop("text")
    assert_rows_equal(
        filtered_df,
        [(row.doc_id, *CONFLICTING_COLUMN_NAMES) for row in verdicts if row.kept],
    )


def test_only_base_rule_thresholds_apply_without_labels(spark):
    def make_numbered_text(word_ids):
        return " ".join(f"w{n}" for n in word_ids)

    texts = [
        make_numbered_text(range(19)),
        make_numbered_text(range(20)),
        generate_low_quality_text(1),
    ]
    texts += [make_numbered_text([*range(size), *range(9)]) for size in (51, 50)]
    evaluated_df = evaluate_quality(
        create_documents_df(spark, enumerate(texts)), labels(spark, [])
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", "kept"),
        enumerate([False, True, True, True, False]),
    )


def test_empty_input_returns_no_rows(spark):
    empty_corpus = create_documents_df(spark, []), labels(spark, VALID_LABELS)
    assert_rows_equal(evaluate_quality(*empty_corpus), [])
    assert_rows_equal(RuleEnsemble.fit(*empty_corpus).score(empty_corpus[0]), [])


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.4
    penalty = 0.02
    targets = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    weights, intercept = fit_lasso(features, targets, np.ones(2000), penalty)
    gradient = (
        (1 / (1 + np.exp(-(features @ weights) - intercept)) - targets)
        @ features
        / 2000
    )
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert gradient[:2] == pytest.approx([-penalty, penalty], rel=0.01)
    assert (np.abs(gradient[2:]) <= penalty).all()


@pytest.fixture(scope="module")
def ensemble(corpus):
    return RuleEnsemble.fit(*corpus, EnsembleSettings(max_rows=350))


def test_sparse_ensemble_classifies_unlabelled_rows_and_scores_edge_cases(
    corpus, ensemble
):
    scores = ensemble.score(corpus[0]).collect()
    assert 0 < len(ensemble.describe()) < 40
    assert_rows_equal(
        [row[:1] for row in scores], [row[:1] for row in ROWS + EDGE_CASE_ROWS]
    )
    assert all(0 < row.score < 1 for row in scores)
    assert (
        mean(
            (score > 0.5) == (doc_id % 11 != 0)
            for doc_id, score in scores
            if doc_id in range(400, 600)
        )
        >= 0.99
    )
    assert dict(scores)[9001] == dict(scores)[9002]


def test_probability_expression_matches_sigmoid_of_weighted_rule_sum(spark, ensemble):
    features_df = extract_quality_features(create_documents_df(spark, ROWS[:40]))
    table = features_df.withColumn("score", ensemble.probability()).toArrow()
    terms = (weight * rule.holds(table) for rule, weight in ensemble.weights.items())
    log_odds = sum(terms, ensemble.intercept)
    assert table["score"].to_numpy() == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_single_class_labels_fall_back_to_smoothed_prior(spark):
    model = RuleEnsemble.fit(
        create_documents_df(spark, ROWS[:9]), labels(spark, [(1, 1), (2, 1)])
    )
    assert model == RuleEnsemble(math.log(3), {})
