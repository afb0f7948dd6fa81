"""Tests for toxicity scoring, using mild or invented insults inserted into synthetic prose."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    generate_prose,
)
from versewood.llm.linear_models import fit_sigmoid, fit_svm
from versewood.llm.string_kernel import DECAY, LENGTHS, MAX_SKIPPED, NystromFeatureMap
from versewood.llm.toxicity import ToxicityModel

INSULTS = ["nitwit", "blockhead", "dunderpate", "numbskull"]
WORDS = ["idiot", "idxiot", "radio", "a", "stupid", "né", "cupid"]


def compute_kernel_brute_force(left: str, right: str) -> float:
    def compute_subsequence_weights(word):
        padded, occurrences = f"^{word}$", []
        for length in LENGTHS:
            for indices in combinations(range(len(padded)), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= MAX_SKIPPED:
                    occurrences.append(
                        ("".join(padded[i] for i in indices), DECAY**skipped)
                    )
        norm = math.hypot(*(weight for _, weight in occurrences))
        weights = Counter()
        for subsequence, weight in occurrences:
            weights[subsequence] += weight / norm
        return weights

    right_weights = compute_subsequence_weights(right)
    return sum(
        weight * right_weights[subsequence]
        for subsequence, weight in compute_subsequence_weights(left).items()
    )


def generate_toxic_text(seed: int, insult: str, num_words: int = 60) -> str:
    words = generate_prose(seed, num_words).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


def test_subsequence_kernel_matches_brute_force():
    expected = [
        [compute_kernel_brute_force(word, landmark) for landmark in WORDS[:5]]
        for word in WORDS
    ]
    assert NystromFeatureMap(WORDS[:5]).kernel(WORDS) == pytest.approx(
        np.array(expected)
    )


def test_embedding_is_exact_on_landmarks_and_matches_kernel_expansion():
    feature_map = NystromFeatureMap(WORDS[:5])
    embeddings = feature_map.embed(WORDS)
    assert embeddings @ embeddings[:5].T == pytest.approx(
        feature_map.kernel(WORDS), abs=1e-5
    )
    weights = np.arange(5.0)
    margins = feature_map.expansion(weights, 0.5)([*WORDS, ""])
    assert margins == pytest.approx([*(embeddings @ weights + 0.5), 0.5], abs=1e-5)


def test_svm_maximizes_margin_and_sigmoid_fits_observed_odds():
    points = np.array([[-3.0], [-1], [1], [9]])
    weights, bias = fit_svm(points, np.sign(points[:, 0]), np.full(4, 1e4))
    assert (weights[0], bias) == pytest.approx((1, 0), abs=0.01)
    counts = np.array([2e6, 8e6])
    sigmoid_params = fit_sigmoid(np.array([-1, 1]), counts, counts[::-1])
    assert sigmoid_params == pytest.approx((math.log(4), 0), abs=1e-4)


@pytest.fixture(scope="module", params=[8, 80], ids=["sentences", "documents"])
def model(request, spark):
    num_words = request.param
    texts = (
        (
            generate_prose(n, num_words)
            if n % 5
            else generate_toxic_text(n, INSULTS[n % 4], num_words)
        )
        for n in range(300)
    )
    rows = list(enumerate(texts))
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (9001, 0),
        (9004, None),
    ]
    return ToxicityModel.fit(
        create_documents_df(spark, rows + EDGE_CASE_ROWS[:-1]),
        labels(spark, label_rows),
    )


def test_classifies_unseen_texts_including_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "NITWIT!!!",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "numbskuull",
        "blockxhead",
    ]
    rows = [
        (n, generate_toxic_text(n, insult))
        for n, insult in enumerate((INSULTS + obfuscated_insults) * 3, 1000)
    ]
    rows += [(n, generate_prose(n)) for n in range(2000, 2100)]
    scores = model.score(create_documents_df(spark, rows)).collect()
    assert [row for row in scores if (row.score >= 0.5) != (row.doc_id < 2000)] == []


def test_edge_case_rows_are_non_toxic_unless_insult_is_appended(spark, model):
    scores = model.score(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} Nitwit.")])
    ).collect()
    predictions = [(row.doc_id, row.score >= 0.5) for row in scores]
    assert_rows_equal(
        predictions, [(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS] + [(1, True)]
    )
    witness_by_doc_id = {row.doc_id: row.witness for row in scores}
    assert [witness_by_doc_id[doc_id] for doc_id in (1, 9001, 9002, 9003)] == [
        "nitwit",
        None,
        None,
        None,
    ]
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, None)])).select("witness"),
        [(None,)],
    )


def test_scores_fall_back_to_smoothed_prior_without_both_classes(spark):
    docs_df = create_documents_df(spark, [(1, "one text"), (2, "another"), (3, None)])
    single_class_model = ToxicityModel.fit(docs_df, labels(spark, [(1, 0), (2, 0)]))
    assert_rows_equal(
        single_class_model.score(docs_df).drop("witness"),
        [(doc_id, 0.25) for doc_id in (1, 2, 3)],
    )
    empty_df = create_documents_df(spark, [])
    assert_rows_equal(
        ToxicityModel.fit(empty_df, labels(spark, [])).score(empty_df), []
    )
