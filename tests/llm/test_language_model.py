import math
from bisect import bisect_left
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    generate_prose,
    split_words,
)
from versewood.llm import task_files
from versewood.llm.elias_fano import EliasFano
from versewood.llm.language_model import LanguageModel, ModelSettings, train_and_score
from versewood.llm.ngram_trie import ABSENT, ProbabilityCodes, Trie, Trigrams, pack_ids

END_TOKEN = "\n"
PRIOR = 5.0
SINGLE_SHARD_SETTINGS = ModelSettings(PRIOR, PRIOR)
MULTI_SHARD_SETTINGS = ModelSettings(PRIOR, PRIOR, chunk_bytes=8000, shard_tokens=800)

# A third of the texts repeat two hot bigrams: one with many successors, one with a single successor.
ROWS = [
    (
        n,
        (
            generate_prose(n % 70, 60)
            if n % 3
            else "".join(f"OF the w{n % 9}{k} so it is " for k in range(9))
        ),
    )
    for n in range(150)
] + [(1000 + n, f"so it {n} of the {generate_prose(n, 30)}") for n in range(30)]
TRAINING_FILTER = "doc_id BETWEEN 0 AND 999 OR doc_id IN (9001, 9004)"


def compute_scores_brute_force(training_texts, rows, quantised: bool):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), END_TOKEN]

    counts = Counter()
    for text in training_texts:
        tokens = [END_TOKEN, *tokenize(text)]
        counts.update(zip(tokens[1:]))
        counts.update(zip(tokens, tokens[1:]))
        counts.update(zip(tokens, tokens[1:], tokens[2:]))
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    step = math.log10(sum(unigram_counts) + 2 * PRIOR) / 254

    def maybe_quantise(p):
        return 10 ** (round(math.log10(p) / step) * step) if quantised and p else p

    for doc_id, text in rows:
        tokens, unigram_score, score = tokenize(text), 0.0, 0.0
        smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        for u, v, w in zip([None, END_TOKEN, *tokens], [END_TOKEN, *tokens], tokens):
            unigram_prob = (counts[w,] + 0.1) / smoothed_total
            p = (counts[v, w] + PRIOR * unigram_prob) / (counts[v,] + PRIOR)
            p = maybe_quantise(p) if counts[v, w] else p
            context_total = counts[u, v] + PRIOR
            p = (
                maybe_quantise(counts[u, v, w] / context_total)
                + maybe_quantise(PRIOR / context_total) * p
            )
            unigram_score = unigram_score + math.log10(unigram_prob)
            score = score + math.log10(min(p, 1))
        yield doc_id, len(tokens), sum(
            counts[w,] > 0 for w in tokens
        ), unigram_score, score


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 200) | st.integers(0, 2**55), min_size=1, max_size=300))
def test_elias_fano_supports_random_access_and_successor_queries(values):
    values.sort()
    sequence = EliasFano.encode(np.array(values))
    assert sequence.at(np.arange(sequence.size)).tolist() == values
    targets = [0, 2**56, *values, *(value + 1 for value in values)]
    indices, is_equal = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_memory_mapped_trie_is_compact_and_lookups_are_exact(tmp_path):
    def build_trigrams(ids):
        return Trigrams.among(pack_ids(ids[0], ids[1]), ids[2])[0]

    def iter_trigrams(trigrams):
        return zip(trigrams.pairs[trigrams.contexts].tolist(), trigrams.words.tolist())

    rng = np.random.default_rng(0)
    indexed, queries = (
        build_trigrams(rng.zipf(1.4, (3, 40_000)) % 50_000) for _ in range(2)
    )
    codes = ProbabilityCodes(
        *map(np.uint8, (indexed.pairs % 97, indexed.pairs % 89, indexed.words % 83))
    )
    filename, stream = task_files.create(str(tmp_path), "trie", ".arrow")
    with stream:
        Trie.build(indexed, codes).write(stream)
    mapped_file = task_files.map_into_memory(f"file:{tmp_path}/{filename}")
    assert mapped_file.size < 6 * len(indexed.words)

    known_bigrams = set(indexed.pairs.tolist())
    known_trigrams = set(iter_trigrams(indexed))
    assert list(zip(*Trie.view(mapped_file).look_up(queries))) == [
        (
            *(
                (bigram % 97, bigram % 89)
                if bigram in known_bigrams
                else (ABSENT, ABSENT)
            ),
            word % 83 if (bigram, word) in known_trigrams else ABSENT,
        )
        for bigram, word in iter_trigrams(queries)
    ]


def get_training_texts(rows):
    return [
        text for doc_id, text in rows if doc_id in range(1000) or doc_id in (9001, 9004)
    ]


def test_edge_case_rows_are_fully_scored_and_quantisation_error_is_bounded(spark):
    rows = ROWS + EDGE_CASE_ROWS
    model, scores_df = train_and_score(
        create_documents_df(spark, rows),
        expr(TRAINING_FILTER),
        settings=SINGLE_SHARD_SETTINGS,
    )
    assert_rows_equal(
        scores_df,
        list(
            compute_scores_brute_force(get_training_texts(rows), rows, quantised=True)
        ),
    )
    score_by_id = {row.doc_id: row.score for row in scores_df.collect()}
    for doc_id, num_tokens, *_, exact_score in compute_scores_brute_force(
        get_training_texts(rows), ROWS, False
    ):
        assert (
            abs(score_by_id[doc_id] - exact_score) <= num_tokens * model.smoothing.step
        )


def test_sharded_model_with_hot_bigrams_matches_brute_force_before_and_after_reload(
    spark, tmp_path
):
    model_dir = f"{tmp_path}/model"
    training_texts = get_training_texts(ROWS)
    _, scores_df = train_and_score(
        create_documents_df(spark, ROWS),
        expr(TRAINING_FILTER),
        model_dir,
        MULTI_SHARD_SETTINGS,
    )
    assert spark.read.parquet(f"{model_dir}/shards").count() > 8
    assert spark.read.parquet(f"{model_dir}/hot_pairs").count() >= 3
    assert_rows_equal(
        scores_df,
        list(compute_scores_brute_force(training_texts, ROWS, quantised=True)),
    )

    unseen_rows = [(n, generate_prose(n, 70)) for n in range(300)]
    unseen_scores_df = LanguageModel.load(spark, model_dir).score(
        create_documents_df(spark, unseen_rows), None, MULTI_SHARD_SETTINGS
    )
    assert_rows_equal(
        unseen_scores_df,
        list(compute_scores_brute_force(training_texts, unseen_rows, quantised=True)),
    )


def test_scores_are_zero_without_training_rows(spark):
    _, scores_df = train_and_score(
        create_documents_df(spark, [(1, "two words"), (2, None)]), lit(False)
    )
    assert_rows_equal(scores_df, [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])


def test_empty_input_returns_no_rows(spark):
    model, scores_df = train_and_score(create_documents_df(spark, []), lit(True))
    assert_rows_equal(scores_df, [])
    assert model.smoothing.tokens == 0
