import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    generate_duplicate_rows,
    track_max_group_sizes,
    split_words,
)
from versewood.llm import near_dedup
from versewood.llm.alignment import are_similar, banded_lcs_length
from versewood.llm.components import connected_components
from versewood.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from versewood.llm.order_minhash import Shingles
from versewood.llm.staging import ScratchTables
from versewood.sources.small import create_small_dataframe

_SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=70)


def lcs_length(a, b) -> int:
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for column, b_item in enumerate(b):
            row.append(
                prev_row[column] + 1
                if a_item == b_item
                else max(row[-1], prev_row[column + 1])
            )
    return row[-1]


def is_similar(a, b) -> bool:
    if 9 * (Counter(a) & Counter(b)).total() < 4 * (len(a) + len(b)):
        return False
    return 9 * lcs_length(a, b) >= 4 * (len(a) + len(b))


def cluster_texts_brute_force(texts) -> list[int]:
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        low_id, high_id = sorted((cluster_ids[a], cluster_ids[b]))
        if low_id != high_id and is_similar(shingles[a], shingles[b]):
            cluster_ids = [
                low_id if cluster_id == high_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(_SEQUENCES, _SEQUENCES, st.sampled_from([(1, 4), (1, 2), (4, 5)]))
def test_banded_lcs_is_consistent_with_full_lcs(a, b, threshold):
    expected_length = lcs_length(a, b)
    shorter, longer = sorted((np.array(a), np.array(b)), key=len)
    assert banded_lcs_length(shorter, longer, 2) <= expected_length
    assert banded_lcs_length(shorter, longer, len(shorter)) == expected_length
    meets_threshold = expected_length * threshold[1] >= threshold[0] * (
        len(a) + len(b) - expected_length
    )
    assert (
        are_similar(np.array(a), np.array(b), threshold[0] / threshold[1])
        == meets_threshold
    )


def test_alignment_band_widens_for_large_shifts():
    assert are_similar(np.arange(0, 1800), np.arange(200, 2000), 0.8)
    assert not are_similar(np.arange(0, 1800), np.arange(201, 2001), 0.8)


def test_sketches_depend_on_order_and_repetition_but_not_on_batch():
    parts = [generate_prose(n, 100) for n in range(10)]
    text = " ".join(parts)
    reordered = " ".join(reversed(parts))
    texts = [text, apply_random_edits(text, 5, 0), reordered, " ".join([text] * 3)]
    sketches = Shingles.of(pa.array(texts), 5).sketch(200, 4, seed=1)
    _, edited_similarity, reordered_similarity, repeated_similarity = (
        sketches == sketches[0]
    ).mean(axis=1)
    assert (
        edited_similarity > 0.7
        and reordered_similarity < 0.05
        and repeated_similarity < 0.1
    )
    assert (
        Shingles.of(pa.array(texts[3:]), 5).sketch(200, 4, seed=1) == sketches[3]
    ).all()


@pytest.fixture(scope="module")
def tangled_texts():
    """Return texts and their expected cluster ids.

    Covers a cluster with outliers, a chain of edits, texts that share only a passage, and
    unrelated texts.
    """
    template = generate_prose("template", 150)
    passage = generate_prose("passage", 80)
    chain = [generate_prose("chain", 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [apply_random_edits(template, n % 6, n) for n in range(90)] + chain
    overlapping_texts = [
        f"{passage} {generate_prose(('own', n), 8 + n % 25)}" for n in range(70)
    ]
    texts += overlapping_texts + [
        apply_random_edits(text, 1, 0) for text in overlapping_texts[-10:]
    ]
    texts += [generate_prose(n) for n in range(20)]
    random.Random(1).shuffle(texts)
    return texts, cluster_texts_brute_force(texts)


@pytest.mark.parametrize("block_bytes", [4 << 20, 16_000])
def test_clusters_match_all_pairs_comparison(spark, tangled_texts, block_bytes):
    texts, cluster_ids = tangled_texts
    docs = create_documents_df(spark, enumerate(texts))
    result_df = find_near_duplicates(
        docs, settings=NearDedupSettings(block_bytes=block_bytes)
    )
    assert 50 < len(set(cluster_ids)) < 150
    assert_rows_equal(
        result_df,
        [(n, c, cluster_ids.count(c), n == c) for n, c in enumerate(cluster_ids)],
    )


def test_large_clusters_sharing_buckets_skip_blockwise_comparison(spark, monkeypatch):
    common_prefix = generate_prose("common", 130)
    versions = [
        f"{common_prefix} {generate_prose(('version', n), 24)}" for n in range(3)
    ]
    texts = [
        apply_random_edits(version, 1, (n, version))
        for version in versions
        for n in range(45)
    ]
    texts += [apply_random_edits(versions[n % 3], 5, n) for n in range(12)]
    loose_node_counts = []
    meet_in_buckets = near_dedup._meet_in_buckets

    def meet_in_buckets_spy(unresolved_df, *args):
        loose_node_counts.append(
            unresolved_df.filter("crowded and loose").select("node").distinct().count()
        )
        return meet_in_buckets(unresolved_df, *args)

    monkeypatch.setattr(near_dedup, "_meet_in_buckets", meet_in_buckets_spy)
    docs = create_documents_df(spark, enumerate(texts))
    result_df = find_near_duplicates(
        docs, settings=NearDedupSettings(block_bytes=30_000)
    )
    cluster_ids = cluster_texts_brute_force(texts)
    assert [size >= 45 for _, size in Counter(cluster_ids).most_common(4)] == [
        True
    ] * 3 + [False]
    assert_rows_equal(
        result_df,
        [(n, c, cluster_ids.count(c), n == c) for n, c in enumerate(cluster_ids)],
    )
    assert loose_node_counts[0] <= 12


def test_keeps_one_edge_case_row_per_cluster_and_preserves_all_columns(spark):
    halves = generate_prose("first half"), generate_prose("second half")
    extra_rows = [
        (1, " ".join(halves)),
        (2, " ".join(reversed(halves))),
        (3, "Two words"),
        (4, "two  WORDS\n"),
        (5, "two other words"),
        (9007, apply_random_edits(LONG_TEXT, 3, 0)),
        (9004, apply_random_edits(generate_prose("twice"), 1, 0)),
    ]
    deduped_rows = drop_near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS + extra_rows)
    ).collect()
    assert_rows_equal(
        [row[:1] for row in deduped_rows],
        zip([1, 2, 3, 5, 9001, None, 9004, 9004, -9005, 9006]),
    )
    assert all(
        row[:2] in EDGE_CASE_ROWS + extra_rows
        and list(row[2:]) == CONFLICTING_COLUMN_NAMES
        for row in deduped_rows
    )


def test_duplicates_with_same_or_null_id_are_salted_and_exactly_one_is_kept(
    spark, monkeypatch
):
    rows = generate_duplicate_rows(1500)
    max_group_sizes = track_max_group_sizes(monkeypatch, near_dedup, "class")
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    cluster_sizes = Counter(doc_id for doc_id, _ in rows)
    assert_rows_equal(
        result_df,
        [
            (n, n, size, not rank)
            for n, size in cluster_sizes.items()
            for rank in range(size)
        ],
    )
    assert max_group_sizes[0] < 10


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    with ScratchTables(spark) as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), scratch
        )
        expected_star_rows = [(node, 100) for node in (*range(101, 200), 500)]
        assert_rows_equal(
            components_df, [(node, 0) for node in range(1, 40)] + expected_star_rows
        )
