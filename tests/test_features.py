import math

import pytest
from pyspark.ml.feature import StringIndexer

from tests import toy_songs
from tests.comparison import assert_rows_equal
from versewood.model import stages
from versewood.operators import features, labels
from versewood.settings import Settings
from versewood.sources.small import create_small_dataframe

# (input text, expected terms, expected term counts by bucket)
EXAMPLES = [
    ("I'll never stop, DON'T stop!", "ll never stop stop", {281: 1, 796: 2, 3443: 1}),
    ("won't can't ain't", "won ain", {125: 1, 2137: 1}),
    ("Café niño über", "caf ni o ber", {1434: 1, 2286: 1, 2351: 1, 8556: 1}),
    ("rock_n_roll 24/7", "rock_n_roll 24 7", {4394: 1, 5015: 1, 7237: 1}),
    ("...Rain\nrain RAIN", "rain rain rain", {7478: 3}),
    ("the and of", "", {}),
    ("夜に駆ける", "", {}),
    ("", "", {}),
    (None, "", {}),
]


def texts(spark, lyrics):
    return create_small_dataframe(spark, enumerate(lyrics), "id int, lyrics string")


def genres(spark, names):
    return create_small_dataframe(spark, zip(names), "genre string")


def test_extracts_terms_and_counts_them_by_hash_bucket(spark):
    df = texts(spark, [text for text, _, _ in EXAMPLES])
    assert_rows_equal(
        features.with_terms(df).select("id", "terms"),
        [(i, terms.split()) for i, (_, terms, _) in enumerate(EXAMPLES)],
    )
    assert_rows_equal(
        features.bucket_rows(
            features.with_term_counts(df), ["id"], "term_counts", "count"
        ),
        [
            (i, bucket, float(count))
            for i, (_, _, counts) in enumerate(EXAMPLES)
            for bucket, count in counts.items()
        ],
    )


def test_token_pattern_and_stop_words_are_configurable(spark):
    settings = Settings(token_pattern=r"[\p{L}']+", stop_words=("Über",))
    tokenized_df = features.with_terms(
        texts(spark, ["The café won't über 42"]), settings=settings
    )
    assert tokenized_df.first().terms == ["the", "café", "won't"]


def test_bucket_in_every_document_is_retained_with_zero_weight(spark):
    lyrics = ["love love rain", "love night", "love rain rain"]
    term_counts_df = features.with_term_counts(texts(spark, lyrics))
    tfidf_df = features.with_tfidf(term_counts_df, features.collect_idf(term_counts_df))
    rain_idf = math.log(4 / 3)
    assert_rows_equal(
        features.bucket_rows(tfidf_df, ["id"], "features", "weight"),
        [(i, 6240, 0.0) for i in range(3)]
        + [(0, 7478, rain_idf), (1, 6869, math.log(2)), (2, 7478, 2 * rain_idf)],
    )


def test_collected_idf_matches_training_weights(spark):
    settings = Settings(num_buckets=64, min_doc_freq=25)
    term_counts_df = features.with_term_counts(
        toy_songs.songs(spark), settings=settings
    )
    idf_model = stages.build_idf_estimator(settings).fit(term_counts_df)
    assert features.collect_idf(term_counts_df, settings) == pytest.approx(
        list(idf_model.idf)
    )


def test_label_dictionary_order_matches_string_indexer(spark):
    df = genres(spark, ["rock", "pop", "rock", "pop", "jazz", "Pop"])
    dictionary_df = labels.with_balancing_weight(labels.build_label_dictionary(df))
    expected = [
        ("pop", 2, 0, 0.75),
        ("rock", 2, 1, 0.75),
        ("Pop", 1, 2, 1.5),
        ("jazz", 1, 3, 1.5),
    ]
    assert_rows_equal(dictionary_df, expected)
    indexer = StringIndexer(inputCol="genre", outputCol="index").fit(df)
    assert indexer.labels == [genre for genre, *_ in expected]


@pytest.mark.parametrize(
    "max_bytes, join", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_unknown_labels_map_to_last_index_with_either_join_strategy(
    spark, capsys, max_bytes, join
):
    dictionary_df = labels.build_label_dictionary(
        genres(spark, ["rock", "pop", "rock"])
    )
    df = genres(spark, ["pop", "pop", "rock", "ska", "", None])
    encoded_df = labels.encode_labels(df, dictionary_df, max_broadcast_bytes=max_bytes)
    encoded_df.explain()
    assert join in capsys.readouterr().out
    known_rows = [("pop", 1, True), ("pop", 1, True), ("rock", 0, True)]
    assert_rows_equal(
        encoded_df, known_rows + [(name, 2, False) for name in ("ska", "", None)]
    )
