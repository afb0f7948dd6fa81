"""Tests that compare approximate query results with exact values."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from tests.comparison import assert_rows_equal, fetch_sql_rows
from versewood.operators import evaluation, vocabulary
from versewood.plans import evaluation_sql, features, features_sql, inputs, traffic
from versewood.plans.evaluation import sampled_accuracy


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    exact = {
        row[0]: row
        for row in fetch_sql_rows(data_dir, features_sql.EXACT_VOCABULARY_BY_GENRE)
    }
    estimates = features.approx_vocabulary_by_genre(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in estimates], [row[:3] for row in exact.values()]
    )
    for row in estimates:
        assert row.distinct_terms == pytest.approx(exact[row.genre][3], rel=0.05)


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return songs with 300,000 single-use terms, plus 'often' (0.25% of all terms) and 'seldom' (0.08%)."""
    row_id = col("id")
    repeated_terms = when(row_id % 400 == 0, "often"), when(
        row_id % 1250 == 0, "seldom"
    )
    lyrics = concat_ws(" ", concat(lit("w"), row_id), *repeated_terms)
    genre = when(row_id % 3 == 0, "pop").otherwise("rock")
    return spark.range(300_000).select(genre.alias("genre"), lyrics.alias("lyrics"))


def test_vocabulary_estimate_above_sketch_capacity_is_accurate_and_ignores_duplicates(
    long_tail,
):
    def estimate_distinct_terms(songs_df):
        rows = vocabulary.estimate_vocabulary(songs_df).collect()
        return {row.genre: row.distinct_terms for row in rows}

    baseline = estimate_distinct_terms(long_tail)
    assert baseline == pytest.approx(
        {"pop": 100_000, "rock": 200_000, None: 300_000}, rel=0.03
    )
    assert estimate_distinct_terms(long_tail.union(long_tail).coalesce(1)) == baseline


def test_all_frequent_terms_are_found_with_counts_within_tolerance(spark, data_dir):
    exact = dict(fetch_sql_rows(data_dir, features_sql.EXACT_TERM_OCCURRENCES))
    total = sum(exact.values())
    estimates = features.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in estimates} >= {
        term for term, count in exact.items() if count >= 0.002 * total
    }
    for term, occurrences, total_terms in estimates:
        assert total_terms == total and exact[term] >= 0.001 * total
        assert abs(occurrences - exact[term]) <= 0.0005 * total


def test_frequent_term_is_found_when_vocabulary_exceeds_sketch_capacity(long_tail):
    ((term, occurrences, total),) = vocabulary.estimate_frequent_terms(
        long_tail
    ).collect()
    assert (term, total) == ("often", 300_990)
    assert abs(occurrences - 750) <= 0.0005 * total


def test_length_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lengths_by_day = defaultdict(list)
    sql = "SELECT received_at::DATE, length(lyrics) FROM lyric_requests WHERE lyrics <> ''"
    for day, length in fetch_sql_rows(data_dir, sql):
        lengths_by_day[day].append(length)
    daily_stats = traffic.approx_request_lengths(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in daily_stats],
        [(d, len(lengths), max(lengths)) for d, lengths in lengths_by_day.items()],
    )
    for row in daily_stats:
        assert row.p50 <= row.p90 <= row.p99 <= row.max_chars
        for fraction, quantile in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert quantile in lengths_by_day[row.day]
            assert (
                sum(n < quantile for n in lengths_by_day[row.day])
                <= (fraction + 0.005) * row.requests
            )
            assert (
                sum(n <= quantile for n in lengths_by_day[row.day])
                >= (fraction - 0.005) * row.requests
            )


def test_sampling_all_songs_gives_exact_accuracy(spark, data_dir):
    exact_sql = f"""SELECT songs, songs, accuracy FROM ({evaluation_sql.SAVED_MODEL_ACCURACY})
                WHERE model_name = 'current'"""
    assert_rows_equal(
        sampled_accuracy(spark, data_dir), fetch_sql_rows(data_dir, exact_sql)
    )


def test_sampled_accuracy_is_within_tolerance_of_exact_accuracy(
    spark, sample_dir, shipped
):
    songs_df = inputs.songs(spark, sample_dir)
    exact = evaluation.accuracy(shipped.score(songs_df)).first()
    estimate = evaluation.estimate_accuracy(songs_df, shipped, size=800).first()
    assert (estimate.songs, estimate.sampled) == (exact.songs, 800)
    assert estimate.accuracy == pytest.approx(exact.accuracy, abs=0.03)
