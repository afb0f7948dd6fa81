"""Tests that compare each deterministic query with its reference SQL on typical, edge-case and empty tables."""

import json

import pytest

from tests.comparison import assert_matches_sql
from versewood.plans import (
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    inputs,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
)

SQL_BY_QUERY = {
    corpus.build_corpus_from_uploads: corpus_sql.UPLOADED_SONGS,
    corpus.upload_header_check: corpus_sql.UPLOAD_HEADERS,
    corpus.upload_column_types: corpus_sql.UPLOAD_COLUMN_TYPES,
    corpus.corpus_summary: corpus_sql.CORPUS_SUMMARY,
    corpus.genre_distribution: corpus_sql.GENRE_DISTRIBUTION,
    corpus.training_readiness: corpus_sql.TRAINING_READINESS,
    corpus.usable_training_rows: corpus_sql.USABLE_TRAINING_ROWS,
    corpus.keyed_split: corpus_sql.HASH_SPLIT_ASSIGNMENTS,
    corpus.split_sizes_by_genre: corpus_sql.SPLIT_SIZES_BY_GENRE,
    corpus.corpus_table_by_genre: corpus_sql.CONTENTS_BY_GENRE,
    features.song_tokens: features_sql.SONG_TOKENS,
    features.song_terms: features_sql.SONG_TERMS,
    features.hashed_term_counts: features_sql.HASHED_TERM_COUNTS,
    features.idf_weights: features_sql.IDF_WEIGHTS,
    features.tfidf_features: features_sql.TFIDF_FEATURES,
    features.request_features: features_sql.REQUEST_FEATURES,
    features.label_dictionary: features_sql.LABEL_DICTIONARY,
    features.encode_labels: features_sql.ENCODED_LABELS,
    features.bucket_collisions: features_sql.BUCKET_COLLISIONS,
    features.genre_top_terms: features_sql.GENRE_TOP_TERMS,
    features.term_coverage_by_genre: features_sql.TERM_COVERAGE_BY_GENRE,
    scoring.classify_requests: scoring_sql.CLASSIFIED_REQUESTS,
    scoring.classify_by_requested_model: scoring_sql.DISTRIBUTIONS_BY_REQUESTED_MODEL,
    scoring.ranked_genres: scoring_sql.TOP_GENRES,
    scoring.forest_votes: scoring_sql.FOREST_VOTES,
    scoring.explain_predictions: scoring_sql.PREDICTION_EXPLANATIONS,
    scoring.fill_missing_genres: scoring_sql.CATALOG_WITH_FILLED_GENRES,
    scoring.rescore_after_model_swap: scoring_sql.RESCORED_REQUESTS,
    scoring.artist_genre_profile: scoring_sql.ARTIST_GENRE_PROFILES,
    scoring.most_typical_songs: scoring_sql.MOST_TYPICAL_SONGS,
    evaluation.saved_model_accuracy: evaluation_sql.SAVED_MODEL_ACCURACY,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.genre_precision_recall: evaluation_sql.GENRE_PRECISION_RECALL,
    evaluation.top_k_accuracy: evaluation_sql.TOP_K_ACCURACY,
    evaluation.confidence_calibration: evaluation_sql.CONFIDENCE_CALIBRATION,
    evaluation.accuracy_by_decade: evaluation_sql.ACCURACY_BY_DECADE,
    evaluation.accuracy_by_tree_count: evaluation_sql.ACCURACY_BY_TREE_COUNT,
    evaluation.bucket_importance: evaluation_sql.BUCKET_IMPORTANCE,
    traffic.request_validation: traffic_sql.REQUEST_SIZES,
    traffic.request_feature_drift: traffic_sql.DAILY_FEATURE_DRIFT,
    traffic.model_availability: traffic_sql.MODEL_AVAILABILITY,
    traffic.reply_top_genre: traffic_sql.REPLY_TOP_GENRES,
    traffic.reply_ranking: traffic_sql.REPLY_RANKINGS,
    streams.stream_upload_ingest: streams_sql.UPLOAD_LEDGER,
    streams.stream_genre_counts: streams_sql.GENRE_COUNTS,
    streams.stream_idf_weights: streams_sql.CATALOG_IDF_WEIGHTS,
    streams.stream_hourly_genre_mix: streams_sql.HOURLY_GENRE_MIX,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
    streams.stream_reply_outcomes: streams_sql.DAILY_REPLY_OUTCOMES,
}


@pytest.fixture(autouse=True)
def model_imported_once(monkeypatch, shipped):
    """Reuse the imported model, since all three data directories contain the same saved models."""
    monkeypatch.setattr(inputs, "shipped_model", lambda _spark, _data_dir: shipped)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


def test_streamed_responses_match_reference_sql_and_json_body(spark, data_dir):
    responses_df = streams.classify_request_stream(spark, data_dir)
    assert_matches_sql(
        responses_df.drop("response"), data_dir, streams_sql.RESPONSE_METRICS
    )
    for row in responses_df.collect():
        body = json.loads(row.response)
        if row.error:
            assert body == {"error": row.error}
        else:
            assert list(body) == sorted(body) and len(body) == row.n_genres
            assert body[row.genre] == row.probability == max(body.values())
            assert sum(body.values()) == pytest.approx(1)


def test_rescoring_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        rescored_df = scoring.rescore_after_model_swap(
            spark, awkward_dir, folder=str(tmp_path)
        )
        assert_matches_sql(rescored_df, awkward_dir, scoring_sql.RESCORED_REQUESTS)
