"""Queries for each feature extraction step and for vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versewood.model.stages import FEATURES, TERM_COUNTS, TERMS, TOKENS
from versewood.model.tables import CURRENT, ModelTables
from versewood.operators import features, labels, vocabulary
from versewood.operators.corpus import filter_usable
from versewood.operators.sampling import split_train_test, with_keyed_split
from versewood.plans import inputs
from versewood.sources.files import materialize, new_work_dir


def song_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased tokens of each catalog song, in order."""
    tokenized_df = features.with_tokens(inputs.catalog(spark, data_dir))
    return features.explode_words(tokenized_df, ["song_id"], TOKENS, "token")


def song_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of each catalog song, in order, with English stop words removed."""
    tokenized_df = features.with_terms(inputs.catalog(spark, data_dir))
    return features.explode_words(tokenized_df, ["song_id"], TERMS, "term")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms per hash bucket for each catalog song."""
    term_counts_df = features.with_term_counts(inputs.catalog(spark, data_dir))
    bucket_counts_df = features.bucket_rows(
        term_counts_df, ["song_id"], TERM_COUNTS, "term_count"
    )
    return bucket_counts_df.withColumn("term_count", col("term_count").cast("long"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's document frequency and IDF weight from the training split only."""
    train_df, _ = inputs.holdout(inputs.songs(spark, data_dir))
    weights_df = features.fit_idf(features.with_term_counts(train_df))
    return weights_df.select(
        "bucket", col("texts").alias("train_rows"), "doc_freq", "idf"
    )


def tfidf_features(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute TF-IDF features for all labelled catalog songs, fitting IDF on the training split.

    Term counts are materialized in ``folder``, a new directory, and the result reads from it.
    """
    songs_df = with_keyed_split(
        filter_usable(inputs.catalog(spark, data_dir)), "lyrics"
    )
    term_counts_df = features.with_term_counts(songs_df).select(
        "song_id", "side", TERM_COUNTS
    )
    term_counts_df = materialize(
        term_counts_df, folder or new_work_dir(spark, "term-counts")
    )
    train_df, _ = split_train_test(term_counts_df)
    tfidf_df = features.with_tfidf(term_counts_df, features.collect_idf(train_df))
    weights_df = features.bucket_rows(tfidf_df, ["song_id", "side"], FEATURES, "weight")
    return weights_df.select("song_id", "bucket", "side", "weight")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for each request using the shipped model's IDF weights."""
    idf = ModelTables.read(spark, data_dir).idf(CURRENT)
    tfidf_df = features.with_tfidf(
        features.with_term_counts(inputs.requests(spark, data_dir)), idf
    )
    return features.bucket_rows(tfidf_df, ["request_id"], FEATURES, "weight")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the genres in the training split by descending frequency."""
    train_df, _ = inputs.holdout(filter_usable(inputs.corpus(spark, data_dir)))
    return labels.build_label_dictionary(train_df)


def encode_labels(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Encode the genres of the contributed songs using the catalog's label dictionary."""
    sources = inputs.song_sources(spark, data_dir)
    return labels.encode_labels(
        sources["contributed_songs"].select("artist_name", "track_name", "genre"),
        labels.build_label_dictionary(filter_usable(sources["catalog_songs"])),
        folder=folder,
    )


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions per bucket, to check whether there are enough buckets."""
    return vocabulary.compute_bucket_collisions(
        inputs.corpus(spark, data_dir, spread=True)
    )


def genre_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms with the highest total TF-IDF weight in each genre."""
    return vocabulary.get_top_terms_by_label(inputs.songs(spark, data_dir), how_many=20)


def term_coverage_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per genre, the terms left after stop word removal and the songs with no terms."""
    return vocabulary.compute_term_coverage(inputs.songs(spark, data_dir))


def approx_vocabulary_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per genre and overall, to help choose the number of hash buckets."""
    return vocabulary.estimate_vocabulary(inputs.songs(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that make up at least 0.2% of the corpus."""
    return vocabulary.estimate_frequent_terms(
        inputs.corpus(spark, data_dir, spread=True), min_share=0.002
    )
