"""Vocabulary statistics for the terms used to build features.

Terms are partially aggregated within each task before the shuffle, so even a heavily skewed
term shuffles only one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Set

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    inline_outer,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    zeroifnull,
)

from versewood.functions.vectors import array_literal, sparse_indices
from versewood.model.stages import TERM_COUNTS, TERMS, TOKENS, term_hasher
from versewood.operators.features import (
    inverse_document_frequency,
    with_bucket,
    with_terms,
)
from versewood.settings import DEFAULT_SETTINGS, LABEL_COLUMN, TEXT_COLUMN, Settings
from versewood.sources.small import create_small_dataframe

# Sketches of 2^14 hashes are exact up to that many terms, then have a standard error of 0.8%.
_LOG2_SKETCH_ENTRIES = 14

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _most_frequent_term() -> Column:
    sort_key = struct(-col("occurrences"), "term")
    return min_by("term", when(col("term").isNotNull(), sort_key))


def compute_bucket_collisions(
    df: DataFrame, text: str = TEXT_COLUMN, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each non-empty bucket's distinct term count, top term and that term's share."""
    vocabulary_df = (
        with_terms(df, text, settings)
        .select(explode_outer(TERMS).alias("term"))
        .dropna()
        .groupBy("term")
        .agg(count("*").alias("occurrences"))
    )
    return (
        with_bucket(vocabulary_df, settings)
        .groupBy("bucket")
        .agg(
            count("*").alias("distinct_terms"),
            F.sum("occurrences").alias("occurrences"),
            _most_frequent_term().alias("top_term"),
            (F.max("occurrences") / F.sum("occurrences")).alias("top_share"),
        )
    )


def compute_bucket_usage(
    df: DataFrame,
    buckets: Set[int],
    text: str = TEXT_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top term and document frequency (``songs``) of each non-empty requested bucket.

    Each text's terms and requested buckets are concatenated into one array. A single aggregation
    counts both, so the texts are tokenized only once.
    """
    term_counts_df = term_hasher(settings).transform(
        with_terms(df.select(text), text, settings)
    )
    bucket_mask = [bucket in buckets for bucket in range(settings.num_buckets)]
    is_requested = array_literal(bucket_mask, "array<boolean>")
    requested_buckets = F.filter(
        sparse_indices(TERM_COUNTS), lambda bucket: is_requested[bucket]
    )
    items = concat(TERMS, requested_buckets.cast("array<string>"))
    is_term, item = col("is_term"), col("item")
    item_counts_df = (
        term_counts_df.select(items.alias("items"), size(TERMS).alias("n_terms"))
        .select("n_terms", posexplode_outer("items").alias("pos", "item"))
        .dropna()
        .groupBy((col("pos") < col("n_terms")).alias("is_term"), item)
        .agg(count("*").alias("occurrences"))
        .withColumn("term", when(is_term, item))
    )
    doc_freq = F.max(when(~is_term, col("occurrences")))
    # Keep this non-nullable, or a downstream join would push its null filter, including the
    # hash computation, below the aggregation.
    bucket = coalesce("bucket", item.try_cast("int"), lit(-1))
    return (
        with_bucket(item_counts_df, settings)
        .groupBy(bucket.alias("bucket"))
        .agg(_most_frequent_term().alias("top_term"), doc_freq.alias("songs"))
        .dropna(subset="songs")
    )


def get_top_terms_by_label(
    songs_df: DataFrame,
    how_many: int = 20,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the terms with the highest total TF-IDF weight per label, without feature hashing.

    After sorting a song's terms, a term that differs from the next is its last occurrence. This
    lets one aggregation count both occurrences and songs without shuffling a song ID.
    """
    term_pairs = arrays_zip(TERMS, F.slice(TERMS, 2, size(TERMS)))
    is_last_occurrence = ~col("term").eqNullSafe(col("next_term"))
    counts_df = (
        with_terms(songs_df.select(label, text), text, settings)
        .withColumn(TERMS, sort_array(TERMS))
        .select(label, inline_outer(term_pairs).alias("term", "next_term"))
        .dropna(subset="term")
        .groupBy(label, "term")
        .agg(
            count("*").alias("occurrences"), count_if(is_last_occurrence).alias("songs")
        )
    )
    doc_freq = F.sum("songs").over(Window.partitionBy("term"))
    idf = inverse_document_frequency(songs_df.agg(count("*")).scalar(), doc_freq)
    rank_window = Window.partitionBy(label).orderBy(desc("weight"), "term")
    return (
        counts_df.withColumn("weight", col("occurrences") * idf)
        .withColumn("term_rank", row_number().over(rank_window))
        .filter(col("term_rank") <= how_many)
        .select(label, "term_rank", "term", "occurrences", "weight")
    )


def compute_term_coverage(
    songs_df: DataFrame,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count, per label, the terms left after stop word removal and the songs with no terms."""
    sizes_df = with_terms(songs_df, text, settings).select(
        label, size(TOKENS).alias("n_tokens"), size(TERMS).cast("long").alias("n_terms")
    )
    total_tokens = F.sum("n_tokens")
    total_terms = F.sum("n_terms")
    return sizes_df.groupBy(label).agg(
        count("*").alias("songs"),
        total_tokens.alias("tokens"),
        total_terms.alias("terms"),
        try_divide(total_tokens - total_terms, total_tokens).alias("stop_share"),
        count_if(col("n_terms") == 0).alias("termless_songs"),
        F.max("n_terms").alias("max_terms"),
    )


def estimate_vocabulary(
    songs_df: DataFrame,
    text: str = TEXT_COLUMN,
    label: str = LABEL_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the distinct term count per label, with a grand total row under a null label.

    Only fixed-size sketches are shuffled. A theta sketch keeps the smallest hashes, so its
    estimate depends only on the set of terms, not on their order or duplicates.
    """
    partial_sketches_df = (
        with_terms(songs_df, text, settings)
        .select(label, posexplode_outer(TERMS).alias("pos", "term"))
        .select("*", _merge_group_id())
        .groupBy(label, "merge_group")
        .agg(
            count_if(zeroifnull("pos") == 0).alias("songs"),
            count("term").alias("terms"),
            theta_sketch_agg("term", _LOG2_SKETCH_ENTRIES).alias("sketch"),
        )
    )
    merged_sketch = theta_union_agg("sketch", _LOG2_SKETCH_ENTRIES)
    # Unlike a rollup, this produces a grand total row even when the input is empty.
    zero_totals_df = create_small_dataframe(
        songs_df.sparkSession, [(0, 0)], "songs bigint, terms bigint"
    )
    return (
        partial_sketches_df.withColumn(label, explode(array(label, lit(None))))
        .unionByName(zero_totals_df, allowMissingColumns=True)
        .groupBy(label)
        .agg(
            F.sum("songs").alias("songs"),
            F.sum("terms").alias("terms"),
            theta_sketch_estimate(merged_sketch).alias("distinct_terms"),
        )
    )


def estimate_frequent_terms(
    df: DataFrame,
    min_share: float = 0.002,
    text: str = TEXT_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all occurrences, using one-pass sketches.

    The count error is at most ``min_share * total_terms / 4``. A threshold of ``0.75 * min_share``
    therefore keeps every term that reaches ``min_share`` and none below half of it.
    """
    # A frequent-items sketch with M counters has an error of at most 3.5 / M of the total.
    num_counters = math.ceil(3.5 / (min_share / 4))
    max_candidates = math.ceil(1 / (min_share / 2))
    partial_sketches_df = (
        with_terms(df, text, settings)
        .select(explode_outer(TERMS).alias("term"))
        .dropna()
        .select("term", _merge_group_id())
        .groupBy("merge_group")
        .agg(
            count("*").alias("terms"),
            expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
        )
    )
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("terms").alias("total_terms"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_terms = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return merged_df.select(
        top_terms.alias("term", "occurrences"), "total_terms"
    ).filter(col("occurrences") >= 0.75 * min_share * col("total_terms"))
