"""Text feature extraction: tokens, terms, hashed term counts and TF-IDF weights as DataFrames.

Arrays produced by MLlib stages are always exploded with the ``_outer`` generators. For the
non-outer variants, the optimizer adds a non-empty filter and pushes it below the stages, which
then run three times per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode_outer,
    inline_outer,
    lit,
    log,
    posexplode_outer,
    when,
)

from versewood.functions.text import null_to_empty
from versewood.functions.vectors import sparse_indices, sparse_entries
from versewood.model import stages
from versewood.model.batch_counts import count_in_batches
from versewood.model.stages import FEATURES, TERM_COUNTS, TERMS, TOKENS, apply_stages
from versewood.settings import DEFAULT_SETTINGS, TEXT_COLUMN, Settings

# Sentinel bucket added to every document. Its document frequency is the total document count.
ALL_TEXTS = -1


def with_tokens(
    df: DataFrame, text: str = TEXT_COLUMN, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``tokens``: the text's lowercase words, in order. Null text yields no tokens."""
    return apply_stages(
        df, [stages.tokenizer(text, settings)], null_to_empty(text), TOKENS
    )


def with_terms(
    df: DataFrame, text: str = TEXT_COLUMN, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``tokens`` and ``terms`` (tokens without stop words, preserving order and duplicates)."""
    remover = stages.stop_word_remover(settings)
    return apply_stages(with_tokens(df, text, settings), [remover], col(TOKENS), TERMS)


def with_term_counts(
    df: DataFrame,
    text: str = TEXT_COLUMN,
    settings: Settings = DEFAULT_SETTINGS,
    in_batches: bool = False,
) -> DataFrame:
    """Add ``term_counts``: a sparse vector of term counts per hash bucket.

    ``in_batches`` produces the same vectors faster on large tables, but requires Python workers.
    """
    count_terms = count_in_batches if in_batches else apply_stages
    return count_terms(
        df,
        stages.build_term_count_stages(text, settings),
        null_to_empty(text),
        TERM_COUNTS,
    )


def with_bucket(
    terms_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the hash ``bucket`` of each ``term``. ``F.hash`` can't be used: it mixes bytes differently."""
    hasher = stages.term_hasher(settings)
    hashed_df = apply_stages(terms_df, [hasher], array(null_to_empty("term")), "bucket")
    return hashed_df.withColumn(
        "bucket", when(col("term").isNotNull(), sparse_indices("bucket")[0])
    )


def explode_words(
    df: DataFrame, keys: Sequence[str], words_col: str, output_col: str
) -> DataFrame:
    """Explode ``words_col`` to one row per element, with the keys and a zero-based ``pos``."""
    return df.select(
        *keys, posexplode_outer(words_col).alias("pos", output_col)
    ).dropna(subset="pos")


def bucket_rows(
    df: DataFrame, keys: Sequence[str], vector_col: str, output_col: str
) -> DataFrame:
    """Explode a sparse vector to one row per stored entry, with the keys, ``bucket`` and value."""
    entries = inline_outer(sparse_entries(vector_col)).alias("bucket", output_col)
    return df.select(*keys, entries).dropna(subset="bucket")


def document_frequencies(counts_df: DataFrame) -> DataFrame:
    """Count documents per used bucket and for ``ALL_TEXTS``. Supports batch and streaming input."""
    buckets = concat(sparse_indices(TERM_COUNTS), array(lit(ALL_TEXTS)))
    return (
        counts_df.select(explode_outer(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(count("*").alias("doc_freq"))
    )


def inverse_document_frequency(num_docs: Column, doc_freq: Column) -> Column:
    """Compute IDF with MLlib's smoothing, so that unused buckets have a finite weight."""
    return log((num_docs + 1) / (doc_freq + 1))


def idf_from_frequencies(
    doc_freq_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert document frequencies to ``(bucket, doc_freq, texts, idf)``, one row per bucket."""
    doc_freq = col("doc_freq")
    is_total = col("bucket") == ALL_TEXTS
    idf = inverse_document_frequency(col("texts"), doc_freq)
    num_docs = F.max(when(is_total, doc_freq)).over(Window.partitionBy())
    return (
        doc_freq_df.withColumn("texts", num_docs)
        .filter(~is_total)
        .withColumn("idf", when(doc_freq >= settings.min_doc_freq, idf).otherwise(0.0))
    )


def fit_idf(counts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute the IDF table from the ``term_counts`` column, including unused buckets."""
    zero_freq_df = counts_df.sparkSession.range(
        ALL_TEXTS, settings.num_buckets, numPartitions=1
    ).select(col("id").cast("int").alias("bucket"), lit(0).alias("doc_freq"))
    doc_freq_df = (
        document_frequencies(counts_df)
        .unionByName(zero_freq_df)
        .groupBy("bucket")
        .agg(F.sum("doc_freq").alias("doc_freq"))
    )
    return idf_from_frequencies(doc_freq_df, settings)


def collect_idf(
    counts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> list[float]:
    """Collect the :func:`fit_idf` weights in bucket order. Always returns ``num_buckets`` values."""
    return [
        idf
        for _, idf in sorted(
            fit_idf(counts_df, settings).select("bucket", "idf").collect()
        )
    ]


def with_tfidf(counts_df: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Add ``features``: each term count times its bucket's IDF, without length normalization."""
    return apply_stages(
        counts_df, [stages.build_idf_transformer(idf)], col(TERM_COUNTS), FEATURES
    )
