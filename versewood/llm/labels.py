"""Labels for supervised operators: a DataFrame of ``doc_id`` and a binary ``label`` (0 or 1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, lit, xxhash64


def held_out(num_folds: int) -> Column:
    """Return a predicate that selects the holdout set.

    True if the CRC-32 of ``doc_id`` as a string is divisible by ``num_folds``; false for null ids.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(0)


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return one label per id, dropping null ids, labels other than 0 or 1, and ids with both."""
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    means_df = valid_df.groupBy("doc_id").agg(avg("label").alias("label"))
    return means_df.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def sample_training_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows. Selection and order depend only on values and seed."""
    return df.orderBy(xxhash64(lit(seed), *df.columns)).limit(max_rows)
