"""Train/test splitting and random sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    rand,
    try_divide,
    when,
    xxhash64,
)

from versewood.functions.splits import TEST, TRAIN, assign_split
from versewood.operators.copies import DUPLICATE_INDEX, with_duplicate_index
from versewood.settings import SEED, TRAIN_PERCENT

SPLIT = "side"


def with_random_split(
    df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
    distinct: bool = False,
) -> DataFrame:
    """Add ``side``, assigning each row to a split independently, including duplicates.

    The assignment uses a seeded hash of the row and its duplicate index, so it does not depend on
    row order, file layout or the cluster. Indexing duplicates takes two shuffles, which are
    skipped if the rows are known to be ``distinct``.
    """
    if distinct:
        indexed_df = df.withColumn(DUPLICATE_INDEX, lit(0).cast("long"))
    else:
        cores = df.sparkSession.sparkContext.defaultParallelism
        indexed_df = with_duplicate_index(df, max(cores, df.rdd.getNumPartitions()))
    bucket = pmod(xxhash64(lit(seed), *df.columns, DUPLICATE_INDEX), lit(100))
    return indexed_df.withColumn(
        SPLIT, when(bucket < train_percent, TRAIN).otherwise(TEST)
    ).drop(DUPLICATE_INDEX)


def with_keyed_split(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``side`` based only on the key. Keying on text keeps test texts from leaking into training."""
    return df.withColumn(SPLIT, assign_split(key, train_percent, seed))


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets by its ``side`` column."""
    return df.filter(col(SPLIT) == TRAIN), df.filter(col(SPLIT) == TEST)


def count_split_sizes(df: DataFrame, *group_keys: str) -> DataFrame:
    """Return the training and test row counts and the test fraction, overall or per group."""
    sizes_df = df.groupBy(*group_keys).agg(
        count_if(col(SPLIT) == TRAIN).alias("train_rows"),
        count_if(col(SPLIT) == TEST).alias("test_rows"),
    )
    total = col("train_rows") + col("test_rows")
    return sizes_df.withColumn("test_share", try_divide("test_rows", total))


def sample_fixed_size(
    df: DataFrame, sample_size: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` of a scan's ``total_rows`` rows uniformly, without replacement.

    Selects the rows with the smallest random values. Rows whose value is too large to plausibly be
    selected are filtered out during the scan, so the final sort sees little more than
    ``sample_size`` rows regardless of partition count. A margin of twelve standard deviations keeps
    the probability of an undersized sample below 1e-30 (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", ICML 2013).
    """
    if total_rows <= sample_size:
        return df
    expected_candidates = sample_size + 12 * math.sqrt(sample_size) + 144
    return (
        df.withColumn("_draw", rand(seed))
        .filter(col("_draw") < expected_candidates / total_rows)
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )
