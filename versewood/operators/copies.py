"""Index duplicate rows deterministically, based only on row content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

DUPLICATE_INDEX = "_copy"


def with_duplicate_index(
    df: DataFrame, num_partitions: int, sort_col: str | None = None
) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of identical rows.

    Partitioning depends only on row content. Hash partitioning would send all duplicates of a row
    to one task, so they are counted first and then salted across as many partitions as they can
    fill. If ``sort_col`` is given, each partition is sorted by that column and then by row hash.
    """
    duplicate_count = col("_copies")
    row_hash = col("_place")
    salt = col("_pile")
    max_salt = least(duplicate_count, lit(num_partitions)) - 1
    salted_df = (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_place", xxhash64(*df.columns))
        .withColumn("_pile", explode(sequence(lit(0), max_salt)))
        .repartitionById(
            num_partitions,
            pmod(row_hash % num_partitions + salt, num_partitions).cast("int"),
        )
    )
    sorted_df = (
        salted_df.sortWithinPartitions(sort_col, row_hash) if sort_col else salted_df
    )
    duplicate_indices = sequence(salt, duplicate_count - 1, lit(num_partitions))
    return sorted_df.select(
        *df.columns, explode(duplicate_indices).alias(DUPLICATE_INDEX)
    )
