"""Label indexing and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    row_number,
    zeroifnull,
)

from versewood.model.stages import LABEL_INDEX
from versewood.settings import LABEL_COLUMN
from versewood.sources.files import materialize, new_work_dir

# Label dictionaries larger than this use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 48


def build_label_dictionary(train_df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Count ``train_rows`` per label and assign ``label_index`` from 0 by descending count, then name."""
    label_counts_df = train_df.groupBy(label).agg(count("*").alias("train_rows"))
    frequency_window = Window.orderBy(desc("train_rows"), label)
    return label_counts_df.withColumn(
        LABEL_INDEX, row_number().over(frequency_window) - 1
    )


def with_balancing_weight(dictionary: DataFrame) -> DataFrame:
    """Add a class ``weight`` that gives every label the same total and preserves the overall sum."""
    mean_rows = avg("train_rows").over(Window.partitionBy())
    return dictionary.withColumn("weight", mean_rows / col("train_rows"))


def encode_labels(
    df: DataFrame,
    dictionary: DataFrame,
    label: str = LABEL_COLUMN,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    folder: str | None = None,
) -> DataFrame:
    """Add ``label_index`` and ``known``. Unknown labels get index K, the dictionary's entry count.

    The dictionary is materialized in the new directory ``folder`` and its size is estimated. If it
    is too large to broadcast, adaptive query execution splits skewed partitions in the shuffle join.
    """
    folder = folder or new_work_dir(df.sparkSession, "labels")
    lookup_df = materialize(dictionary.select(label, LABEL_INDEX), folder)
    entry_bytes = octet_length(col(label).cast("string")) + _BYTES_PER_ENTRY
    unknown_index, size_bytes = lookup_df.agg(
        count("*"), zeroifnull(F.sum(entry_bytes))
    ).first()
    lookup_df = lookup_df.hint(
        "broadcast" if size_bytes <= max_broadcast_bytes else "merge"
    )
    return df.join(lookup_df, label, "left").select(
        *df.columns,
        coalesce(LABEL_INDEX, lit(unknown_index)).alias(LABEL_INDEX),
        col(LABEL_INDEX).isNotNull().alias("known"),
    )
