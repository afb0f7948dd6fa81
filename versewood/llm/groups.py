"""Skew-resistant aggregation, join and ranking helpers for groups that may dominate a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

# Number of salt buckets per group. Fixed so that results do not depend on the cluster.
NUM_SALTS = 4096

# Broadcast threshold for narrow rows (a few numbers or digests each).
MAX_BROADCAST_ROWS = 1_000_000


def salt(*columns: str) -> Column:
    """Return a row's salt, derived from the hash of ``columns``."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row`` id, unique even among identical rows. Materialize the result before use."""
    return df.withColumn("row", monotonically_increasing_id())


def first_by(*columns: str) -> Column:
    """Return an aggregate selecting the first row's ``columns``, ordered by them with nulls last."""
    sort_keys = (
        field for name in columns for field in (isnull(name).alias(f"no_{name}"), name)
    )
    return F.min(struct(*sort_keys))


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to a single task.

    Aggregates are partially computed map-side. The results are replicated for each salt that the
    group's ``salt_by`` values hash to, then joined back on key and salt. The output includes the
    ``salt`` column. Groups that have a null key or fail ``having`` are dropped.
    """
    salted_df = df.withColumn("salt", salt(salt_by))
    groups_df = salted_df.groupBy(key).agg(
        *aggregates, collect_set("salt").alias("salt")
    )
    if having is not None:
        groups_df = groups_df.filter(having)
    return salted_df.join(groups_df.withColumn("salt", explode("salt")), [key, "salt"])


def look_up(df: DataFrame, key: str, salt_by: str, lookup_df: DataFrame) -> DataFrame:
    """Perform a salted left join with ``lookup_df``, which must have one row per key."""
    salted_df = df.withColumn("salt", salt(salt_by))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def with_rank_in_group(
    df: DataFrame, key: str, salt_by: str, *tiebreakers: str, size: str | None = None
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each group.

    The order is arbitrary but depends only on the ``salt_by`` values, with ties ordered by
    ``tiebreakers``. If a ``size`` column is given, each row spans that many ranks. Each salt bucket
    is ranked independently, then offset by the total size of the preceding buckets.
    """

    def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    weight = col(size) if size else lit(1)
    salted_df = df.withColumn("salt", salt(salt_by))
    totals_df = salted_df.groupBy(key, "salt").agg(F.sum(weight).alias("total"))
    offset = exclusive_prefix_sum(col("total"), Window.partitionBy(key).orderBy("salt"))
    local_rank = exclusive_prefix_sum(
        weight, Window.partitionBy(key, "salt").orderBy(salt_by, *tiebreakers)
    )
    joined_df = salted_df.join(
        totals_df.select(key, "salt", offset.alias("rank")), [key, "salt"]
    )
    return joined_df.withColumn("rank", col("rank") + local_rank).drop("salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it is small; otherwise leave it to a shuffle join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
