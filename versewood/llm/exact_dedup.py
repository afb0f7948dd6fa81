"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

Each text is keyed by its 64-bit hash. The *directory* maps a key prefix to a bucket. While any
bucket exceeds its byte capacity, the directory doubles and the oversized buckets split in two. Each
partition (``owner``) handles a range of buckets, chains texts with the same key, and compares them
byte for byte, so a hash collision never merges different texts.

Splitting cannot separate duplicates of the same text, so a bucket skewed by duplicates gets
overflow pages, which are assigned to other partitions. Only the first row of each duplicate group
(``link``) on those pages is compared again. No task therefore receives much more than one bucket of
data, regardless of the number of duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from versewood.llm.staging import ScratchTables, store
from versewood.sources import files

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH rows of three integers.
MAX_DEPTH = 20

# Per-row overhead counted towards the bucket size, in addition to the text.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class IndexSettings:
    """Bucket capacity in bytes and the number of hash bits used as the key.

    Buckets exceed ``bucket_bytes`` only if the corpus would not fit at the maximum directory size.
    Neither setting affects the result.
    """

    bucket_bytes: int = 32 << 20
    key_bits: int = 64


def find_exact_duplicates(
    docs_df: DataFrame,
    index_dir: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are compared byte for byte, with null treated as an empty string. Exactly
    one row per duplicate group is kept, even if entire rows are identical: one with the largest id,
    where null ids rank lowest. Empty input returns no rows. The index is written to ``index_dir``,
    a new directory that defaults to one on shared storage, and the result reads from it.
    """
    index_df = _build_index(
        docs_df.select("doc_id", "text"), index_dir, settings, keep_rows=False
    )
    return index_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs_df: DataFrame,
    index_dir: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates` unchanged, shuffling them only once."""
    internal_cols = [
        name if name in ("doc_id", "text") else f"carried_{position}"
        for position, name in enumerate(docs_df.columns)
    ]
    index_df = _build_index(
        docs_df.toDF(*internal_cols), index_dir, settings, keep_rows=True
    )
    return index_df.filter("kept").select(*internal_cols).toDF(*docs_df.columns)


def _build_index(
    docs_df: DataFrame, index_dir: str | None, settings: IndexSettings, keep_rows: bool
) -> DataFrame:
    """Write the directory and pages, then return the entries with their final duplicate groups.

    With ``keep_rows``, the pages store only the first row of each group, with all its columns.
    """
    index_dir = index_dir or files.new_work_dir(docs_df.sparkSession, "hash-index")
    content = coalesce(col("text"), lit("")).cast("binary")
    unused_bits = 64 - settings.key_bits
    key = shiftleft(shiftrightunsigned(xxhash64(content), unused_bits), unused_bits)
    entries_df = docs_df.withColumns(
        {"content": content, "key": key, "has_text": col("text").isNotNull()}
    ).drop("text")

    directory_df, depth = _grow_directory(
        entries_df, settings.bucket_bytes, f"{index_dir}/directory"
    )
    chained_df = _assign_chain_positions(
        _partition_by_page(entries_df, directory_df, depth)
    )
    if keep_rows:
        chained_df = chained_df.filter("is_head")
    else:
        is_overflow_head = col("is_head") & col("overflowed")
        chained_df = chained_df.withColumn(
            "content", when(is_overflow_head, col("content"))
        )
    index_df = _merge_overflow_pages(store(chained_df, f"{index_dir}/pages"))
    return index_df.withColumn(
        "text", when(col("has_text"), col("content").cast("string"))
    )


def _directory_slot(depth: int) -> Column:
    """Return the top ``depth`` bits of the key. Shifts twice because a shift by 64 is a no-op."""
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth)


def _grow_directory(
    entries_df: DataFrame, bucket_bytes: int, path: str
) -> tuple[DataFrame, int]:
    """Write and return the directory (``slot``, ``local_depth``, ``pages``), with its global depth."""
    spark = entries_df.sparkSession
    slot_bytes = F.sum(octet_length("content").cast("long") + _ENTRY_BYTES).alias(
        "bytes"
    )
    with ScratchTables(spark) as scratch:
        sizes_df = scratch.store(
            "loads",
            entries_df.groupBy(_directory_slot(MAX_DEPTH).alias("slot")).agg(
                slot_bytes
            ),
        )
        total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
        capacity = max(bucket_bytes, 2 * total_bytes >> MAX_DEPTH)
        # At any smaller depth the average bucket would exceed capacity.
        depth = max(total_bytes // capacity, 1).bit_length() - 1
        directory_df = spark.range(1 << depth, numPartitions=1).select(
            col("id").alias("slot"),
            lit(depth).alias("local_depth"),
            lit(1).alias("pages"),
        )
        while True:
            directory_df = scratch.store(
                "directory",
                _compute_bucket_pages(directory_df, depth, sizes_df, capacity),
            )
            if directory_df.filter("splits").isEmpty():
                return store(directory_df.drop("splits"), path), depth
            directory_df, depth = _double_directory(directory_df), depth + 1


def _compute_bucket_pages(
    directory_df: DataFrame, depth: int, sizes_df: DataFrame, capacity: int
) -> DataFrame:
    """Compute ``pages`` for newly created buckets and flag those that would benefit from a split."""
    loads_df = sizes_df.groupBy(
        shiftright("slot", MAX_DEPTH - depth).alias("slot")
    ).agg(
        F.sum("bytes").alias("load"), (F.sum("bytes") - F.max("bytes")).alias("movable")
    )
    oversized_df = broadcast(loads_df.filter(col("load") > capacity))
    is_new = col("local_depth") == depth
    num_pages = coalesce(ceil(col("load") / capacity), lit(1))
    return directory_df.join(oversized_df, "slot", "left").select(
        "slot",
        "local_depth",
        when(is_new, num_pages).otherwise(col("pages")).alias("pages"),
        (is_new & (coalesce("movable", lit(0)) > capacity // 2)).alias("splits"),
    )


def _double_directory(directory_df: DataFrame) -> DataFrame:
    """Expand each slot into two. Both point to the original bucket unless that bucket splits."""
    return directory_df.select(
        explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("slot"),
        (col("local_depth") + col("splits").cast("int")).alias("local_depth"),
        "pages",
    )


def _partition_by_page(
    entries_df: DataFrame, directory_df: DataFrame, depth: int
) -> DataFrame:
    """Repartition the entries into one partition per page.

    Partitions follow key order, and overflow pages go to the subsequent partitions. The page is
    offset by the input partition id, which spreads out even duplicates with the same ``doc_id``.
    A retried task assigns the same pages regardless of row order.
    """
    slots_per_bucket = F.pow(lit(2), depth - col("local_depth")).cast("long")
    first_slot = col("slot") - col("slot") % slots_per_bucket
    num_partitions = (
        directory_df.filter(col("slot") == first_slot).agg(F.sum("pages")).first()[0]
    )
    num_pages = col("pages")
    page = (pmod(xxhash64("doc_id"), num_pages) + spark_partition_id()) % num_pages
    partition_id = (
        shiftright(first_slot * num_partitions, depth) + page
    ) % num_partitions
    return (
        entries_df.withColumn("slot", _directory_slot(depth))
        .join(broadcast(directory_df), "slot")
        .select(
            *entries_df.columns,
            partition_id.cast("int").alias("owner"),
            (num_pages > 1).alias("overflowed"),
        )
        .repartitionById(num_partitions, "owner")
    )


def _assign_chain_positions(partitioned_df: DataFrame) -> DataFrame:
    """Assign each distinct text its position in the key's hash chain, in one sort per partition."""
    doc_id_desc = desc_nulls_last("doc_id")
    chain_window = Window.partitionBy("owner", "key").orderBy("content")
    group_window = Window.partitionBy("owner", "key", "content").orderBy(doc_id_desc)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned_df.sortWithinPartitions(
        "owner", "key", "content", doc_id_desc
    ).withColumns(
        {
            "link": dense_rank().over(chain_window),
            "is_head": row_number().over(group_window) == 1,
            "keep_id": F.max("doc_id").over(full_group_window),
            "group_size": count("*").over(full_group_window),
            "text_sha256": sha2("content", 256),
        }
    )


def _merge_overflow_pages(pages_df: DataFrame) -> DataFrame:
    """Merge duplicate groups that span multiple pages and add the ``kept`` flag."""
    overflow_df = pages_df.filter("overflowed")
    groups_df = (
        overflow_df.filter("is_head")
        .groupBy("key", "content")
        .agg(
            F.max(struct("keep_id", "owner")).alias("best"),
            F.sum("group_size").alias("group_size"),
            collect_list(struct("owner", "link")).alias("one_link_per_page"),
        )
    )
    links_df = groups_df.select(
        "key", "best", "group_size", inline("one_link_per_page")
    )
    merged_df = (
        overflow_df.drop("group_size")
        .join(links_df, ["owner", "key", "link"])
        .withColumn("keep_id", col("best.keep_id"))
        .withColumn("kept", col("is_head") & (col("owner") == col("best.owner")))
    )
    single_page_df = pages_df.filter(~col("overflowed")).withColumn(
        "kept", col("is_head")
    )
    return single_page_df.unionByName(merged_df.drop("best"))
