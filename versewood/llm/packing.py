"""Pack documents into fixed-capacity training sequences, splitting only those that do not fit.

Chunks of equal length are interchangeable, so one packing plan is built for the whole corpus from
its length histogram. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from versewood.llm import bpe
from versewood.llm.batches import (
    to_binary_array,
    flatten_string_array,
    sizes_to_offsets,
    map_slices,
    concat_ranges,
    to_struct_array,
    text_or_empty,
)
from versewood.llm.groups import MAX_BROADCAST_ROWS, with_rank_in_group
from versewood.llm.packing_plan import PackingPattern, plan_sequences
from versewood.llm.staging import store
from versewood.sources import files
from versewood.sources.small import collect_at_most, create_small_dataframe

_CHUNKS_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"
_SLOTS_SCHEMA = (
    "length long, first_rank long, sequences long, first_sequence long, offset long"
)


def chunk_documents(
    docs: DataFrame, tokenizer: bpe.BpeTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize rows into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is its full text's token IDs followed by ``end_id``, so a null or empty text yields
    a single one-token chunk. Only documents longer than ``capacity`` are split, and only their first
    chunk may be shorter than that. Rows with null or duplicate IDs are chunked like any other.
    """

    def chunk_batch(texts: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_string_array(tokenizer.encode_slice(texts))
        offsets = byte_offsets // bpe.ID_TYPE.itemsize
        ids = np.insert(data.view(bpe.ID_TYPE), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (chunk_idx + 1) * capacity - np.repeat(
            -token_counts % capacity, chunk_counts
        )
        starts = np.maximum(ends - capacity, 0)
        chunks = to_struct_array(
            piece=chunk_idx.astype(np.int32),
            start=starts,
            length=ends - starts,
            ids=to_binary_array(ids, sizes_to_offsets(ends - starts)),
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(chunk_counts), chunks)

    chunks = map_slices(chunk_batch, text_or_empty(), _CHUNKS_SCHEMA, bpe.SLICE_BYTES)
    return docs.select("doc_id", inline_outer(chunks))


def pack_chunks(
    chunks: DataFrame, capacity: int, folder: str | None = None
) -> DataFrame:
    """Assign each chunk a ``sequence_id``, consecutive from 0, and an ``offset`` in that sequence.

    ``chunks`` only requires a ``length`` column. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Ties on length are broken by row values, so
    the result is independent of input order. Duplicate rows each get a slot, and empty input returns
    no rows. The chunks are staged in the new ``folder``, by default under the shared folder.
    """
    spark = chunks.sparkSession
    folder = folder or files.new_work_dir(spark, "pieces")
    rows = chunks.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    staged = store(rows.withColumn("origin", spark_partition_id()), folder)
    counts = collect_at_most(
        staged.groupBy("length").count(), capacity, "different piece lengths"
    )
    slots = list(_iter_pattern_slots(plan_sequences(dict(counts), capacity)))
    slots_df = create_small_dataframe(spark, slots, _SLOTS_SCHEMA)
    if len(slots) <= MAX_BROADCAST_ROWS:
        slots_df = broadcast(slots_df)

    rank_in_slot = col("rank") - col("first_rank")
    return (
        _rank_by_length(staged)
        .join(slots_df, "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("sequences")))
        .select(
            "piece.*",
            (col("first_sequence") + rank_in_slot).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_by_length(staged: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` among chunks of the same length.

    Duplicate chunks written by the same task are grouped and ranked as one row. This avoids sending
    all duplicates to one task, and gives them the same range of ranks regardless of partitioning.
    """
    group_keys = ["length", "tie", "origin"]
    rows = staged.withColumn("tie", xxhash64("piece"))
    group_ranks = with_rank_in_group(
        rows.groupBy(group_keys).count(), *group_keys, size="count"
    )
    rank_in_group = (
        row_number().over(Window.partitionBy(group_keys).orderBy("piece")) - 1
    )
    return rows.join(group_ranks, group_keys).withColumn(
        "rank", col("rank") + rank_in_group
    )


def _iter_pattern_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOTS_SCHEMA`` row for each pattern slot, with its range of chunk ranks."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length in lengths:
            yield length, next_rank[length], num_sequences, first_sequence, offset
            next_rank[length] += num_sequences
            offset += length
        first_sequence += num_sequences
