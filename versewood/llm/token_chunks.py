"""Encode a corpus as rows of packed token ids and build the vocabulary that assigns those ids.

Each row is a *chunk* holding a few megabytes of whole documents. Data is shuffled between chunks
and the shards of a large table in *blocks*: one row of deduplicated values per (chunk, shard) pair.
Each value costs a few bytes instead of a Spark row, and a frequent word is shuffled once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
)

from versewood.llm.batches import (
    to_binary_array,
    flatten_string_array,
    iter_slices,
    text_or_empty,
)
from versewood.llm.groups import with_rank_in_group
from versewood.llm.staging import ScratchTables
from versewood.llm.words import TokenizedTexts

# Words are identified by 64-bit hashes. This value represents the end-of-document token.
END_TOKEN_ID = 0

# Ids are stored as four byte planes (one binary value per byte position) for far better compression.
BYTE_PLANES_TYPE = "struct<b0 binary, b1 binary, b2 binary, b3 binary>"

# The vocabulary is range-sharded on this many leading hash bits, which caps the shard count.
_SHARD_BITS = 24

_DOCUMENTS_SCHEMA = "doc_ids array<long>, sizes binary, trains binary"


def to_byte_planes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode 32-bit ``ids`` as one ``BYTE_PLANES_TYPE`` struct per range in ``offsets``."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    plane_arrays = [to_binary_array(plane, offsets) for plane in planes]
    return pa.StructArray.from_arrays(plane_arrays, ["b0", "b1", "b2", "b3"])


def from_byte_planes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a ``BYTE_PLANES_TYPE`` column into a flat array of ids."""
    return (
        np.column_stack([values(p, np.uint8) for p in column.flatten()])
        .view("<u4")
        .ravel()
    )


def values(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into a flat array of ``dtype``."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return flatten_string_array(combined)[0].view(dtype)


def find_shard_bounds(sorted_shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and their boundary offsets in ``sorted_shards``."""
    starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
    return sorted_shards[starts].astype(np.int64), np.append(starts, len(sorted_shards))


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def trains_on(chunk: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the chunk's tokens that belong to training documents."""
    return np.repeat(values(chunk["trains"], bool), values(chunk["sizes"], np.int64))


def tokenize(docs: DataFrame, is_training: Column, chunk_bytes: int) -> DataFrame:
    """Tokenize into chunks whose ``tokens`` index their own sorted ``words``. Materialize before use.

    Each document becomes its ASCII-lowercased words, followed by ``END_TOKEN_ID``.
    """

    def pack_array(array: np.ndarray) -> pa.Array:
        return to_binary_array(array, np.array([0, len(array)]))

    def make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch, batch["text"], chunk_bytes):
                words = TokenizedTexts.of(pc.ascii_lower(rows["text"]))
                hashes = np.append(words.entry_hashes(), np.uint64(END_TOKEN_ID))
                unique_hashes, local_ids = np.unique(hashes, return_inverse=True)
                tokens = np.insert(
                    local_ids[words.ids], words.offsets[1:], local_ids[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_ids": pa.array(
                            [rows["doc_id"].to_pylist()], pa.list_(pa.int64())
                        ),
                        "sizes": pack_array(words.counts + 1),
                        "trains": pack_array(np.asarray(rows["trains"])),
                        "words": pack_array(unique_hashes),
                        "tokens": to_byte_planes(tokens, np.array([0, len(tokens)])),
                    }
                )

    training_flag = coalesce(is_training, lit(False)).alias("trains")
    rows = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), training_flag
    )
    chunks = rows.mapInArrow(
        make_chunks, f"{_DOCUMENTS_SCHEMA}, words binary, tokens {BYTE_PLANES_TYPE}"
    )
    return chunks.withColumn("chunk", monotonically_increasing_id())


def build_vocabulary(
    chunks: DataFrame, num_shards: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``word``, ``count`` and ``id`` per training word. Frequent words get the lowest ids."""

    def count_chunk_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_row_batches(batches):
            counts = np.bincount(from_byte_planes(chunk["tokens"])[trains_on(chunk)])
            seen_ids = np.flatnonzero(counts)
            words = values(chunk["words"], np.uint64)[seen_ids]
            shard_ids, offsets = find_shard_bounds(
                _assign_word_shards(words, num_shards)
            )
            columns = to_binary_array(words, offsets), to_byte_planes(
                counts[seen_ids], offsets
            )
            yield pa.record_batch([shard_ids, *columns], ["shard", "words", "counts"])

    def merge_counts(blocks: pa.Table) -> pa.Table:
        words = values(blocks["words"], np.int64)
        counts = from_byte_planes(blocks["counts"])
        partial_counts = pa.table({"word": words, "count": counts.astype(np.int64)})
        totals = partial_counts.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return totals.rename_columns({"count_sum": "count"})

    blocks = chunks.mapInArrow(
        count_chunk_words, f"shard long, words binary, counts {BYTE_PLANES_TYPE}"
    )
    word_counts = blocks.groupBy("shard").applyInArrow(
        merge_counts, "word long, count long"
    )
    words = scratch.store(
        "word-counts", word_counts.withColumnRenamed("count", "frequency")
    )
    # N tokens have fewer than sqrt(2N) distinct frequencies, so a single-partition window is safe.
    histogram = words.groupBy("frequency").count()
    id_offset = F.sum("count").over(Window.orderBy(desc("frequency"))) - col("count")
    first_ids = broadcast(histogram.select("frequency", id_offset.alias("first_id")))
    ranked = with_rank_in_group(words, "frequency", "word").join(first_ids, "frequency")
    word_id = col("first_id") + col("rank")
    return ranked.select("word", col("frequency").alias("count"), word_id.alias("id"))


def apply_vocabulary(
    chunks: DataFrame, vocabulary: DataFrame, unknown_id: int, num_shards: int
) -> DataFrame:
    """Map each chunk's ``tokens`` to vocabulary ids and drop the ``words`` column."""

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_row_batches(batches):
            words = values(chunk["words"], np.uint64)
            shard_ids, offsets = find_shard_bounds(
                _assign_word_shards(words, num_shards)
            )
            columns = pa.repeat(chunk["chunk"][0], len(shard_ids)), to_binary_array(
                words, offsets
            )
            yield pa.record_batch([shard_ids, *columns], ["shard", "chunk", "words"])

    def lookup_ids(blocks: pa.Table, vocab_shard: pa.Table) -> pa.Table:
        data, offsets = flatten_string_array(blocks["words"].combine_chunks())
        indices = pc.index_in(data.view(np.int64), vocab_shard["word"].combine_chunks())
        ids = vocab_shard["id"].take(indices).fill_null(unknown_id).to_numpy()
        return blocks.select(["shard", "chunk"]).append_column(
            "ids", to_byte_planes(ids, offsets // 8)
        )

    def remap_tokens(chunk: pa.Table, id_blocks: pa.Table) -> pa.Table:
        tokens = from_byte_planes(id_blocks.sort_by("shard")["ids"])[
            from_byte_planes(chunk["tokens"])
        ]
        documents = chunk.select(["chunk", "doc_ids", "sizes", "trains"])
        return documents.append_column(
            "tokens", to_byte_planes(tokens, np.array([0, len(tokens)]))
        )

    requests = chunks.select("chunk", "words").mapInArrow(
        build_lookup_requests, "shard long, chunk long, words binary"
    )
    shard = shiftright(
        shiftrightunsigned("word", 64 - _SHARD_BITS) * num_shards, _SHARD_BITS
    )
    sharded_vocab = vocabulary.select("word", "id", shard.alias("shard"))
    id_blocks = (
        requests.groupBy("shard")
        .cogroup(sharded_vocab.groupBy("shard"))
        .applyInArrow(lookup_ids, f"shard long, chunk long, ids {BYTE_PLANES_TYPE}")
    )
    return (
        chunks.drop("words")
        .groupBy("chunk")
        .cogroup(id_blocks.groupBy("chunk"))
        .applyInArrow(
            remap_tokens, f"chunk long, {_DOCUMENTS_SCHEMA}, tokens {BYTE_PLANES_TYPE}"
        )
    )


def _assign_word_shards(word_hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (word_hashes >> 64 - _SHARD_BITS).view(np.int64) * num_shards >> _SHARD_BITS
