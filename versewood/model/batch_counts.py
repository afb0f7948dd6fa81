"""Vectorized term counting, equivalent to MLlib's tokenizer, stop-word remover and hasher.

The built-in stages deserialize and reserialize every token three times. Here tokens stay in Arrow
buffers, and each distinct token is looked up and hashed once per batch. The vectors are identical.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from versewood.model.stages import apply_stages

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_BATCH = 1 << 21
_HASH_SEED = 42

# Translation table that lowercases word characters and maps every other byte to a space.
_WORD_BYTES = bytes(
    b if bytes([b]).isalnum() or b == ord("_") else 32 for b in range(256)
).lower()

# The only non-ASCII characters whose lowercase contains an ASCII letter: Kelvin sign and dotted I.
_LOWERED_TO_ASCII = "\u212a\u0130"


def count_in_batches(
    df: DataFrame, stages: Sequence[Transformer], text: Column, output: str
) -> DataFrame:
    """Add an ``output`` column with the term counts the three ``stages`` produce for non-null text.

    Falls back to running the MLlib stages unless they use default tokenization and raw counts.
    """
    tokenizer, remover, hasher = stages
    if not _supports_batch_counting(tokenizer, remover, hasher):
        return apply_stages(df, stages, text, output)
    stop_words = ["", *remover.getStopWords()]
    num_buckets = hasher.getNumFeatures()
    vector_type = to_arrow_type(VectorUDT())

    @arrow_udf(VectorUDT())
    def count_terms(texts: pa.Array) -> pa.Array:
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_PER_BATCH
        bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        tokens = (_tokenize(texts[start:end]) for start, end in zip(bounds, bounds[1:]))
        return pa.concat_arrays(
            [
                _build_count_vectors(t, stop_words, num_buckets, vector_type)
                for t in tokens
            ]
        )

    return df.withColumn(output, count_terms(text.cast("binary")))


def _supports_batch_counting(
    tokenizer: Transformer, remover: Transformer, hasher: Transformer
) -> bool:
    # Hashers saved before Spark 3 hash a term's trailing bytes differently.
    probes = ["la", "the", "lyrics", "refrain"]
    buckets = _murmur3(pa.array(probes, pa.large_string())) % hasher.getNumFeatures()
    return (
        tokenizer.getPattern() == r"\w+"
        and not tokenizer.getGaps()
        and tokenizer.getToLowercase()
        and tokenizer.getMinTokenLength() <= 1
        and remover.getCaseSensitive()
        and not hasher.getBinary()
        and [hasher.indexOf(probe) for probe in probes] == buckets.tolist()
    )


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the zero-based value offsets, including the end offset, and the concatenated bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase tokens. The first and last tokens may be empty."""
    offsets, data = _get_offsets_and_data(texts)
    for letter in _LOWERED_TO_ASCII:
        if letter.encode() in data:
            texts = pc.replace_substring(texts, letter, letter.lower())
            offsets, data = _get_offsets_and_data(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(_WORD_BYTES))
    return pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )


def _build_count_vectors(
    tokens: pa.ListArray,
    stop_words: Sequence[str],
    num_buckets: int,
    vector_type: pa.StructType,
) -> pa.StructArray:
    """Build a sparse vector of hash bucket counts for each token list, excluding stop words."""
    num_rows = len(tokens)
    encoded = tokens.flatten().dictionary_encode()
    is_stop_word = pc.is_in(encoded.dictionary, pa.array(stop_words, pa.large_string()))
    term_buckets = np.where(
        np.asarray(is_stop_word), -1, _murmur3(encoded.dictionary) % num_buckets
    )
    buckets = term_buckets.take(encoded.indices.to_numpy())

    key_type = np.int32 if (num_rows + 1) * num_buckets < 1 << 31 else np.int64
    row_start_keys = np.arange(num_rows + 1, dtype=key_type) * num_buckets
    keys = np.repeat(row_start_keys[:-1], tokens.value_lengths().to_numpy()) + buckets
    keys, counts = np.unique(keys.compress(buckets >= 0), return_counts=True)
    offsets = np.searchsorted(keys, row_start_keys).astype(np.int32)
    indices = (keys - np.repeat(row_start_keys[:-1], np.diff(offsets))).astype(np.int32)
    field_arrays = [
        np.zeros(num_rows, np.int8),
        np.full(num_rows, num_buckets, np.int32),
        pa.ListArray.from_arrays(offsets, indices, vector_type[2].type),
        pa.ListArray.from_arrays(
            offsets, counts.astype(np.float64), vector_type[3].type
        ),
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=list(vector_type))


def _murmur3(terms: pa.Array) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each term."""
    if not len(terms):
        return np.empty(0, np.int32)
    offsets, data = _get_offsets_and_data(terms)
    blocks = np.ndarray(len(data) + 1, "<u4", data + bytes(4), strides=1)
    positions, ends = offsets[:-1].copy(), offsets[1:]
    hashes = np.full(len(terms), _HASH_SEED, np.uint32)
    active = np.flatnonzero(ends - positions >= 4)
    while len(active):
        mixed = hashes[active] ^ _murmur3_scramble(blocks[positions[active]])
        hashes[active] = _rotate_left(mixed, 13) * np.uint32(5) + np.uint32(0xE6546B64)
        positions[active] += 4
        active = active[ends[active] - positions[active] >= 4]
    tails = blocks[positions] & ((1 << 8 * (ends - positions)) - 1).astype(np.uint32)
    hashes ^= _murmur3_scramble(tails) ^ np.diff(offsets).astype(np.uint32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ (hashes >> shift)) * np.uint32(factor)
    return hashes.view(np.int32)


def _murmur3_scramble(blocks: np.ndarray) -> np.ndarray:
    return _rotate_left(blocks * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (32 - bits))
