"""Helpers for running NumPy and Arrow code over a partition's texts in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def flatten_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets into it."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose elements are the ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def iter_slices(
    rows: Rows, values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield slices of ``rows``, balanced by the byte size of their ``values``.

    A single value is never split, even if it exceeds ``slice_bytes``.
    """
    ends = flatten_string_array(values)[1][1:]
    if len(ends):
        num_slices = max(1, -(-int(ends[-1]) // slice_bytes))
        boundaries = np.searchsorted(
            ends, np.arange(1, num_slices) * (ends[-1] / num_slices), side="right"
        )
        for start, end in pairwise(np.unique([0, *boundaries, len(ends)]).tolist()):
            yield rows.slice(start, end - start)
    # Arrow's pool retains freed memory. Release it so that NumPy and the next operator can use it.
    pa.default_memory_pool().release_unused()


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a string or binary column using an Arrow UDF.

    ``func`` must return one value per input row.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, batch, slice_bytes))

    return arrow_udf(apply_to_slices, result_type)(column)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
