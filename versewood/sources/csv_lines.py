"""``mapInArrow`` functions that count quotes in text lines and assemble lines into CSV records.

A text scan yields the lines of each file split consecutively and in order. The last column of a
batch holds the lines as bytes, and the preceding columns are constant within a split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_quotes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial quote counts. Summing ``quotes`` per split gives the split's total."""
    for split, lines in _group_batches_by_split(batches):
        yield _build_split_batch(split, quotes=[_count_quotes(lines).sum()])


def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each split's lines into records with ``number``, ``text`` and ``is_last``.

    The input must include ``quotes_before``, the quote count of the file's earlier splits.
    """
    for split, chunks in groupby(_group_batches_by_split(batches), itemgetter(0)):
        quote_total = split["quotes_before"][0].as_py()
        record_no, buffered = 1 - quote_total % 2, []
        for _, lines in chunks:
            quote_counts = _count_quotes(lines)
            starts = np.flatnonzero(
                (quote_total + np.cumsum(quote_counts) - quote_counts) % 2 == 0
            )
            quote_total += quote_counts.sum()
            if len(starts):
                offsets = np.union1d(0, starts + sum(map(len, buffered)))
                yield _records(
                    split, [*buffered, lines], offsets, record_no, is_last=False
                )
                record_no = record_no + len(offsets) - 1
                buffered = []
                lines = lines[starts[-1] :]
            buffered.append(lines)
        yield _records(
            split, buffered, [0, sum(map(len, buffered))], record_no, is_last=True
        )


def _group_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slice batches at split boundaries, yielding a split metadata row and its lines."""
    for batch in filter(len, batches):
        splits, lines = batch.select(range(batch.num_columns - 1)), batch.columns[-1]
        key_changes = [
            np.asarray(pc.not_equal(key[1:], key[:-1])) for key in splits.columns
        ]
        offsets = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1), len(batch)]
        for start, end in zip(offsets, offsets[1:]):
            yield splits.slice(start, 1), lines[start:end]


def _count_quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy().astype(np.int64)


def _records(
    split: pa.RecordBatch,
    chunks: list[pa.Array],
    offsets: Iterable[int],
    start_no: int,
    is_last: bool,
) -> pa.RecordBatch:
    record_lines = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.concat_arrays(chunks)
    )
    texts = pc.binary_join(record_lines, pa.scalar(b"\n", chunks[0].type))
    numbers = np.arange(start_no, start_no + len(texts))
    return _build_split_batch(
        split, number=numbers, text=texts, is_last=np.full(len(texts), is_last)
    )


def _build_split_batch(split: pa.RecordBatch, **columns) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    metadata = split.take(np.zeros(len(batch), int))
    return pa.record_batch(
        metadata.columns + batch.columns, [*split.schema.names, *columns]
    )
