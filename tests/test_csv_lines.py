"""Tests for assembling a large CSV file's lines into records without shuffling them. Lines are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from versewood.sources import csv_lines, csv_records

LINES = [
    b"on",
    b'end"',
    b"a,b",
    b"",
    b'c,"one',
    b"",
    b'""two""',
    b'three"',
    b'd,"goes',
    b"on",
]


@pytest.mark.parametrize("batch_size", [1, 2, 3, 100])
def test_records_are_independent_of_batch_boundaries(batch_size):
    rows = [{"split": 0, "quotes_before": 3, "text": line} for line in LINES]
    rows += [{"split": 1, "quotes_before": 11, "text": b"still"}]
    rows += [{"split": 2, "quotes_before": 12, "text": b"e,f"}]
    record_batches = csv_lines.join_lines(
        pa.Table.from_pylist(rows).to_batches(batch_size)
    )
    records = (
        pa.Table.from_batches(record_batches).drop_columns("quotes_before").to_pylist()
    )
    assert [tuple(record.values()) for record in records] == [
        (0, 0, b'on\nend"', False),
        (0, 1, b"a,b", False),
        (0, 2, b"", False),
        (0, 3, b'c,"one\n\n""two""\nthree"', False),
        (0, 4, b'd,"goes\non', True),
        (1, 0, b"still", True),
        (2, 1, b"e,f", True),
    ]


def test_only_quote_counts_are_shuffled(spark, tmp_path, capsys):
    (tmp_path / "songs.csv").write_bytes(b"\n".join(LINES))
    raw_files = csv_records.RawFiles.read(spark, str(tmp_path), lit("songs"))
    csv_records._join_lines_into_records(raw_files.lines).explain()
    lines_plan, broadcast_node, _ = capsys.readouterr().out.partition(
        "BroadcastExchange"
    )
    assert broadcast_node and "Exchange" not in lines_plan
