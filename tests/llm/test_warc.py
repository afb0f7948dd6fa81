import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    generate_prose,
    generate_duplicate_rows,
    track_max_group_sizes,
    with_conflicting_columns,
)
from versewood.llm import warc
from versewood.llm.warc import Archive, ReadSettings, coalesce_ranges
from versewood.sources.small import create_small_dataframe

# Synthetic pages, including a fake record boundary and a header injection attempt.
PAGES = [
    *(
        (n, f"http://example.com/{n}", generate_prose("hot" if n % 3 == 0 else n))
        for n in range(1, 200)
    ),
    (0, "http://example.com/é x\r\nWARC-Type: forged", "😀\r\n\r\nWARC/1.1\r\n\0"),
    (301, None, None),
    (302, "", ""),
    (303, "http://example.com/long", LONG_TEXT),
    (304, "http://example.com/b", "twice"),
    (304, "http://example.com/a", "twice"),
    (None, None, "twice"),
    (None, None, "no id"),
    (None, None, "no id"),
]


def build_records_brute_force(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        yield page_id, len(payload), digest, record_type, first_id_by_payload.get(
            payload
        )
        first_id_by_payload.setdefault(payload, page_id)


def create_pages_df(spark, pages):
    return with_conflicting_columns(
        create_small_dataframe(spark, pages, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = f"{tmp_path_factory.mktemp('warc')}/with space"
    timestamp = datetime(2025, 3, 1, tzinfo=timezone.utc)
    return Archive.write(
        create_pages_df(spark, PAGES), output_dir, timestamp, file_bytes=20_000
    )


def test_duplicate_payloads_are_stored_as_revisit_records(archive):
    records_df = archive.read_records(archive.index())
    summary_df = records_df[
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ]
    assert_rows_equal(summary_df, list(build_records_brute_force(PAGES)))


def test_pages_round_trip_with_full_or_filtered_index(archive):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_rows_equal(archive.read_pages(archive.index()), expected)
    revisit_index_df = archive.index().filter("url = 'http://example.com/99'")
    assert_rows_equal(archive.read_pages(revisit_index_df), [expected[98]])


def test_files_are_valid_warc_and_indexed_without_gaps(archive):
    index_entries = archive.index().collect()
    response_ids = set()
    referenced_ids = set()
    files = list(Path(archive.folder.removeprefix("file:"), "archives").iterdir())
    assert len(files) > 3
    for file in files:
        data, end = file.read_bytes(), 0
        for offset, length in sorted(
            (entry.offset, entry.length)
            for entry in index_entries
            if entry.file == file.name
        ):
            assert offset == end
            end += length
            header, block = gzip.decompress(data[offset:end]).split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            assert header.startswith(b"WARC/1.1\r\n")
            assert fields["WARC-Date"] == "2025-03-01T00:00:00Z"
            assert len(block) == int(fields["Content-Length"]) + 4 and block.startswith(
                b"HTTP/1.1"
            )
            if fields["WARC-Type"] == "response":
                response_ids.add(fields["WARC-Record-ID"])
            else:
                referenced_ids.add(fields["WARC-Refers-To"])
        assert end == len(data)
    assert len(referenced_ids) == 4 and referenced_ids < response_ids


def test_duplicates_with_same_or_null_id_avoid_skew_and_get_unique_record_ids(
    spark, monkeypatch
):
    pages = [
        (page_id, "http://example.com/", html)
        for page_id, html in generate_duplicate_rows(1500)
    ]
    max_write_group_sizes = track_max_group_sizes(monkeypatch, warc, "content")
    max_read_group_sizes = track_max_group_sizes(monkeypatch, warc, "response_id")
    duplicates_archive = Archive.write(create_pages_df(spark, pages))
    records_df = duplicates_archive.read_records(duplicates_archive.index())
    summary_df = records_df[
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ]
    assert_rows_equal(summary_df, list(build_records_brute_force(pages)))
    assert records_df.select("record_id").distinct().count() == len(pages)
    assert_rows_equal(duplicates_archive.read_pages(duplicates_archive.index()), pages)
    assert max_write_group_sizes[0] < 10 and max_read_group_sizes[0] < 10


def test_coalesce_ranges_respects_gap_and_read_size_limits():
    ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 95), (146, 500), (146, 500)]
    rows = [{"offset": offset, "length": length} for offset, length in ranges]
    groups = coalesce_ranges(rows, ReadSettings(max_gap=5, max_read=100))
    offsets = [[row["offset"] for row in group] for group in groups]
    assert offsets == [[0, 10, 25], [41], [51], [146], [146]]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    corrupt_archive = Archive.write(
        create_pages_df(spark, PAGES[:2]), f"{tmp_path}/warc"
    )
    entry = corrupt_archive.index().filter("page_id = 1").first()
    with open(tmp_path / "warc/archives" / entry.file, "r+b") as file:
        file.seek(entry.offset + 50)
        file.write(b"damage made up for the test")
    assert_rows_equal(
        corrupt_archive.read_pages(corrupt_archive.index().filter("page_id = 2")),
        PAGES[1:2],
    )
    with pytest.raises(PythonException, match=f"Damaged record in {entry.file}"):
        corrupt_archive.read_records(corrupt_archive.index()).collect()


def test_empty_input_produces_empty_archive(spark):
    empty_archive = Archive.write(create_pages_df(spark, []))
    assert_rows_equal(empty_archive.read_records(empty_archive.index()), [])
