"""WARC archives with an index for random access.

The writer stores each record's file, offset, length, URL and digest in a Parquet index. Readers
filter the index with any DataFrame operation. The selected byte ranges are then sorted, nearby
ranges are coalesced into larger reads, and the rest of the archive is skipped.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from versewood.llm import task_files, warc_records
from versewood.llm.groups import first_by, with_group_totals, with_row_ids
from versewood.llm.staging import ScratchTables, store
from versewood.llm.warc_records import Record
from versewood.sources import files

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "response_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.binary()}
)

_ROWS_PER_BATCH = 256
_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class ReadSettings:
    """Ranges at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes."""

    max_gap: int = 64 << 10
    max_read: int = 2 << 20


@dataclass(frozen=True)
class Archive:
    """An archive stored under ``folder`` as ``archives/*.warc.gz`` files and an ``index`` table."""

    spark: SparkSession
    folder: str
    reads: ReadSettings = ReadSettings()

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str | None = None,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
    ) -> Archive:
        """Write one record for each row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

        The payload is the full HTML in UTF-8, or empty if null. Payloads are deduplicated: each is
        written as exactly one response record, even if entire rows are duplicated. The first row
        by id (nulls last) and then URL becomes the response, and the rest become revisit records.
        A null URL is written as ``about:blank``. Extra columns are ignored, and empty input
        produces an empty index. Files roll over once they reach ``file_bytes``.
        """
        spark = pages.sparkSession
        folder = files.qualify_path(spark, folder or files.new_work_dir(spark, "warc"))
        date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index_rows = _write_files(
                _rows(batches), f"{folder}/archives", date, file_bytes
            )
            return _to_record_batches(index_rows, _INDEX_SCHEMA)

        with ScratchTables(spark) as scratch:
            records = _deduplicate_payloads(pages, scratch)
            store(
                records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
                f"{folder}/index",
            )
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return one index row per record. ``response_id`` identifies the record with its payload."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read_records(self, selection: DataFrame) -> DataFrame:
        """Read the stored record for each selected index row. Revisits have a null ``payload``.

        A corrupt record fails the job with an error that reports its file and offset.
        """
        ranges = selection.select("file", "offset", "length", lit(0).alias("part"))
        return self._fetch(ranges, lambda _, record: record._asdict(), _RECORDS_SCHEMA)

    def read_pages(self, selection: DataFrame) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for each selected index row, resolving revisits."""
        responses = self.index().where(col("record_type") == "response")
        locations = responses.select(
            "response_id", struct("file", "offset", "length").alias("own")
        )
        visit_hash = xxhash64("file", "offset").alias("visit")
        requested = selection.select("response_id", "page_id", "url", visit_hash)
        combined = requested.unionByName(locations, allowMissingColumns=True)
        aggregates = F.max("own").alias("place"), count("*").alias("visits")
        resolved = with_group_totals(combined, "response_id", "visit", *aggregates)
        # Spread heavily revisited responses across several tasks to avoid skew.
        num_splits = ceil(col("visits") * col("place.length") / _BYTES_PER_TASK)
        ranges = resolved.where(col("own").isNull()).select(
            "page_id", "url", "place.*", (col("salt") % num_splits).alias("part")
        )
        pages = self._fetch(
            ranges, lambda row, record: {**row, "html": record.payload}, _PAGES_SCHEMA
        )
        return pages.withColumn("html", col("html").cast("string"))

    def _fetch(
        self,
        ranges: DataFrame,
        build_row: Callable[[dict, Record], dict],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``build_row`` to each row of ``ranges`` and the record that it points to."""
        folder = f"{self.folder}/archives"
        read_settings = self.reads

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fetched = _read_ranges(_rows(batches), folder, read_settings)
            return _to_record_batches(
                (build_row(row, record) for row, record in fetched), schema
            )

        # Index rows are tiny, so base the partition count on the bytes to be fetched.
        total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        offset_bucket = floor(col("offset") / read_settings.max_read)
        return (
            ranges.repartition(num_partitions, "file", offset_bucket, "part")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(schema))
        )


def coalesce_ranges(
    ranges: Iterable[dict], read_settings: ReadSettings
) -> Iterator[list[dict]]:
    """Group one file's sorted ``offset`` and ``length`` ranges so each group takes a single read."""
    group: list[dict] = []
    group_bytes = 0
    for row in ranges:
        if group:
            gap = row["offset"] - group[-1]["offset"] - group[-1]["length"]
            # Duplicate ranges also count towards the limit, which bounds the rows per group.
            group_bytes += max(gap, 0) + row["length"]
            if gap > read_settings.max_gap or group_bytes > read_settings.max_read:
                yield group
                group = []
        if not group:
            group_bytes = row["length"]
        group.append(row)
    if group:
        yield group


def _deduplicate_payloads(pages: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return responses with their ``payload``, and revisits that reference them by ``first_id``.

    Each task shuffles a payload once, however many copies it reads. Revisits shuffle no payload.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    metadata_cols = {
        "payload_bytes": octet_length("payload"),
        "sha1": unhex(sha1("payload")),
    }

    deduplicated = rows.groupBy("content").agg(
        first_by("page_id", "url", "payload").alias("first")
    )
    responses = deduplicated.select(
        "content", "first.page_id", "first.url", "first.payload"
    )

    visits = scratch.store(
        "visits", with_row_ids(rows.withColumns(metadata_cols).drop("payload"))
    )
    first_visit = first_by("page_id", "url", "row")
    aggregates = first_visit["page_id"].alias("first_id"), first_visit["row"].alias(
        "first_row"
    )
    is_repeated = (count("*") > 1).alias("is_repeated")
    duplicates = with_group_totals(
        visits, "content", "row", *aggregates, is_repeated, having=col("is_repeated")
    )
    revisits = duplicates.where(col("row") != col("first_row"))[
        [*visits.columns, "first_id"]
    ]
    return responses.withColumns(metadata_cols).unionByName(
        revisits, allowMissingColumns=True
    )


def _build_record(page: dict) -> Record:
    def make_record_id(page_id: int | None, row_id: int | None = None) -> str:
        name = f"{page['content'].hex()}/{page_id}/{row_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    is_response = page["payload"] is not None
    return Record(
        page_id=page["page_id"],
        record_id=make_record_id(page["page_id"], page["row"]),
        record_type="response" if is_response else "revisit",
        target_uri=warc_records.target_uri(page["url"]),
        refers_to=page["first_id"],
        refers_to_record=None if is_response else make_record_id(page["first_id"]),
        payload_bytes=page["payload_bytes"],
        payload_digest=warc_records.encode_digest(page["sha1"]),
        payload=page["payload"],
    )


def _write_files(
    pages: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write pages to files that roll over at ``file_bytes``, yielding one index row per page."""
    for first_page in pages:
        file_name, stream = task_files.create(folder, "pages", ".warc.gz")
        with stream:
            offset = 0
            for page in chain([first_page], pages):
                record = _build_record(page)
                length = stream.write(warc_records.encode(record, date))
                yield {
                    "page_id": record.page_id,
                    "url": page["url"],
                    "payload_digest": record.payload_digest,
                    "record_type": record.record_type,
                    "response_id": record.refers_to_record or record.record_id,
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _read_ranges(
    ranges: Iterator[dict], folder: str, read_settings: ReadSettings
) -> Iterator[tuple[dict, Record]]:
    for file_name, file_ranges in groupby(ranges, itemgetter("file")):
        with task_files.open_random_access(f"{folder}/{file_name}") as file:
            for group in coalesce_ranges(file_ranges, read_settings):
                start = group[0]["offset"]
                data = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                for row in group:
                    position = row["offset"] - start
                    try:
                        record = warc_records.decode(
                            data[position : position + row["length"]]
                        )
                    except (
                        OSError,
                        EOFError,
                        KeyError,
                        ValueError,
                        zlib.error,
                    ) as error:
                        raise ValueError(
                            f"Damaged record in {file_name} at {row['offset']}"
                        ) from error
                    yield row, record


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
