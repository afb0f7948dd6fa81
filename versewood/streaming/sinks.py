"""Streaming sink configuration and idempotent writers that tolerate replayed batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from versewood.operators.merging import upsert
from versewood.sources import files
from versewood.sources.versions import Version, VersionedTable

# Number of its own table versions that a running stream retains for lagging readers.
VERSIONS_KEPT = 20

# Capped because each state partition writes files in every batch, and aggregates have few rows.
_MAX_AGGREGATE_PARTITIONS = 16
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """Output configuration for one stream. Keep or delete the table and checkpoint together.

    Attributes:
        path: Output table directory.
        checkpoint: Checkpoint directory for progress and state. Must be on durable storage.
        interval: Micro-batch trigger interval, such as '10 seconds'. If None, the stream
            processes all available data and then stops.
    """

    path: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def inside(cls, folder: str, interval: str | None = None) -> Sink:
        """Create a sink with its table and checkpoint directories under ``folder``."""
        return cls(f"{folder}/table", f"{folder}/checkpoint", interval)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` with this sink's checkpoint location and trigger."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger_options
        )


def append_rows(
    stream: DataFrame,
    sink: Sink,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append to a directory. Spark's file sink logs committed files, and readers see only those."""
    return sink.writer(stream).start(sink.path, file_format, "append", partition_by)


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], sink: Sink
) -> StreamingQuery:
    """Upsert a streaming aggregate into a :class:`VersionedTable`, one row per key.

    Each batch contains full totals for the updated keys rather than increments, so the write is
    idempotent.
    """
    table = VersionedTable(aggregates.sparkSession, sink.path)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest = table.latest()
        table.write(
            upsert(_read_in_batch_session(batch_df, latest), batch_df, keys)
            if latest
            else batch_df
        )
        table.drop_own_versions(VERSIONS_KEPT)

    num_partitions = min(
        int(table.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), _MAX_AGGREGATE_PARTITIONS
    )
    with _override_session_conf(
        table.spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    ):
        return (
            sink.writer(aggregates)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )


def accumulate_counts(
    stream: DataFrame, keys: Sequence[str], count: str, sink: Sink
) -> StreamingQuery:
    """Maintain a running row count per key in a :class:`VersionedTable`.

    Each version is numbered with the last batch ID it includes, so no batch is counted twice.
    """
    table = VersionedTable(stream.sparkSession, sink.path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = table.latest()
        if latest and latest.number >= batch_id:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.save(format="noop", mode="append")
            return
        counts = batch_df.select(*keys, lit(1).alias(count))
        if latest:
            counts = counts.unionByName(_read_in_batch_session(batch_df, latest))
        table.publish(
            counts.groupBy(*keys).agg(F.sum(count).alias(count)).write.parquet, batch_id
        )
        table.drop_own_versions(VERSIONS_KEPT)

    return sink.writer(stream).outputMode("update").foreachBatch(write_batch).start()


def _read_in_batch_session(batch_df: DataFrame, version: Version) -> DataFrame:
    """Read a table version in the stream's own session, which holds its state store settings."""
    return batch_df.sparkSession.read.parquet(version.path)


def append_batch_once(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Append a batch from within ``foreachBatch``, unless an earlier attempt committed it.

    The batch is written to a hidden staging directory and committed by renaming, so ``path`` must be
    on storage with atomic renames, like a streaming checkpoint. No file listing is needed.
    """
    spark = batch_df.sparkSession
    partition_path = f"{path}/batch={batch_id}"
    if not files.exists(spark, partition_path):
        staging_dir = files.ManagedDirectory(spark, f"{path}/_attempt")
        batch_df.write.parquet(staging_dir.path)
        staging_dir.move_to(partition_path)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches written to ``path`` by :func:`append_batch_once`."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, so their state can exceed the heap size."""
    return _override_session_conf(spark, _ROCKSDB_SETTINGS)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams copy them at startup, so restoring is safe."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
