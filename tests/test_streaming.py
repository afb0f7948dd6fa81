"""Tests for streaming jobs under restarts, mid-batch failures, and late or duplicate rows."""

from __future__ import annotations

import itertools
import threading
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, spark_partition_id

from tests import toy_songs
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.toy_songs import FAST_SETTINGS, WORDS_BY_GENRE
from versewood import load_model
from versewood.errors import ModelLoadError
from versewood.operators.uploads import build_ledger
from versewood.plans import streams, streams_sql
from versewood.sources.csv_files import CORPUS_SCHEMA
from versewood.sources.small import to_arrow_table
from versewood.sources.tables import SCHEMAS, read_table, stream_folder
from versewood.sources.versions import VersionedOutput, VersionedTable
from versewood.streaming import Sink, ingest, monitors, retraining, serving, sinks

REQUEST_SCHEMA = "request_id bigint, lyrics string"


class FileStreamHarness:
    """A streaming file source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = stream_folder(spark, str(folder), schema)
        self._numbers = itertools.count()

    def deliver(self, rows: pa.Table | list[tuple]) -> None:
        table = (
            rows if isinstance(rows, pa.Table) else to_arrow_table(rows, self.schema)
        )
        filename = f"{next(self._numbers)}.parquet"
        pq.write_table(table, self.folder / f".{filename}")
        (self.folder / f".{filename}").rename(self.folder / filename)


@pytest.fixture
def sink(tmp_path) -> Sink:
    return Sink.inside(f"{tmp_path}/out")


@pytest.fixture
def in_parts(spark, awkward_dir, tmp_path):
    """Stream a table in three chunks, last chunk first, restarting the job for each one."""

    def run(table_name: str, start_query) -> None:
        source = FileStreamHarness(spark, tmp_path / "inbox", SCHEMAS[table_name])
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        chunk_size = len(rows) // 3 + 1
        for chunk_index in (2, 0, 1):
            source.deliver(rows.slice(chunk_index * chunk_size, chunk_size))
            start_query(source.stream).awaitTermination()

    return run


@pytest.fixture
def crashing_once(monkeypatch):
    """Fail a job's second run between writing and committing its batch, then restart it."""

    def inject_failure(*_):
        raise RuntimeError("made-up crash before the batch is committed")

    def wrap(start_query):
        run_counter = itertools.count(1)

        def start_with_crash(stream):
            if next(run_counter) == 2:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(VersionedOutput, "drop_own_versions", inject_failure)
                    start_query(stream).awaitTermination()
            return start_query(stream)

        return start_with_crash

    return wrap


def test_requests_are_served_exactly_once(spark, awkward_dir, shipped, in_parts, sink):
    in_parts(
        "lyric_requests", lambda stream: serving.serve_responses(shipped, stream, sink)
    )
    output_df = serving.read_responses(spark, sink.path).drop("response")
    assert_matches_sql(output_df, awkward_dir, streams_sql.RESPONSE_METRICS)


def test_uploads_are_ingested_exactly_once_despite_batch_failures(
    spark, awkward_dir, in_parts, sink
):
    def fail_then_restart(stream):
        fail_last_task = assert_true(spark_partition_id() < 3).isNull()
        with pytest.raises(StreamingQueryException):
            failing_stream = stream.repartition(4).filter(fail_last_task)
            ingest.ingest_uploads(failing_stream, sink).awaitTermination()
        return ingest.ingest_uploads(stream, sink)

    in_parts("csv_uploads", fail_then_restart)
    ledger_df = build_ledger(ingest.read_ingested_uploads(spark, sink.path))
    assert_matches_sql(ledger_df, awkward_dir, streams_sql.UPLOAD_LEDGER)


def test_genre_counts_survive_restarts(
    spark, awkward_dir, in_parts, crashing_once, sink
):
    catalog = read_table(spark, awkward_dir, "catalog_songs")
    in_parts(
        "contributed_songs",
        crashing_once(lambda s: ingest.count_genres(catalog, s, sink)),
    )
    output_df = ingest.read_genre_counts(spark, sink.path)
    assert_matches_sql(output_df, awkward_dir, streams_sql.GENRE_COUNTS)


def test_idf_weights_survive_restarts(
    spark, awkward_dir, in_parts, crashing_once, sink
):
    in_parts(
        "catalog_songs",
        crashing_once(lambda s: ingest.count_document_frequencies(s, sink)),
    )
    output_df = ingest.read_idf_weights(spark, sink.path)
    assert_matches_sql(output_df, awkward_dir, streams_sql.CATALOG_IDF_WEIGHTS)


def test_late_requests_update_hourly_aggregates(
    spark, awkward_dir, shipped, in_parts, sink
):
    in_parts(
        "lyric_requests", lambda stream: monitors.track_genre_mix(shipped, stream, sink)
    )
    output_df = VersionedTable(spark, sink.path).read()
    assert_matches_sql(output_df, awkward_dir, streams_sql.HOURLY_GENRE_MIX)


def test_daily_accuracy_groups_null_timestamps_into_one_row(
    spark, awkward_dir, shipped, in_parts, sink
):
    in_parts(
        "contributed_songs",
        lambda stream: monitors.track_accuracy(shipped, stream, sink),
    )
    output_df = VersionedTable(spark, sink.path).read()
    assert_matches_sql(output_df, awkward_dir, streams_sql.DAILY_ACCURACY)


def test_replies_are_deduplicated_across_restarts(
    spark, awkward_dir, in_parts, crashing_once, sink
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    in_parts(
        "reply_log", crashing_once(lambda s: monitors.track_reply_outcomes(s, sink))
    )
    output_df = VersionedTable(spark, sink.path).read()
    assert_matches_sql(output_df, awkward_dir, streams_sql.DAILY_REPLY_OUTCOMES)
    assert "RocksDB" in Path(sink.checkpoint, "offsets/0").read_text()
    assert spark.conf.get(provider_key) == original_provider


def test_query_resumes_from_checkpoint_as_source_grows(spark, awkward_dir, tmp_path):
    source = FileStreamHarness(
        spark, tmp_path / "csv_uploads.parquet", SCHEMAS["csv_uploads"]
    )
    uploads = pq.read_table(f"{awkward_dir}/csv_uploads.parquet")
    for batch in (uploads[:10], uploads[10:]):
        source.deliver(batch)
        ledger_df = streams.stream_upload_ingest(
            spark, str(tmp_path), folder=f"{tmp_path}/out"
        )
        assert_matches_sql(ledger_df, str(tmp_path), streams_sql.UPLOAD_LEDGER)
    assert (tmp_path / "out/checkpoint/commits/1").exists()


def test_running_query_prunes_old_table_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "VERSIONS_KEPT", 2)
    source = FileStreamHarness(spark, tmp_path / "inbox", "genre string")
    sink = Sink.inside(f"{tmp_path}/out", interval="50 milliseconds")
    query = sinks.upsert_aggregates(
        source.stream.groupBy("genre").count(), ["genre"], sink
    )
    for genre in ("pop", None, "pop", None):
        source.deliver([(genre,)])
        query.processAllAvailable()
    query.stop()
    table = VersionedTable(spark, sink.path)
    assert [version.number for version in table.versions()] == [3, 4]
    assert_rows_equal(table.read(), [("pop", 2), (None, 2)])


def test_batch_append_is_idempotent(spark, tmp_path):
    assert_rows_equal(sinks.read_batches(spark, str(tmp_path), "id bigint"), [])
    for batch_id in (0, 1, 1):
        sinks.append_batch_once(
            spark.range(batch_id, batch_id + 1), batch_id, str(tmp_path)
        )
    assert_rows_equal(
        sinks.read_batches(spark, str(tmp_path), "id bigint"), [(0,), (1,)]
    )


def test_model_is_swapped_only_if_replacement_loads(
    spark, toy_model, shipped, tmp_path
):
    source = FileStreamHarness(spark, tmp_path / "inbox", REQUEST_SCHEMA)
    sink = Sink.inside(f"{tmp_path}/out", interval="50 milliseconds")

    def load(name):
        return shipped if name == "shipped" else load_model(spark, f"{tmp_path}/{name}")

    query = serving.serve_predictions(toy_model, "toy", source.stream, sink)
    with pytest.raises(ModelLoadError):
        serving.swap_model(query, load, "absent", source.stream, sink)
    source.deliver([(1, "la"), (2, None)])
    query.processAllAvailable()
    query = serving.swap_model(query, load, "shipped", source.stream, sink)
    source.deliver([(3, "la")])
    query.processAllAvailable()
    query.stop()
    predictions_df = serving.read_predictions(spark, sink.path).select(
        "request_id", "answered_by"
    )
    assert_rows_equal(predictions_df, [(1, "toy"), (2, "toy"), (3, "shipped")])


def test_restarted_service_reuses_model_and_matches_batch_scoring(
    spark, tmp_path, sink
):
    request_source = FileStreamHarness(spark, tmp_path / "inbox", REQUEST_SCHEMA)
    sources = {"toy": toy_songs.songs(spark)}
    corpus_path = f"{tmp_path}/c"
    model_path = f"{tmp_path}/m"
    for batch in (
        [(1, WORDS_BY_GENRE["pop"]), (2, "")],
        [(3, WORDS_BY_GENRE["pop"]), (4, " ")],
    ):
        request_source.deliver(batch)
        serving.launch_service(
            sources, corpus_path, model_path, request_source.stream, sink, FAST_SETTINGS
        ).awaitTermination()

    assert len(VersionedOutput(spark, model_path).versions()) == 1
    model = load_model(spark, model_path)
    requests = spark.read.parquet(str(request_source.folder))
    expected_df = serving.predict_with_model_name(model, model.pipeline.uid, requests)
    assert_rows_equal(serving.read_predictions(spark, sink.path), expected_df.collect())


def test_latest_complete_model_is_served_during_retraining(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    songs = FileStreamHarness(spark, tmp_path / "songs", CORPUS_SCHEMA)
    requests = FileStreamHarness(spark, tmp_path / "requests", REQUEST_SCHEMA)
    history_sink, prediction_sink = (
        Sink.inside(f"{tmp_path}/{n}", "50 milliseconds") for n in ("h", "a")
    )
    with pytest.raises(ModelLoadError):
        retraining.serve_with_latest_model(model_path, requests.stream, prediction_sink)

    def write_and_process(source, rows, query):
        source.deliver(rows)
        # Wait twice: the first call may return after a poll that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    rows = toy_songs.generate_song_rows()
    training_query = retraining.retrain_on_arrival(
        songs.stream, model_path, history_sink, settings=FAST_SETTINGS
    )
    write_and_process(songs, [(None,) * 5], training_query)
    write_and_process(songs, [row for row in rows if row[3] == "rock"], training_query)
    serving_query = retraining.serve_with_latest_model(
        model_path, requests.stream, prediction_sink
    )
    write_and_process(requests, [(1, WORDS_BY_GENRE["pop"])], serving_query)

    write_and_process(songs, [row for row in rows if row[3] != "rock"], training_query)
    write_and_process(songs, rows[:1], training_query)
    (version_dir,) = Path(model_path).glob("v000002-*")
    toy_songs.copy_metadata(version_dir, Path(model_path, "v000009-0bad"))
    write_and_process(
        requests,
        [(2, WORDS_BY_GENRE["pop"]), (3, WORDS_BY_GENRE["rock"]), (4, None)],
        serving_query,
    )
    training_query.stop()
    serving_query.stop()

    predictions_df = retraining.read_latest_model_predictions(
        spark, prediction_sink.path
    )
    assert_rows_equal(
        predictions_df.select("request_id", "answered_by", "genre"),
        [(1, "v1", "rock"), (2, "v3", "pop"), (3, "v3", "rock"), (4, "v3", None)],
    )


def test_small_batch_triggers_retraining_and_partially_saved_model_is_not_served(
    spark, tmp_path
):
    model_path = f"{tmp_path}/model"
    songs = FileStreamHarness(spark, tmp_path / "songs", "genre string, lyrics string")
    requests = FileStreamHarness(spark, tmp_path / "requests", REQUEST_SCHEMA)
    history_sink, prediction_sink = (
        Sink.inside(f"{tmp_path}/{n}", "50 milliseconds") for n in ("h", "a")
    )
    save_started = threading.Event()
    resume_save = threading.Event()

    def block_second_save(folder):
        if "/v000002-" in folder:
            save_started.set()
            assert resume_save.wait(120)

    songs.deliver([("rock", WORDS_BY_GENRE["rock"])] * 1000)
    training_query = retraining.retrain_on_arrival(
        songs.stream, model_path, history_sink, FAST_SETTINGS, block_second_save
    )
    training_query.processAllAvailable()
    songs.deliver([("soul", WORDS_BY_GENRE["pop"])] * 49)
    assert save_started.wait(120)
    requests.deliver([(1, WORDS_BY_GENRE["pop"])])
    serving_query = retraining.serve_with_latest_model(
        model_path, requests.stream, prediction_sink
    )
    serving_query.processAllAvailable()

    resume_save.set()
    training_query.processAllAvailable()
    requests.deliver([(2, WORDS_BY_GENRE["pop"])])
    serving_query.processAllAvailable()
    training_query.stop()
    serving_query.processAllAvailable()
    serving_query.stop()
    predictions_df = retraining.read_latest_model_predictions(
        spark, prediction_sink.path
    )
    assert_rows_equal(
        predictions_df.drop("probability", "error"),
        [(1, "v1", "rock"), (2, "v2", "soul")],
    )


def test_retraining_prunes_old_versions_and_counts_replayed_batch_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(retraining, "VERSIONS_KEPT", 2)
    history_sink = Sink.inside(f"{tmp_path}/history")
    model_path = f"{tmp_path}/model"
    songs = FileStreamHarness(spark, tmp_path / "songs", CORPUS_SCHEMA)
    for seed in range(4):
        songs.deliver(toy_songs.generate_song_rows(10, seed))
    reader = spark.readStream.schema(CORPUS_SCHEMA).option("maxFilesPerTrigger", 1)
    stream = reader.parquet(str(songs.folder))

    def inject_failure(_folder):
        raise RuntimeError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        retraining.retrain_on_arrival(
            stream, model_path, history_sink, FAST_SETTINGS, inject_failure
        ).awaitTermination()
    retraining.retrain_on_arrival(
        stream, model_path, history_sink, FAST_SETTINGS
    ).awaitTermination()
    assert [
        version.number for version in VersionedOutput(spark, model_path).versions()
    ] == [3, 4]
    table = VersionedTable(spark, history_sink.path)
    assert table.read().count() == 40 and len(table.versions()) <= 2
