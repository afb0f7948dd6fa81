from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from tests.comparison import assert_rows_equal
from versewood.errors import SourceError, SizeLimitError, VersewoodError
from versewood.sources import files
from versewood.sources.small import collect_at_most
from versewood.sources.tables import read_table
from versewood.sources.versions import VersionedTable


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(SourceError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped midway").isNull())
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])

    assert table.write(table.read().filter("id > 0")).number == 2
    assert_rows_equal(table.read(), [(1,), (2,)])


def test_writer_drops_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).write(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for size in (2, 3, 4):
        table.write(spark.range(size))
    table.drop_own_versions(keep=0)
    assert [version.number for version in table.versions()] == [1, 4]


def _make_fake_session(master: str, shared_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {
        files.SHARED_DIR_CONFIG_KEY: shared_dir,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_are_unique_and_under_configured_shared_dir():
    session = _make_fake_session("yarn", "hdfs:///shared/")
    first = files.new_work_dir(session, "model")
    second = files.new_work_dir(session, "model")
    assert first.startswith("hdfs:///shared/versewood/model-") and first != second


def test_cluster_session_does_not_fall_back_to_local_dir(monkeypatch):
    monkeypatch.setenv(files.WORK_DIR_ENV_VAR, "/scratch")
    with pytest.raises(VersewoodError, match=files.SHARED_DIR_CONFIG_KEY):
        files.new_work_dir(_make_fake_session("yarn", None), "model")


def test_local_session_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    session = _make_fake_session("local[2]", None)
    monkeypatch.setenv(files.WORK_DIR_ENV_VAR, "/scratch")
    assert files.get_shared_dir(session) == "/scratch"
    monkeypatch.delenv(files.WORK_DIR_ENV_VAR)
    assert files.get_shared_dir(session) == "file:/warehouse"


def test_temporary_folder_is_deleted_on_exit(spark):
    with files.temporary_folder(spark, "test") as folder:
        files.create_file(spark, f"{folder}/file", b"content")
        assert files.is_file(spark, f"{folder}/file")
    assert not files.exists(spark, folder)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(SizeLimitError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")


def test_spread_repartitions_only_tables_with_few_row_groups(
    spark, sample_dir, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df = read_table(spark, sample_dir, "catalog_songs", spread=True)
    assert single_file_df.rdd.getNumPartitions() == parallelism

    single_file_df.write.parquet(str(Path(tmp_path, "catalog_songs.parquet")))
    multi_file_df = read_table(spark, str(tmp_path), "catalog_songs", spread=True)
    assert multi_file_df.sameSemantics(
        read_table(spark, str(tmp_path), "catalog_songs")
    )


def test_iter_data_files_skips_hidden_and_empty_files(spark, tmp_path):
    table_dir = tmp_path / "_staging/table"
    for name in ("day=1/part-0", "_SUCCESS", ".part-1", "_temporary/0/part-2"):
        files.create_file(spark, f"{table_dir}/{name}", b"content")
    files.create_file(spark, f"{table_dir}/part-3")
    assert list(files.iter_data_files(spark, str(table_dir))) == [
        f"file:{table_dir}/day=1/part-0"
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="reply_log"):
        read_table(spark, str(tmp_path), "reply_log")
