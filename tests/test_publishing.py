"""Tests for publishing and exporting models, and for model tables that hold many models."""

import json
import runpy
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    array_size,
    explode,
    format_string,
    lit,
    map_keys,
    sequence,
)

from tests import toy_songs
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.test_models import make_model_tables, votes
from versewood.errors import ModelLoadError, VersewoodError
from versewood.jobs.publishing import export_model, publish_model_if_complete
from versewood.model import plain_reader
from versewood.model.store import publish_model
from versewood.model.tables import ModelTables
from versewood.operators import answers
from versewood.operators.training import fit
from versewood.plans import (
    features_sql,
    scoring,
    scoring_sql,
    traffic,
    traffic_sql,
    training,
)
from versewood.plans.shared_sql import SCORED_CTE, SONGS_CTE, slot
from versewood.settings import Settings
from versewood.sources.small import create_small_dataframe
from versewood.sources.versions import VersionedOutput


def test_published_model_after_each_attempt_matches_sql(spark, awkward_dir):
    result = scoring.publish_model_at_fixed_path(spark, awkward_dir)
    assert_matches_sql(
        result, awkward_dir, scoring_sql.PUBLISHED_MODEL_AFTER_EACH_ATTEMPT
    )


def test_plain_pyspark_loads_latest_complete_model_from_path(
    spark, toy_model, tmp_path
):
    assert "versewood" not in Path(plain_reader.__file__).read_text()
    load = runpy.run_path(plain_reader.__file__)["load_published"]
    path = str(tmp_path)
    assert not publish_model_if_complete(
        make_model_tables(spark, genres=[]), "tiny", path
    )
    assert load(spark, path) is None

    def inject_failure(_folder):
        raise RuntimeError("made-up failure")

    assert publish_model_if_complete(make_model_tables(spark), "tiny", path)
    with pytest.raises(RuntimeError):
        publish_model(VersionedOutput(spark, path), toy_model, inject_failure)
    texts = create_small_dataframe(
        spark, [("night",), ("love love",), (" ",)], "lyrics string"
    )
    summary = plain_reader.summarize_genres(load(spark, path), texts)
    assert_rows_equal(summary, [("rock", 0, 0.5, 2), ("pop", 1, 0.5, 1)])


def test_exported_tables_predict_held_out_songs_without_spark(
    spark, sample_dir, tmp_path
):
    rows = training.export_model_tables(
        spark, sample_dir, folder=str(tmp_path)
    ).collect()
    genres_sql = f"SELECT label_index, genre FROM ({features_sql.LABEL_DICTIONARY})"
    idf_sql = f"SELECT bucket, idf FROM ({features_sql.IDF_WEIGHTS})"
    for part, sql in (("genre", genres_sql), ("idf", idf_sql)):
        actual = [(row.position, row[part]) for row in rows if row.part == part]
        assert_rows_equal(actual, fetch_sql_rows(sample_dir, sql))

    (export_dir,) = tmp_path.glob("v*")
    nodes = [
        (*r[1:3], *r[5:10], json.loads(r.class_counts))
        for r in rows
        if r.part == "node"
    ]
    assert_rows_equal(
        nodes,
        fetch_sql_rows(str(export_dir), "SELECT * EXCLUDE model_name FROM model_nodes"),
    )
    assert {node[0] for node in nodes} == set(range(100)) and not any(
        n[-1][-1] for n in nodes
    )

    for table in ("catalog_songs.parquet", "contributed_songs.parquet"):
        (export_dir / table).symlink_to(f"{sample_dir}/{table}")
    holdout_sql = (
        f"SELECT *, 'exported' AS model_name FROM songs WHERE {slot('lyrics')} >= 80"
    )
    accuracy_sql = f"""WITH RECURSIVE {SONGS_CTE}, texts AS ({holdout_sql}), {SCORED_CTE}
               SELECT avg(hit::INTEGER) FROM scored"""
    assert fetch_sql_rows(str(export_dir), accuracy_sql)[0][0] >= 0.5


def test_export_with_score_mismatch_keeps_previous_version(spark, toy_model, tmp_path):
    songs = toy_songs.songs(spark)
    exported = export_model(toy_model, "toy", str(tmp_path), songs)
    assert votes(spark, exported.load("toy")) == votes(spark, toy_model)
    custom_token_model = fit(
        songs, settings=Settings(token_pattern=r"\w\w", num_buckets=64, num_trees=3)
    )
    with pytest.raises(VersewoodError, match="differently"):
        export_model(custom_token_model, "toy", str(tmp_path), songs)
    assert VersionedOutput(spark, str(tmp_path)).latest().number == 1


def test_many_broken_or_unused_models_are_listed_without_affecting_predictions(
    spark, awkward_dir, tmp_path, capsys
):
    def replicate_models(df, prefix):
        copy_number = explode(sequence(lit(1), lit(100)))
        copies_df = df.withColumn("n", copy_number)
        return copies_df.withColumn(
            "model_name", format_string(f"{prefix} %d", "n")
        ).drop("n")

    original = ModelTables.read(spark, awkward_dir)
    tiny = make_model_tables(spark)
    headers = replicate_models(tiny.saved_models, "unused").union(
        replicate_models(tiny.saved_models, "broken")
    )
    nodes = original.model_nodes.union(replicate_models(tiny.model_nodes, "unused"))
    ModelTables(original.saved_models.union(headers), nodes).write(str(tmp_path))
    (tmp_path / "lyric_requests.parquet").symlink_to(
        f"{awkward_dir}/lyric_requests.parquet"
    )

    scored_df = scoring.classify_by_requested_model(spark, str(tmp_path))
    scored_df.explain()
    assert capsys.readouterr().out.count("UDF(coalesce(lyrics") == 2
    assert_matches_sql(
        scored_df, awkward_dir, scoring_sql.DISTRIBUTIONS_BY_REQUESTED_MODEL
    )
    availability_df = traffic.model_availability(spark, str(tmp_path))
    assert availability_df.count() > 200
    assert_matches_sql(availability_df, str(tmp_path), traffic_sql.MODEL_AVAILABILITY)


def test_model_exceeding_node_limit_is_treated_as_load_failure(spark):
    tiny = make_model_tables(spark)
    limited = ModelTables(tiny.saved_models, tiny.model_nodes, max_nodes=5)
    with pytest.raises(ModelLoadError, match="more than 5 nodes"):
        limited.load("tiny")
    assert limited.load_complete() == {}


def test_scoring_with_many_models_stages_requests_partitioned_by_model(
    spark, toy_model, tmp_path
):
    models = dict.fromkeys("abcd", make_model_tables(spark).load("tiny")) | {
        "e": toy_model
    }
    rows = [("night", name) for name in (*"abce?", None)] + [("", "a")]
    requests = create_small_dataframe(spark, rows, "lyrics string, model_name string")
    scored_df = answers.score_with_named_model(
        models, requests, "d", folder=f"{tmp_path}/routed"
    )
    assert_rows_equal(
        scored_df.select("model_name", array_size(map_keys("distribution")), "error"),
        [(name, 2, None) for name in "abcd"]
        + [
            ("e", 3, None),
            ("?", None, "Failed to load model"),
            ("a", None, "No lyrics provided"),
        ],
    )
    assert len(list(tmp_path.glob("routed/*=*"))) == 6
