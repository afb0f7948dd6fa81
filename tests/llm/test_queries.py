"""Tests for the predefined queries and the corpus pipeline on the shared test tables."""

import hashlib
import os
import zlib
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
)
from tests.llm.test_bpe import as_bytes
from tests.llm.test_near_dedup import cluster_texts_brute_force
from tests.llm.test_packing import count_valid_sequences, split_documents_brute_force
from tests.llm.test_quality import compute_counts_brute_force
from tests.llm.test_secret_scan import find_base_spans_brute_force
from tests.llm.test_warc import build_records_brute_force
from versewood.llm import queries, queries_sql
from versewood.llm.staging import store
from versewood.sources.small import create_small_dataframe
from versewood.sources.tables import SCHEMAS
from versewood.sources.versions import VersionedTable


@pytest.fixture(scope="module")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def texts(small_dir) -> list[tuple[int, str]]:
    return fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents ORDER BY 1")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assert_schema(df, expected_schema: str) -> None:
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.EXACT_DUPLICATES)


def test_near_duplicates_match_brute_force(spark, small_dir, texts):
    cluster_roots = cluster_texts_brute_force([text for _, text in texts])
    expected = [
        (doc_id, texts[root_index][0])
        for (doc_id, _), root_index in zip(texts, cluster_roots)
    ]
    assert_rows_equal(
        queries.near_copies(spark, small_dir).select("doc_id", "class_id"), expected
    )


def test_quality_evaluation_has_exact_counts_and_agrees_with_labels(spark, sample_dir):
    results = queries.evaluate_document_quality(spark, sample_dir).collect()
    rows = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        [row[:6] for row in results],
        [(doc_id, *compute_counts_brute_force(text)) for doc_id, text in rows],
    )
    quality_labels = dict(
        fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels")
    )
    eval_rows = [
        row for row in results if row.doc_id in quality_labels and not row.base_failed
    ]
    assert mean(row.kept == quality_labels[row.doc_id] for row in eval_rows) >= 0.98


@pytest.mark.parametrize(
    "query, label, cutoff, floor",
    [
        (queries.quality_scores, "quality", 0.3, 0.98),
        (queries.toxicity_scores, "toxic", 0.5, 0.95),
    ],
)
def test_classifiers_meet_holdout_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, cutoff, floor
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = dict(
        fetch_sql_rows(sample_dir, f"SELECT doc_id, {label} FROM labels")
    )
    corrupted_labels = [
        (doc_id, *[value ^ is_held_out(doc_id)] * 2)
        for doc_id, value in true_labels.items()
    ]
    create_small_dataframe(spark, corrupted_labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    result_df = query(spark, sample_dir)
    assert_schema(
        result_df, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = result_df.collect()
    assert all(
        row[1::2] == (is_held_out(row.doc_id), row.score >= cutoff) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        mean(row.predicted == true_labels[row.doc_id] for row in holdout_rows) >= floor
    )
    assert_rows_equal(query(spark, str(tmp_path)), rows)


def test_secret_findings_match_reference_patterns(spark, sample_dir):
    expected = []
    for doc_id, text in fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents"
    ):
        spans = find_base_spans_brute_force(text)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()), serialized_spans)
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.summarize_secret_findings(spark, sample_dir), expected)


def test_token_digests_match_tokenizers_library(
    spark, small_dir, texts, tokenizers_for
):
    _, reference_tokenizer = tokenizers_for(queries.WORD_VOCABULARY)
    expected = []
    for doc_id, text in texts:
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(as_bytes(token_ids)),
                sha256(decoded.encode()),
            )
        )
    assert_rows_equal(queries.round_trip_tokens(spark, small_dir), expected)


def test_unigram_scores_match_reference_sql_and_trigrams_score_higher(
    spark, sample_dir
):
    scores_df = queries.score_with_language_model(spark, sample_dir)
    assert_matches_sql(scores_df.drop("score"), sample_dir, queries_sql.UNIGRAM_SCORES)
    holdout_rows = scores_df.filter("held_out").collect()
    assert sum(row.score for row in holdout_rows) > sum(
        row.base_score for row in holdout_rows
    )


def test_packed_chunks_match_tokenizers_library(
    spark, small_dir, texts, tokenizers_for
):
    _, reference_tokenizer = tokenizers_for(queries.PACKING_VOCABULARY)
    result_df = queries.pack_documents(spark, small_dir)
    assert_schema(
        result_df,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint",
    )
    chunks = result_df.collect()
    expected = split_documents_brute_force(reference_tokenizer, texts, 1024, 2)
    assert_rows_equal(
        [row[:5] for row in chunks],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert (
        count_valid_sequences(chunks, 1024)
        < 1.02 * sum(row.length for row in chunks) / 1024
    )


def test_archive_round_trip_matches_source_payloads(spark, sample_dir):
    pages = fetch_sql_rows(sample_dir, "SELECT page_id, url, html FROM pages")
    assert_rows_equal(
        queries.round_trip_archive(spark, sample_dir),
        list(build_records_brute_force(pages)),
    )


def test_each_pipeline_stage_produces_expected_output_with_edge_cases(spark, tmp_path):
    clean_rows = [(n, generate_prose(n)) for n in range(200)]
    low_quality_rows = [(n, generate_low_quality_text(n)) for n in range(200, 215)]
    text_with_password = (
        f"{generate_prose(302)} passwd=made-up"  # Fake password for testing.
    )
    injected_rows = [
        (300, generate_prose(1)),
        (301, apply_random_edits(generate_prose(2), 1, 0)),
        (302, text_with_password),
    ]
    label_rows = [(n, int(n < 200), 0) for n in range(0, 215, 2)]
    create_small_dataframe(spark, label_rows, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df, stage_outputs = (
        create_documents_df(
            spark, clean_rows + low_quality_rows + injected_rows + EDGE_CASE_ROWS[:-1]
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
        docs_df = store(stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}")
        stage_outputs.append([row[:2] for row in docs_df.collect()])

    filtered, exact_deduped, near_deduped, redacted, chunks = stage_outputs
    assert_rows_equal(filtered, clean_rows + injected_rows + EDGE_CASE_ROWS[4:8])
    assert_rows_equal(exact_deduped, set(filtered) - {clean_rows[1]})
    assert_rows_equal(near_deduped, set(exact_deduped) - {injected_rows[1]})
    assert_rows_equal(
        redacted,
        [
            (doc_id, text.replace("made-up", "[REDACTED]"))
            for doc_id, text in near_deduped
        ],
    )
    assert_rows_equal(chunks, [(doc_id, 0) for doc_id, _ in redacted])


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        create_small_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), [])
    redacted_df = VersionedTable(spark, f"{tmp_path}/out/secret_scan").read()
    assert_schema(redacted_df, SCHEMAS["documents"])


def test_pipeline_resumes_from_failed_stage(
    spark, small_dir, texts, tmp_path, monkeypatch
):
    calls = []

    def filter_odd_ids(spark, docs_df, data_dir):
        calls.append("odd_ids")
        return docs_df.filter(col("doc_id") % 2 == 1)

    def fails_once(spark, docs_df, data_dir):
        calls.append("fails_once")
        error_expr = raise_error(lit("made-up failure")).cast("string")
        return docs_df.withColumn("text", error_expr) if len(calls) == 2 else docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_odd_ids), ("second", fails_once)]
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    result_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "text"), [row for row in texts if row[0] % 2]
    )
    assert calls == ["odd_ids", "fails_once", "fails_once"]
