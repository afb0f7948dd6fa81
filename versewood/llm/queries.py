"""Queries that run each corpus operator with default settings on the full tables in ``data_dir``.

To keep results compact, the texts, token ids and spans the operators produce are reported as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from versewood.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    quality_rules,
    secret_scan,
)
from versewood.llm.labels import held_out
from versewood.llm.language_model import train_and_score
from versewood.llm.rule_ensemble import RuleEnsemble
from versewood.llm.toxicity import ToxicityModel
from versewood.llm.warc import Archive
from versewood.sources.tables import read_table

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUALITY_CUTOFF = 0.3
TOXICITY_CUTOFF = 0.5

WORD_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its file layout would leave most cores idle."""
    return read_table(spark, data_dir, "documents", spread=True)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and whether it passes the quality rules."""
    labels = read_labels(spark, data_dir, "quality")
    return quality_rules.evaluate_quality(
        read_documents(spark, data_dir), labels
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    ensemble = RuleEnsemble.fit(docs, _read_training_labels(spark, data_dir, "quality"))
    return _scores_to_predictions(ensemble.score(docs), QUALITY_CUTOFF)


def summarize_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts by base kind, a hash of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = secret_scan.BASE_KINDS
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.load(WORD_VOCABULARY)
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        bpe.token_count(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the held-out fold."""
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model, scores = train_and_score(read_documents(spark, data_dir), ~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_layout(read_documents(spark, data_dir))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk ``docs`` and return the packing layout, with a checksum in place of the token ids."""
    tokenizer = bpe.BpeTokenizer.load(PACKING_VOCABULARY)
    chunks = packing.chunk_documents(docs, tokenizer, SEQUENCE_TOKENS, END_ID)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _scores_to_predictions(model.score(docs), TOXICITY_CUTOFF)


def round_trip_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in ``output_dir``, then read every record back through the index."""
    archive = Archive.write(read_table(spark, data_dir, "pages"), output_dir)
    records = archive.read_records(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return read_labels(spark, data_dir, label_col).filter(~held_out(CLASSIFIER_FOLDS))


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
