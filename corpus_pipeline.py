"""Corpus pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the output of the previous stage
and ``data_dir`` holds the input tables. All stages except the last preserve their input columns.
The first stage filters out null and empty texts, and the second removes duplicate rows. Null ids
are treated like any other id, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from versewood.llm import exact_dedup, near_dedup, quality_rules, queries, secret_scan
from versewood.llm.staging import store
from versewood.sources import files
from versewood.sources.versions import VersionedTable


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by the quality labels."""
    return quality_rules.filter_low_quality(
        docs, queries.read_labels(spark, data_dir, "quality")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present."""
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage writes a :class:`VersionedTable` named after the stage, which the next stage reads.
    The tables are stored in ``folder``, by default a new work directory under the shared directory.
    Passing the folder of an interrupted run resumes it from the first incomplete stage.
    """
    folder = folder or files.new_work_dir(spark, "corpus-pipeline")
    docs = queries.read_documents(spark, sf_dir)
    can_reuse_output = True
    for name, stage in STAGES:
        output_table = VersionedTable(spark, f"{folder}/{name}")
        can_reuse_output = can_reuse_output and output_table.latest() is not None
        if not can_reuse_output:
            output_table.publish(partial(store, stage(spark, docs, sf_dir)))
        docs = output_table.read()
    return docs
