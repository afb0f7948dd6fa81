"""Merge song sources into one corpus, profile it, and select the rows usable for training."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline_outer,
    length,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from versewood.errors import SourceError, TrainingDataError
from versewood.functions.text import empty_to_null, is_present
from versewood.settings import CORPUS_COLUMNS, LABEL_COLUMN, TEXT_COLUMN

logger = logging.getLogger(__name__)


def require_columns(
    name: str, source: DataFrame, columns: Sequence[str] = CORPUS_COLUMNS
) -> None:
    """Raise ``SourceError`` naming the source and any missing columns. Names must match exactly."""
    missing = [column for column in columns if column not in source.columns]
    if missing:
        raise SourceError(
            f"Source {name!r} lacks required columns: {', '.join(missing)}"
        )


def merge_sources(
    sources: Mapping[str, DataFrame], columns: Sequence[str] = CORPUS_COLUMNS
) -> DataFrame:
    """Select ``columns`` from each source and union them by name, keeping duplicates.

    A column whose type differs between sources, such as a year in one and a date in another, is
    cast to string.
    """
    if not sources:
        raise SourceError("There are no sources to merge")
    for name, source in sources.items():
        require_columns(name, source, columns)

    def cast_to_common_type(column: str) -> Column:
        types = {source.schema[column].dataType for source in sources.values()}
        return col(column) if len(types) == 1 else col(column).cast("string")

    projection = [cast_to_common_type(column) for column in columns]
    return reduce(
        DataFrame.unionByName,
        (source.select(projection) for source in sources.values()),
    )


def summarize(corpus: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Return one row with the corpus's row count, distinct label count and sorted label names.

    Null and empty labels together count as one value, which is omitted from the names.
    """
    counts = corpus.groupBy(
        empty_to_null(col(label).cast("string")).alias("name")
    ).count()
    return counts.agg(
        zeroifnull(F.sum("count")).alias("corpus_rows"),
        count("*").alias("genre_values"),
        array_join(sort_array(collect_list("name")), ", ").alias("genres"),
    )


def label_distribution(
    sources: Mapping[str, DataFrame], label: str = LABEL_COLUMN
) -> DataFrame:
    """Return each label's row count per source (``<source>_rows``), total, share and rank.

    The window functions run on one aggregated row per label, not on individual songs.
    """
    tagged_sources = {
        name: source.withColumn("_source", lit(name))
        for name, source in sources.items()
    }
    counts = (
        merge_sources(tagged_sources, [label, "_source"])
        .filter(is_present(label))
        .groupBy(label)
        .agg(
            *(
                count_if(col("_source") == name).alias(f"{name}_rows")
                for name in sources
            ),
            count("*").alias("songs"),
        )
    )
    return counts.withColumns(
        {
            "song_share": col("songs") / F.sum("songs").over(Window.partitionBy()),
            "genre_rank": row_number().over(Window.orderBy(desc("songs"), label)),
        }
    )


def summarize_by_genre(corpus: DataFrame) -> DataFrame:
    """Compute control totals per genre, including null, to reconcile two copies of a corpus."""
    return corpus.groupBy("genre").agg(
        count("*").alias("songs"),
        count_distinct("artist_name").alias("artists"),
        count("lyrics").alias("with_lyrics"),
        zeroifnull(F.sum(length("lyrics"))).alias("lyric_chars"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("column_type"),
            count(name).alias("filled"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline_outer("profiles"))


def is_usable(text: str = TEXT_COLUMN, label: str = LABEL_COLUMN) -> Column:
    """Return a predicate that is true for rows with both a text and a label."""
    return is_present(label) & is_present(text)


def filter_usable(
    df: DataFrame, text: str = TEXT_COLUMN, label: str = LABEL_COLUMN
) -> DataFrame:
    """Return the rows that have both a text and a label."""
    return df.filter(is_usable(text, label))


def summarize_readiness(
    sources: Mapping[str, DataFrame], text: str = TEXT_COLUMN, label: str = LABEL_COLUMN
) -> DataFrame:
    """Count the rows missing a label or text in each source, including empty sources."""

    def summarize_source(name: str) -> DataFrame:
        return sources[name].agg(
            lit(name).alias("source"),
            count("*").alias("total_rows"),
            count_if(~is_present(label)).alias(f"missing_{label}"),
            count_if(~is_present(text)).alias(f"missing_{text}"),
            count_if(~is_usable(text, label)).alias("unusable_rows"),
        )

    counts = reduce(DataFrame.unionByName, map(summarize_source, sources))
    return counts.withColumn(
        "ready", (col("unusable_rows") == 0) & (col("total_rows") > 0)
    )


def require_ready(
    sources: Mapping[str, DataFrame], text: str = TEXT_COLUMN, label: str = LABEL_COLUMN
) -> None:
    """Raise ``TrainingDataError`` with the counts of any source that is empty or has unusable rows."""
    failed_sources = (
        summarize_readiness(sources, text, label)
        .filter(~col("ready"))
        .drop("ready")
        .collect()
    )
    if failed_sources:
        details = (
            ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            for row in failed_sources
        )
        raise TrainingDataError(f"Not ready for training: {'; '.join(details)}")


def clean_for_training(
    corpus: DataFrame, text: str = TEXT_COLUMN, label: str = LABEL_COLUMN
) -> DataFrame:
    """Drop unusable rows, log how many were dropped, and lowercase the remaining text."""
    counts = summarize_readiness({"corpus": corpus}, text, label).first()
    logger.info(
        "Dropped %d of %d rows as unusable", counts.unusable_rows, counts.total_rows
    )
    return filter_usable(corpus, text, label).withColumn(text, lower(text))
