"""Idempotent merges of new rows into existing tables by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from versewood.functions.text import is_present
from versewood.operators.answers import KEY


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching target rows and insert the rest, using null-safe key equality.

    Columns missing from ``updates`` keep their existing values, and are null in inserted rows.
    """
    old_df = target.select(struct("*").alias("old"))
    new_df = updates.select(struct("*").alias("new"))
    join_conditions = [col("old")[key].eqNullSafe(col("new")[key]) for key in keys]

    def merge_column(name: str) -> Column:
        if name not in updates.columns:
            return col("old")[name]
        return when(col("new").isNull(), col("old")[name]).otherwise(col("new")[name])

    return old_df.join(new_df, join_conditions, "full").select(
        [merge_column(c).alias(c) for c in target.columns]
    )


def with_genre_origin(catalog: DataFrame) -> DataFrame:
    """Prepare a catalog for tagging: add ``origin`` ('given' or 'none') and a null ``probability``."""
    has_genre = is_present("genre")
    return catalog.withColumns(
        {
            "genre": when(has_genre, col("genre")),
            "origin": when(has_genre, "given").otherwise("none"),
            "probability": lit(None).cast("double"),
        }
    )


def merge_tags(songs: DataFrame, tags: DataFrame, key: str = "song_id") -> DataFrame:
    """Fill in ``genre`` and ``probability`` from ``tags`` for songs with a null genre."""
    tag = struct("genre", lit("predicted").alias("origin"), "probability").alias("_tag")
    should_apply_tag = col("genre").isNull() & col("_tag.genre").isNotNull()
    merged_cols = {
        name: when(should_apply_tag, col("_tag")[name]).otherwise(col(name))
        for name in ("genre", "origin", "probability")
    }
    return (
        songs.join(tags.select(key, tag), key, "left")
        .withColumns(merged_cols)
        .select(songs.columns)
    )


def init_results(answers: DataFrame) -> DataFrame:
    """Create a results table from ``request_id``, ``answered_by``, ``genre`` and ``probability``."""
    return answers.select(KEY, "answered_by", "genre", "probability").withColumns(
        {
            "earlier_genre": lit(None).cast("string"),
            "earlier_probability": lit(None).cast("double"),
            "outcome": lit("inserted"),
        }
    )


def merge_answers(results: DataFrame, answers: DataFrame) -> DataFrame:
    """Upsert answers into a results table, retaining the previous genre and probability.

    ``outcome`` records whether the genre is the 'same', has 'changed' or was 'inserted'. An
    existing result from the same model is left unchanged, including its history.
    """
    old, new = col("old"), col("new")
    outcome = when(new["genre"].eqNullSafe(old["genre"]), "same").otherwise("changed")
    updated = (
        new.withField("earlier_genre", old["genre"])
        .withField("earlier_probability", old["probability"])
        .withField("outcome", outcome)
    )
    merged = (
        when(old.isNull(), new)
        .when(new.isNull() | (new["answered_by"] == old["answered_by"]), old)
        .otherwise(updated)
    )

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(KEY, struct(*df.drop(KEY).columns).alias(name))

    return (
        pack_as_struct(results, "old")
        .join(pack_as_struct(init_results(answers), "new"), KEY, "full")
        .select(KEY, merged.alias("result"))
        .select(KEY, "result.*")
    )
