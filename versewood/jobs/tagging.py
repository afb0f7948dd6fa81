"""Backfill missing genres in a catalog.

The catalog is stored in two parts: songs that already had a genre, which are written once, and
songs that did not. Tagging reads, scores and rewrites only the second part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versewood.functions.text import is_present
from versewood.model.classifier import Classifier
from versewood.operators.answers import score_requests
from versewood.operators.merging import merge_tags, with_genre_origin
from versewood.settings import LABEL_COLUMN, TEXT_COLUMN
from versewood.sources.versions import VersionedOutput, VersionedTable


def write_catalog(catalog_df: DataFrame, catalog_path: str) -> None:
    """Write all catalog columns plus ``origin`` and ``probability``, overwriting existing data."""
    spark = catalog_df.sparkSession

    def write_version(version_dir: str) -> None:
        with_genre_origin(catalog_df.filter(is_present(LABEL_COLUMN))).write.parquet(
            f"{version_dir}/given"
        )
        _get_taggable_table(spark, version_dir).write(
            with_genre_origin(catalog_df.filter(~is_present(LABEL_COLUMN)))
        )

    VersionedOutput(spark, catalog_path).publish(write_version)


def fill_missing_genres(
    spark: SparkSession, model: Classifier, catalog_path: str
) -> None:
    """Assign the genre predicted by ``model`` to each stored song that has lyrics but no genre."""
    table = _get_taggable_table(
        spark, VersionedOutput(spark, catalog_path).current_path()
    )
    songs_df = table.read()
    untagged_df = songs_df.filter(col(LABEL_COLUMN).isNull() & is_present(TEXT_COLUMN))
    table.write(
        merge_tags(
            songs_df, score_requests(model, untagged_df.select("song_id", TEXT_COLUMN))
        )
    )


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """Read the stored catalog. ``origin`` is the genre's source: 'given', 'predicted' or 'none'."""
    version_dir = VersionedOutput(spark, catalog_path).current_path()
    taggable_df = _get_taggable_table(spark, version_dir).read()
    return (
        spark.read.schema(taggable_df.schema)
        .parquet(f"{version_dir}/given")
        .unionByName(taggable_df)
    )


def _get_taggable_table(spark: SparkSession, version_dir: str) -> VersionedTable:
    """Return the table of songs that originally had no genre and are eligible for tagging."""
    return VersionedTable(spark, f"{version_dir}/open")
