"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versewood.model.classifier import Classifier
from versewood.model.tables import CURRENT, ModelTables
from versewood.operators.corpus import merge_sources, filter_usable
from versewood.operators.sampling import split_train_test, with_keyed_split
from versewood.settings import TEXT_COLUMN
from versewood.sources.tables import read_table

SONG_TABLES = ("catalog_songs", "contributed_songs")


def song_sources(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> dict[str, DataFrame]:
    """Return both song tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name, spread) for name in SONG_TABLES}


def corpus(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Union both song tables without deduplicating."""
    return merge_sources(song_sources(spark, data_dir, spread))


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus rows that have a genre and lyrics, repartitioned for tokenization."""
    return filter_usable(corpus(spark, data_dir, spread=True))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full catalog, repartitioned for tokenization."""
    return read_table(spark, data_dir, "catalog_songs", spread=True)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests, repartitioned for tokenization."""
    return read_table(spark, data_dir, "lyric_requests", spread=True)


def holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an 80/20 train/test split keyed on lyrics."""
    return split_train_test(with_keyed_split(df, TEXT_COLUMN))


def shipped_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the saved model named 'current'. Raise if it is missing or incomplete."""
    return ModelTables.read(spark, data_dir).load(CURRENT)
