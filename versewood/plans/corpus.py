"""Queries that build, validate, summarize and split the corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from versewood.functions.splits import assign_split
from versewood.jobs import corpus as jobs
from versewood.operators import corpus, sampling, uploads
from versewood.plans import inputs
from versewood.sources.csv_files import write_corpus
from versewood.sources.files import new_work_dir
from versewood.sources.tables import read_table

logger = logging.getLogger(__name__)


def build_corpus_from_uploads(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest the uploads and return the stored songs, quarantining invalid files and records."""
    uploads_df = read_table(spark, data_dir, "csv_uploads", spread=True)
    return jobs.build_corpus_from_uploads(
        uploads_df, folder or new_work_dir(spark, "intake")
    ).songs


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's header for the required columns and list any that are missing."""
    return uploads.check_headers(read_table(spark, data_dir, "csv_uploads"))


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each required column's type per accepted upload, to reveal schema mismatches."""
    uploads_df = read_table(spark, data_dir, "csv_uploads", spread=True)
    return uploads.infer_column_types(uploads.take_in(uploads_df))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus row count, distinct genre count and genre names."""
    return corpus.summarize(inputs.corpus(spark, data_dir))


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by song count, with a breakdown by source."""
    sources = inputs.song_sources(spark, data_dir)
    return corpus.label_distribution(
        {
            "catalog": sources["catalog_songs"],
            "contributed": sources["contributed_songs"],
        }
    )


def training_readiness(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count rows missing a genre or lyrics per source. With ``strict``, raise if there are any."""
    sources = inputs.song_sources(spark, data_dir)
    if strict:
        corpus.require_ready(sources)
    return corpus.summarize_readiness(sources)


def usable_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs usable for training, with lowercased lyrics."""
    return corpus.clean_for_training(inputs.corpus(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each catalog song to the 'train' (80%) or 'test' (20%) split."""
    catalog_df = read_table(spark, data_dir, "catalog_songs")
    split_df = sampling.with_random_split(
        catalog_df.select("song_id", "genre"), distinct=True
    )
    split_sizes = sampling.count_split_sizes(split_df).first()
    logger.info(
        "%d training rows, %d test rows", split_sizes.train_rows, split_sizes.test_rows
    )
    return split_df


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog song's train/test split when grouped by lyrics and by artist."""
    return read_table(spark, data_dir, "catalog_songs").select(
        "song_id",
        assign_split("lyrics").alias("side_by_lyrics"),
        assign_split("artist_name").alias("side_by_artist"),
    )


def split_sizes_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test songs per genre, to find genres underrepresented in either split."""
    songs_df = corpus.filter_usable(inputs.corpus(spark, data_dir))
    return sampling.count_split_sizes(
        sampling.with_keyed_split(songs_df, "lyrics"), "genre"
    )


def corpus_table_by_genre(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the CSV corpus, convert it to a table partitioned by genre, and summarize the table."""
    folder = folder or new_work_dir(spark, "corpus")
    write_corpus(inputs.corpus(spark, data_dir, spread=True), f"{folder}/csv")
    return corpus.summarize_by_genre(
        jobs.convert_corpus(spark, f"{folder}/csv", f"{folder}/table")
    )
