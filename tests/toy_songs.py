"""A synthetic corpus with genres separable by a few keywords, and settings for fast training."""

from __future__ import annotations

import csv
import random
import shutil
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from versewood.settings import CORPUS_COLUMNS, Settings
from versewood.sources.csv_files import CORPUS_SCHEMA
from versewood.sources.small import create_small_dataframe

FAST_SETTINGS = Settings(num_buckets=64, num_trees=8, max_depth=4)

WORDS_BY_GENRE = {
    "rock": "guitar thunder leather highway",
    "pop": "party glitter candy dance",
    "error": "glitch static crash noise",
}
_COMMON_WORDS = "love night the heart and".split()


def generate_song_rows(count: int = 120, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        genre = rng.choices(list(WORDS_BY_GENRE), weights=[3, 2, 1])[0]
        words = rng.choices(WORDS_BY_GENRE[genre].split(), k=8) + rng.choices(
            _COMMON_WORDS, k=4
        )
        rows.append((f"Artist {i % 17}", f"Track {i}", "1999", genre, " ".join(words)))
    return rows


def songs(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return create_small_dataframe(
        spark, generate_song_rows() if rows is None else rows, CORPUS_SCHEMA
    )


def write_csv_file(
    path: Path, rows: list[tuple], header=CORPUS_COLUMNS, line_end="\n"
) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def copy_metadata(model_dir: Path, target_dir: Path) -> None:
    """Copy a saved model without its weights, labels and trees to simulate corruption."""
    shutil.copytree(
        model_dir, target_dir, ignore=shutil.ignore_patterns("data", "treesMetadata")
    )
