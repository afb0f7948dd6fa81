"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from versewood.sources.small import create_small_dataframe

_SYLLABLES = "an be co de en fi ga ho in la me no or pa re si te un va wo".split()
_FUNCTION_WORDS = "the of and to a in is it".split()

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "key content owner link slot pages kept keep_id group_size node bucket label salt bytes row "
    "counts n_words score spans ids result piece length rank tie chunk tokens trains worst payload "
    "copy first_id offset file"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: object, num_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(str(seed))
    sentences = []
    while num_words > 0:
        sentence_length = min(rng.randint(5, 14), num_words)
        sentence = (
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(sentence_length)
        )
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= sentence_length
    return "".join(sentences).strip()


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [words[index], new_word], []]
        )
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose corrupted with one of three noise patterns."""
    words = generate_prose(f"junk {seed}").split()
    noisy_variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
    )
    return " ".join(noisy_variants[seed % 3])


LONG_TEXT = generate_prose("long", 400_000)

# Nulls, empty and blank texts, duplicate rows and ids, non-Latin scripts, and one 2 MB text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, generate_prose("no id")),
    (9004, generate_prose("twice")),
    (9004, generate_prose("twice")),
    (9004, generate_prose("same id")),
    (-9005, "ΣΑΣ İß 日本語 😀 \x00 é"),
    (9006, LONG_TEXT),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def generate_duplicate_rows(num_rows: int) -> list[tuple[int | None, str]]:
    """Generate rows where a third are identical and another third share a text and a null id."""
    duplicates = (7, generate_prose("one row", 20)), (None, generate_prose("no id", 20))
    return [
        duplicates[n % 3] if n % 3 < 2 else (100 + n, generate_prose(n, 20))
        for n in range(num_rows)
    ]


def create_partitioned_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int
) -> DataFrame:
    """Like :func:`create_documents_df`, but evenly repartitioned into ``num_partitions``."""
    return create_documents_df(spark, rows).repartition(num_partitions)


def track_max_group_sizes(monkeypatch, module, tracked_key: str) -> list[int]:
    """Record the largest salted group's row count whenever ``module`` groups by ``tracked_key``."""
    max_group_sizes = []
    with_group_totals = module.with_group_totals

    def with_group_totals_spy(df, key, *args, **kwargs):
        result_df = with_group_totals(df, key, *args, **kwargs)
        if key == tracked_key:
            max_group_sizes.append(
                result_df.groupBy(key, "salt").count().agg(F.max("count")).first()[0]
            )
        return result_df

    monkeypatch.setattr(module, "with_group_totals", with_group_totals_spy)
    return max_group_sizes


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")
