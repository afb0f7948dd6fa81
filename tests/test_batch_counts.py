"""Tests that batched term counting produces the same vectors as MLlib. All texts are synthetic."""

import random

import pytest

from versewood.operators.features import with_term_counts
from versewood.settings import Settings
from versewood.sources.small import create_small_dataframe


def assert_same_counts(df, settings):
    batched_counts, mllib_counts = (
        with_term_counts(df, settings=settings, in_batches=in_batches)
        .orderBy("id")
        .selectExpr("to_json(struct(id, term_counts))")
        .collect()
        for in_batches in (True, False)
    )
    assert batched_counts == mllib_counts


@pytest.mark.parametrize(
    "settings",
    [
        Settings(),
        Settings(num_buckets=7, stop_words=("K", "über")),
        Settings(num_buckets=(1 << 31) - 1, stop_words=()),
        Settings(token_pattern=r"[\p{L}']+"),
    ],
)
def test_counts_match_mllib_for_edge_case_texts(spark, settings):
    rng = random.Random(3)
    fragments = [*"aZ_09 \n\t\0'-é夜🎵Kİß", "The", " the ", "Love"]
    texts = [None, "", " ", "the", "x" * 5000, "la " * 800_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    assert_same_counts(
        create_small_dataframe(spark, enumerate(texts), "id int, lyrics string"),
        settings,
    )


def test_counts_match_mllib_across_unicode_code_points(spark):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "q".join(chars[start : start + 500]) for start in range(0, len(chars), 500)
    ]
    assert_same_counts(
        create_small_dataframe(spark, enumerate(texts), "id int, lyrics string"),
        Settings(),
    )


# The last case is intentionally invalid UTF-8.
@pytest.mark.parametrize(
    "texts", [[], [None, b""], [b"lo\xffve \xe2\x84song\xc4", b"\xb0x"]]
)
def test_counts_match_mllib_with_no_terms_or_invalid_utf8(spark, texts):
    df = create_small_dataframe(
        spark, enumerate(texts), "id int, lyrics binary"
    ).coalesce(1)
    assert_same_counts(df, Settings())
