import hashlib
import math
from collections import Counter

from tests.comparison import assert_rows_equal, fetch_sql_rows
from versewood.operators import sampling
from versewood.plans.corpus import random_split
from versewood.sources.small import create_small_dataframe


def test_random_split_is_complete_deterministic_and_roughly_80_20(spark, sample_dir):
    split = random_split(spark, sample_dir).collect()
    catalog = fetch_sql_rows(sample_dir, "SELECT song_id, genre FROM catalog_songs")
    assert_rows_equal([row[:2] for row in split], catalog)
    assert_rows_equal(random_split(spark, sample_dir), split)
    assert {row.side for row in split} == {"train", "test"}

    genres = {genre for _, genre in catalog}
    groups = [split] + [
        [row for row in split if row.genre == genre] for genre in genres
    ]
    for group in (group for group in groups if len(group) >= 100):
        test_count = sum(row.side == "test" for row in group)
        assert abs(test_count - 0.2 * len(group)) <= 2 * math.sqrt(len(group))


def test_random_split_assigns_duplicate_rows_independently(spark):
    duplicates_df = create_small_dataframe(spark, [("same",)] * 2000, "lyrics string")
    assert (
        0.16
        < sampling.count_split_sizes(sampling.with_random_split(duplicates_df))
        .first()
        .test_share
        < 0.24
    )


def test_random_split_depends_on_seed_but_not_order_or_partitioning(spark):
    rows = [(f"song {n % 70}",) for n in range(200)]
    split = sampling.with_random_split(
        create_small_dataframe(spark, rows, "lyrics string")
    ).collect()
    shuffled_df = create_small_dataframe(
        spark, rows[::-1], "lyrics string"
    ).repartition(19)
    assert_rows_equal(sampling.with_random_split(shuffled_df), split)
    assert Counter(
        sampling.with_random_split(shuffled_df, seed=1).collect()
    ) != Counter(split)


def test_keyed_split_is_determined_by_key_hash(spark):
    def expected_split(key):
        digest = hashlib.md5(f"7:{key or ''}".encode()).hexdigest()
        return "train" if int(digest[:8], 16) % 100 < 60 else "test"

    keys = [None, "", " ", "forró 🎸", *(f"key {n}" for n in range(50))] * 2
    split = sampling.with_keyed_split(
        create_small_dataframe(spark, zip(keys), "key string"), "key", 60, seed=7
    )
    assert_rows_equal(split, [(key, expected_split(key)) for key in keys])


def test_sample_has_exact_size_and_no_partition_bias(spark):
    df = spark.range(0, 50_000, numPartitions=5).union(
        spark.range(50_000, 100_000, 1, 5)
    )
    sampled_ids = [
        row.id for row in sampling.sample_fixed_size(df, 2000, 100_000).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == 2000
    assert all(
        140 < count < 260
        for count in Counter(n // 10_000 for n in sampled_ids).values()
    )
    assert len({n % 50_000 for n in sampled_ids}) > 1900


def test_sample_larger_than_population_returns_all_rows(spark):
    assert sampling.sample_fixed_size(spark.range(10), 2000, 10).count() == 10
