import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    generate_duplicate_rows,
    create_partitioned_documents_df,
)
from versewood.llm.exact_dedup import (
    IndexSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
)

NEAR_DUPLICATE_TEXTS = ["é", "é", "É", "é ", "é\n"]
SKEWED_ROWS = [
    (n, generate_prose("hot" if n % 3 == 0 else n % 400, 20)) for n in range(1500)
]
SMALL_BUCKET_SETTINGS = IndexSettings(bucket_bytes=16_000)


def find_duplicates_brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), not rank, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, capsys):
    rows = EDGE_CASE_ROWS + list(enumerate(NEAR_DUPLICATE_TEXTS * 2))
    result_df = find_exact_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(result_df, list(find_duplicates_brute_force(rows)))
    result_df.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)


def test_hash_directory_doubles_and_hot_key_is_spread_across_owners(spark, tmp_path):
    result_df = find_exact_duplicates(
        create_documents_df(spark, SKEWED_ROWS),
        f"{tmp_path}/index",
        SMALL_BUCKET_SETTINGS,
    )
    assert_rows_equal(result_df, list(find_duplicates_brute_force(SKEWED_ROWS)))

    directory = spark.read.parquet(f"{tmp_path}/index/directory").collect()
    depths = {entry.local_depth for entry in directory}
    assert len(depths) > 1 and sorted(entry.slot for entry in directory) == list(
        range(2 ** max(depths))
    )
    owner_counts_df = (
        spark.read.parquet(f"{tmp_path}/index/pages").groupBy("owner").count()
    )
    assert owner_counts_df.agg(F.max("count")).first()[0] < 250


def test_duplicates_with_same_or_null_id_are_spread_across_owners(spark, tmp_path):
    rows = generate_duplicate_rows(3000)
    result_df = find_exact_duplicates(
        create_partitioned_documents_df(spark, rows, 16),
        f"{tmp_path}/index",
        SMALL_BUCKET_SETTINGS,
    )
    assert_rows_equal(result_df, list(find_duplicates_brute_force(rows)))
    owner_counts_df = (
        spark.read.parquet(f"{tmp_path}/index/pages").groupBy("owner", "key").count()
    )
    assert owner_counts_df.agg(F.max("count")).first()[0] < 250


@pytest.mark.parametrize("key_bits", [1, 5])
def test_hash_collisions_are_resolved_by_comparing_bytes(spark, key_bits):
    settings = IndexSettings(SMALL_BUCKET_SETTINGS.bucket_bytes, key_bits)
    result_df = find_exact_duplicates(
        create_documents_df(spark, SKEWED_ROWS), settings=settings
    )
    assert_rows_equal(result_df, list(find_duplicates_brute_force(SKEWED_ROWS)))


def test_drop_exact_duplicates_preserves_all_columns(spark):
    rows = [*SKEWED_ROWS, *EDGE_CASE_ROWS[:-1], (9999, None)]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs, settings=SMALL_BUCKET_SETTINGS)
    texts = {
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest()): text
        for doc_id, text in rows
    }
    expected = [
        (doc_id, texts[doc_id, digest])
        for doc_id, _, _, is_kept, digest in find_duplicates_brute_force(rows)
        if is_kept
    ]
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_exact_duplicates(create_documents_df(spark, [])), [])
