import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_prose
from versewood.llm import packing
from versewood.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from versewood.llm.packing_plan import PackingPattern, plan_sequences
from versewood.sources.small import create_small_dataframe


def split_documents_brute_force(tokenizer, rows, capacity: int, end_id: int):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        end_offsets = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_valid_sequences(packed_chunks, capacity: int) -> int:
    """Count sequences, asserting that ids and offsets are contiguous and none exceeds capacity."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 5) | st.just(10**12)))
def test_plan_uses_each_chunk_once_within_capacity(counts):
    used_counts = Counter()
    for lengths, num_sequences in plan_sequences(counts, 30):
        assert sum(lengths) <= 30 and num_sequences > 0
        for length in lengths:
            used_counts[length] += num_sequences
    assert used_counts == +Counter(counts)


def test_exact_complements_beat_plain_best_fit():
    """Best-fit packing would combine the two length-4 chunks and need a third sequence."""
    assert plan_sequences({4: 2, 3: 4}, 10) == [PackingPattern((4, 3, 3), 2)]
    assert plan_sequences({11: 7, 4: 7, 3: 7, 2: 7, 8: 1}, 20)[0] == PackingPattern(
        (11, 4, 3, 2), 7
    )


def test_long_chunk_without_complement_falls_back_to_best_fit():
    assert sum(n for _, n in plan_sequences({600: 3, 400: 1, 312: 2}, 1024)) == 3


def test_plan_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        plan_sequences({11: 1}, 10)


def test_edge_case_rows_are_chunked_packed_and_assembled_without_token_loss(
    spark, tokenizers_for
):
    tokenizer, reference = tokenizers_for("byte_bpe_50k.json")
    rows = [(n, generate_prose(n, n % 90)) for n in range(300)] + EDGE_CASE_ROWS
    rows += [(-size, " a" * size) for size in (126, 127, 128, 255)]
    expected = list(split_documents_brute_force(reference, rows, 128, end_id=2))
    packed_df = pack_chunks(
        chunk_documents(create_documents_df(spark, rows), tokenizer, 128, end_id=2), 128
    )
    chunks = packed_df.collect()
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 128)
    assert count_valid_sequences(chunks, 128) <= min_sequences + 1

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_packing_skewed_lengths_is_independent_of_row_order_and_column_names(spark):
    rng = random.Random(0)
    rows = [(n // 2, 7 if n % 3 else rng.randint(1, 20)) for n in range(6000)]

    def pack_rows(input_rows):
        chunks_df = create_small_dataframe(spark, input_rows, "rank long, length long")
        conflicting_columns = {
            name: lit(name) for name in ("tie", "salt", "sequences", "offset")
        }
        return pack_chunks(chunks_df.withColumns(conflicting_columns), 20).collect()

    baseline = pack_rows(rows)
    count_valid_sequences(baseline, 20)
    assert_rows_equal([chunk[:2] for chunk in baseline], rows)
    assert_rows_equal(pack_rows(rows[::-1]), baseline)


def test_duplicate_chunks_are_ranked_in_groups_regardless_of_partitioning(
    spark, monkeypatch
):
    rows = [(n, 1 + n % 20) if n % 30 == 0 else (None, 7) for n in range(3000)]
    chunks_df = create_small_dataframe(spark, rows, "origin long, length long")
    ranked_row_counts = []
    with_rank_in_group = packing.with_rank_in_group

    def with_rank_in_group_spy(groups_df, *args, **kwargs):
        ranked_row_counts.append(groups_df.count())
        return with_rank_in_group(groups_df, *args, **kwargs)

    monkeypatch.setattr(packing, "with_rank_in_group", with_rank_in_group_spy)
    single_partition_rows, multi_partition_rows = (
        pack_chunks(chunks_df.repartition(num_partitions), 20).collect()
        for num_partitions in (1, 9)
    )
    count_valid_sequences(multi_partition_rows, 20)
    assert_rows_equal([chunk[:2] for chunk in multi_partition_rows], rows)
    assert_rows_equal(single_partition_rows, multi_partition_rows)
    assert ranked_row_counts == [100 + 1, 100 + 9]


def test_empty_input_returns_no_rows(spark, tokenizers_for):
    tokenizer, _ = tokenizers_for("byte_bpe_50k.json")
    assert_rows_equal(
        pack_chunks(
            chunk_documents(create_documents_df(spark, []), tokenizer, 128, 2), 128
        ),
        [],
    )
