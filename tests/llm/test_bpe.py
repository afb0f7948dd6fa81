import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from versewood.llm import bpe
from versewood.llm.batches import sizes_to_offsets
from versewood.llm.bpe_automaton import TokenAutomaton

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
_TEXT_FRAGMENTS = [
    *"  abeT1,.\n\t!é×É\xa0\x85\x1ć Σİ語😀<",
    *["'s", "'re", "the", "ing", "<|endoftext|>", "<|startoftext|>"],
]


def apply_merges_in_order(word: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        result = []
        for token in word:
            if result[-1:] == [left] and token == right:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return word


def generate_random_merges(rng: random.Random, num_merges: int):
    vocab, merges = [(0,), (1,), (2,)], []
    while len(merges) < num_merges:
        left, right = (rng.randrange(len(vocab)) for _ in range(2))
        merged_symbols = vocab[left] + vocab[right]
        if len(merged_symbols) <= 6 and merged_symbols not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(merged_symbols)
    return vocab, merges


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, bpe.ID_TYPE).tobytes()


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab, merges = generate_random_merges(rng, seed)
    automaton = TokenAutomaton.compile({0: 0, 1: 1, 2: 2}, merges, len(vocab))

    sizes = [*range(40), 129, 700]
    words = [rng.choices(range(3), [6, 3, 1], k=size) for size in sizes] + [[0] * 333]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = automaton.encode(
        symbols, sizes_to_offsets([len(word) for word in words])
    )
    encoded = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert encoded == [apply_merges_in_order(word, merges) for word in words]

    for first, second in product(set(tokens.tolist()), repeat=2):
        is_valid_pair = apply_merges_in_order(
            [*vocab[first], *vocab[second]], merges
        ) == [first, second]
        assert (
            automaton.has_arcs(automaton.targets[[first]], np.array([second]))[0]
            == is_valid_pair
        )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_tokenizers_library(tokenizers_for, name):
    tokenizer, reference = tokenizers_for(name)
    rng = random.Random(0)
    texts = ["".join(rng.choices(_TEXT_FRAGMENTS, k=size % 40)) for size in range(3000)]
    texts += ["a" * 20_001, "-" * 999, "".join(rng.choices("etaoin", k=20_000))]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode_slice(pa.array(texts)).to_pylist() == list(
        map(as_bytes, expected)
    )

    expected += [rng.choices(range(reference.get_vocab_size()), k=50), list(range(300))]
    decoded = tokenizer.decode_slice(pa.array(map(as_bytes, expected))).to_pylist()
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)


def test_byte_level_round_trip_preserves_edge_case_rows(spark, tokenizers_for):
    tokenizer, _ = tokenizers_for("byte_bpe_50k.json")
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    decoded_df = bpe.encode(docs, tokenizer).select(
        "doc_id", bpe.decode(col("ids"), tokenizer)
    )
    assert_rows_equal(decoded_df, expected)
    assert_rows_equal(bpe.round_trip(docs, tokenizer).drop("ids"), expected)
    assert_rows_equal(bpe.round_trip(create_documents_df(spark, []), tokenizer), [])


def test_load_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(
        Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], VOCABULARIES[1]).read_bytes()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="model, pre-tokenizer"):
        bpe.BpeTokenizer.load("changed.json", str(tmp_path))
