import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from versewood.llm.bpe import TOKENIZER_DIR_ENV_VAR, BpeTokenizer


@pytest.fixture(scope="session")
def tokenizers_for():
    """Return a cached loader of the compiled and reference tokenizers for a vocabulary file."""

    @cache
    def load_tokenizers(vocab_file: str) -> tuple[BpeTokenizer, Tokenizer]:
        return BpeTokenizer.load(vocab_file), Tokenizer.from_file(
            f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{vocab_file}"
        )

    return load_tokenizers
