"""BPE encoding and decoding using vocabulary files from the tokenizers library.

That library only handles normalisation and pre-tokenization; :mod:`bpe_automaton` applies the
merges. Token ids are stored in a binary column as little-endian uint32 values, which training data
loaders can memory-map and Spark can measure, slice and hash without unpacking.
"""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from versewood.llm.batches import (
    to_binary_array,
    flatten_string_array,
    sizes_to_offsets,
    map_slices,
    concat_ranges,
    to_struct_array,
    text_or_empty,
)
from versewood.llm.bpe_automaton import WORD_END, TokenAutomaton

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

# Larger than the default because each distinct word is encoded once per slice.
SLICE_BYTES = 4 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)

# The only split pattern, besides the byte-level default, known to be safe for fragmenting texts.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Most fragments match this pattern. A match is a single word in every Unicode version.
_PLAIN_FRAGMENT = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class _PreTokenizer:
    """Normalises texts and splits them into words for BPE."""

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    special_ids: dict[str, int]

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into fragments, and return the fragments and each text's offset into them.

        Splits occur before a space followed by a non-whitespace character, or after a run of
        letters, so they never fall inside a word or special token. Fragments repeat often, and each
        distinct fragment is pre-tokenized and encoded only once per slice.
        """
        data, offsets = flatten_string_array(texts)
        special_token_bytes = set("".join(self.special_ids).encode())
        letters = set(string.ascii_letters.encode())
        # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
        word_start_bytes = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}
        word_start_bytes -= {token.encode()[0] for token in self.special_ids}
        delimiters = set(b" \n,.") - special_token_bytes

        inner = data[1:-1]
        positions = (
            np.flatnonzero(np.logical_or.reduce([inner == byte for byte in delimiters]))
            + 1
        )
        starts_word = (data[positions] == ord(" ")) & _build_byte_mask(
            word_start_bytes
        )[data[positions + 1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            positions[starts_word | _build_byte_mask(letters)[data[positions - 1]]]
        ] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def words(self, fragment: str) -> list[bytes | int]:
        """Pre-tokenize any fragment, returning words as bytes and special tokens as ids."""
        words = []
        for part in self._special_token.split(fragment):
            if part in self.special_ids:
                words.append(self.special_ids[part])
                continue
            normalized = (
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
            words += [
                _as_bytes(word)
                for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return words

    @cached_property
    def _special_token(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def plain_words(self, fragments: pa.Array) -> pa.Array:
        """Apply a vectorised equivalent of :meth:`words` to plain (single-word) fragments."""
        (probe,) = self.words(" A")
        words = fragments if probe.startswith(b" ") else pc.ascii_ltrim(fragments, " ")
        return words if probe.endswith(b"A") else pc.utf8_lower(words)


@dataclass(frozen=True)
class BpeTokenizer:
    """A compiled BPE tokenizer. ``labels`` maps each token id to its decoded bytes."""

    splitter: _PreTokenizer
    automaton: TokenAutomaton
    marks_word_ends: bool
    labels: pa.Array
    separator: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> BpeTokenizer:
        """Load and compile a byte-level BPE file from ``folder`` (default: ``$TOKENIZER_DIR``).

        The file is read on the driver. Options that would produce different ids from the
        tokenizers library are rejected. Truncation and padding are not applied.
        """
        content = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
            "utf-8"
        )
        config = json.loads(content)
        _require_supported(config)
        hf_tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        special_ids = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }

        byte_to_char = {byte: chr(code) for code, byte in _CHAR_TO_BYTE.items()}
        base_tokens = {byte: vocab[char] for byte, char in byte_to_char.items()}
        if suffix:
            base_tokens |= {
                WORD_END + byte: vocab[char + suffix]
                for byte, char in byte_to_char.items()
            }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        to_bytes, separator = (
            (_as_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        labels = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        return cls(
            _PreTokenizer(
                hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer, special_ids
            ),
            TokenAutomaton.compile(base_tokens, merges, len(labels)),
            bool(suffix),
            labels,
            separator,
        )

    def encode_slice(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        fragments, text_offsets = self.splitter.fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids, starts, sizes = self._encode_fragments(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy()
        sizes = sizes[dict_indices]
        all_ids = ids[concat_ranges(starts[dict_indices], sizes)]
        return to_binary_array(all_ids, sizes_to_offsets(sizes)[text_offsets])

    def decode_slice(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, offsets = flatten_string_array(ids)
        token_bytes = self.labels.take(data.view(ID_TYPE))
        token_lists = pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, token_bytes)
        joined = pc.binary_join(token_lists, self.separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_fragments(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each fragment's start offset and token count."""
        is_plain = np.asarray(pc.match_substring_regex(fragments, _PLAIN_FRAGMENT))
        plain_ids, plain_offsets = self._encode_words(
            self.splitter.plain_words(fragments.filter(is_plain))
        )

        word_lists = [
            self.splitter.words(fragment)
            for fragment in fragments.filter(~is_plain).to_pylist()
        ]
        words = [word for words in word_lists for word in words]
        special_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in special_ids:
            words[index] = (
                b"?"  # One byte encodes to one token, a placeholder for the special id.
            )
        other_ids, word_offsets = self._encode_words(pa.array(words, pa.binary()))
        other_ids[word_offsets[list(special_ids)]] = list(special_ids.values())
        other_offsets = (
            len(plain_ids)
            + word_offsets[sizes_to_offsets([len(words) for words in word_lists])]
        )

        starts, sizes = np.empty((2, len(fragments)), np.int64)
        starts[is_plain], sizes[is_plain] = plain_offsets[:-1], np.diff(plain_offsets)
        starts[~is_plain], sizes[~is_plain] = other_offsets[:-1], np.diff(other_offsets)
        return np.concatenate([plain_ids, other_ids]).astype(ID_TYPE), starts, sizes

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_string_array(words)
        symbols = data.astype(np.int16)
        if self.marks_word_ends:
            symbols[offsets[1:] - 1] += WORD_END
        return self.automaton.encode(symbols, offsets)


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, adding no extra tokens.

    Rows are encoded independently with no shuffle, even if ``doc_id`` is null or duplicated. Null
    or empty text produces no ids, and empty input produces no rows. A special token string in the
    text is encoded as that token, matching the tokenizers library.
    """
    ids = map_slices(tokenizer.encode_slice, text_or_empty(), "binary", SLICE_BYTES)
    return docs.select("doc_id", ids.alias("ids"))


def decode(ids: Column, tokenizer: BpeTokenizer) -> Column:
    """Decode ``ids`` to text. Null becomes an empty string; an out-of-vocabulary id fails."""
    return map_slices(tokenizer.decode_slice, coalesce(ids, lit(b"")), "string")


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return the output of :func:`encode` plus a ``decoded`` text column, using a single UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_slice(texts)
        return to_struct_array(ids=ids, decoded=tokenizer.decode_slice(ids))

    result = map_slices(
        encode_and_decode, text_or_empty(), "ids binary, decoded string", SLICE_BYTES
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def token_count(ids: Column) -> Column:
    """Return the number of tokens in each row of a packed token id column."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def _as_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _build_byte_mask(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _require_supported(config: dict) -> None:
    def get_steps(component: str, key: str) -> list[dict]:
        return (config[component] or {key: []}).get(key, [config[component]])

    def is_fragment_safe(step: dict) -> bool:
        """Return whether applying the step per fragment matches applying it to the full text."""
        match step:
            case {"type": "NFC" | "Lowercase"} | {
                "type": "ByteLevel",
                "add_prefix_space": False,
            }:
                return True
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                return pre_tokenizers[0]["type"] == "Split"
            case {"type": "Split", "behavior": "Removed", "invert": True}:
                return step["pattern"] == {"Regex": _WORD_PATTERN}
        return False

    model = config["model"]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    layout = [(step["type"], step.get("use_regex")) for step in pre_tokenizers]
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "pre-tokenizer": layout
        in ([("ByteLevel", True)], [("Split", None), ("ByteLevel", False)])
        and all(
            map(
                is_fragment_safe,
                pre_tokenizers + get_steps("normalizer", "normalizers"),
            )
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added tokens": not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"This tokenizer has unsupported options in: {', '.join(unsupported)}"
        )
