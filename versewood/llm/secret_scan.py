"""Secret detection and redaction.

Three base patterns flag anything that looks like a credential. In addition, base64 and hex strings
are decoded as candidates and reported only if they parse as a private key or a signed token.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from versewood.llm import key_formats
from versewood.llm.batches import map_slices, text_or_empty

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Base kind -> (pattern that captures the secret in group 1, minimum secret length).
_BASE_PATTERNS = {
    "assign": (re.compile(rf"{_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Matches every text that contains a secret. Runs in linear time and lets most texts skip the full scan.
_PREFILTER_PATTERN = rf"{_ASSIGNMENT}|AKIA|[A-Za-z0-9+/_-]{{24}}"

_TOKEN = re.compile(r"(?<![\w-])(?=([\w-]{15,})\.[\w-]*\.([\w-]{43,}))", re.ASCII)

# A literal or JSON-escaped line break inside an encoded key, including any indentation.
_LINE_WRAP = r"(?:\s|\\[rn])+"
_PEM_HEADER = re.compile(rf"-----BEGIN [A-Z ]+-----(?:{_LINE_WRAP})?\Z")
_PEM_FOOTER = re.compile(
    rf"(?:(?:{_LINE_WRAP})?=){{0,2}}(?:{_LINE_WRAP})?-----END [A-Z ]+-----|={{0,2}}"
)
_PEM_SEARCH_CHARS = 120


class _Encoding(NamedTuple):
    """A binary-to-text encoding such as base64 or hex."""

    digit: str
    bits_per_digit: int
    decode: Callable[[str], bytes]


_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/]", 6, key_formats.decode_base64),
    _Encoding("[A-Za-z0-9_-]", 6, key_formats.decode_base64),
    _Encoding(
        "[0-9A-Fa-f]", 4, lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2])
    ),
)


class Span(NamedTuple):
    """The location of a finding, as code point offsets with an exclusive end.

    The secret itself begins at ``secret_start``, which is after the name in an assignment.
    ``format`` is the key format or signing algorithm of a confirmed finding.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    format: str | None = None


_SPANS_TYPE = (
    "array<struct<kind string, start long, end long, secret_start long, format string>>"
)
_SPAN_FIELD_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a :class:`Span` list sorted by start, then ``KINDS`` order.

    Each row is scanned independently and in full, even if its id is null or duplicated; there is
    no shuffle. Null or empty text has no spans, and empty input returns no rows. Spans of
    different kinds may overlap.
    """
    spans = map_slices(_scan_slice, text_or_empty(), _SPANS_TYPE)
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, merging overlapping secrets.

    All rows are returned. Null text stays null, and other columns are unchanged.
    """

    def redact_slice(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row_index, text, spans in _iter_findings(texts):
            redacted[row_index] = _redact(text, spans, placeholder)
        return pa.array(redacted, pa.string())

    redacted = map_slices(redact_slice, text_or_empty(), "string")
    return docs.withColumn("text", coalesce(redacted, col("text")))


def scan(text: str) -> list[Span]:
    """Scan a single text for secrets and return the sorted spans."""
    spans = {
        *_find_base_spans(text),
        *_find_private_keys(text),
        *_find_signed_tokens(text),
    }
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _iter_findings(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ):
        text = texts[row_index].as_py()
        if spans := scan(text):
            yield row_index, text, spans


def _scan_slice(texts: pa.Array) -> pa.Array:
    spans_by_row = [[]] * len(texts)
    for row_index, _, spans in _iter_findings(texts):
        spans_by_row[row_index] = spans
    return pa.array(
        spans_by_row, pa.list_(pa.struct(zip(Span._fields, _SPAN_FIELD_TYPES)))
    )


def _find_base_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, match.start(), match.end(), match.start(1))


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in _TOKEN.finditer(text):
        if algorithm := key_formats.detect_jws_algorithm(match[1], match[2]):
            yield Span(
                "signed_token", match.start(), match.end(2), match.start(), algorithm
            )


def _find_private_keys(text: str) -> Iterator[Span]:
    """Find private keys in encoded blocks whose first line has at least 32 characters."""
    for encoding in _ENCODINGS:
        line_pattern = rf"(?!(?<=\\)[rn]){encoding.digit}"
        for block in re.finditer(
            rf"{line_pattern}{{32,}}(?:{_LINE_WRAP}{line_pattern}+)*", text
        ):
            lines = list(re.compile(f"{line_pattern}+").finditer(text, *block.span()))
            yield from _find_keys_in_block(text, lines, encoding)


def _find_keys_in_block(
    text: str, lines: list[re.Match], encoding: _Encoding
) -> Iterator[Span]:
    """Try to parse a key starting at each line, using the key's length fields to find its end."""
    encoded = "".join(line[0] for line in lines)
    offsets = [0, *accumulate(len(line[0]) for line in lines)]
    for line, offset in zip(lines, offsets):
        if not key_formats.has_private_key_prefix(
            encoding.decode(encoded[offset : offset + 32])
        ):
            continue
        max_chars = 8 * key_formats.MAX_KEY_BYTES // encoding.bits_per_digit
        if key := key_formats.private_key(
            encoding.decode(encoded[offset : offset + max_chars])
        ):
            key_format, n_bytes = key
            end_offset = offset - (-8 * n_bytes // encoding.bits_per_digit)
            last_index = bisect_left(offsets, end_offset) - 1
            end = _PEM_FOOTER.match(
                text, lines[last_index].start() + end_offset - offsets[last_index]
            ).end()
            header = _PEM_HEADER.search(
                text, max(line.start() - _PEM_SEARCH_CHARS, 0), line.start()
            )
            start = (header or line).start()
            yield Span("private_key", start, end, start, key_format)


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
