"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
)
from versewood.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets, scan

_SECRET_PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]
_TEXT_FRAGMENTS = st.sampled_from(
    [
        "Token",
        "api_KEY",
        "ſecret",
        " : ",
        "abc",
        "0123456789ab",
        "AKIA",
        "ZZZZZZZZ",
        *"='😀 ",
    ]
)


def find_base_spans_brute_force(text):
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(_SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (BASE_KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)
    ]


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    encoded_length = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + encoded_length + body


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_pem(data: bytes, line_end: str = "\n") -> str:
    lines = textwrap.wrap(base64.b64encode(data).decode(), 64)
    return line_end.join(
        ["-----BEGIN MADE UP KEY-----", *lines, "-----END MADE UP KEY-----"]
    )


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple]:
    return [
        (span.format, text[span.start : span.end])
        for span in scan(text)
        if span.kind not in BASE_KINDS
    ]


_ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
PRIVATE_KEYS = {
    "pkcs1_rsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(60 + n)) for n in range(8)),
    ),
    "dsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(40 + n)) for n in range(5)),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        _ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "pkcs8_encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(64)),
    ),
    "sec1_ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(0x06, random_bytes(8))),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}
NON_SECRETS = {
    "random bytes": b"\x30" + random_bytes(300),
    "public key": encode_der(0x30, _ALGORITHM, encode_der(3, random_bytes(33))),
    "cut off": PRIVATE_KEYS["pkcs1_rsa"][:-40],
    "wrong inner length": PRIVATE_KEYS["pkcs8"].replace(b"\x04\x22", b"\x04\x23"),
    "cut off ssh": PRIVATE_KEYS["openssh"][:-40],
}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(_TEXT_FRAGMENTS, max_size=30).map("".join))
def test_base_spans_match_brute_force(text):
    assert [span[:3] for span in scan(text)] == find_base_spans_brute_force(text)


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_detects_exact_private_key_span_in_every_encoding(name):
    key = PRIVATE_KEYS[name]
    for encoded_key in (
        encode_pem(key),
        encode_pem(key, "\r\n    "),
        encode_pem(key, "\\n"),
        base64.b64encode(key).decode(),
        base64.urlsafe_b64encode(key).decode().rstrip("="),
        key.hex(),
        key.hex().upper(),
    ):
        assert find_validated_secrets(f"😀 here: {encoded_key} and more words") == [
            (name, encoded_key)
        ]


@pytest.mark.parametrize("name", NON_SECRETS)
def test_private_key_validation_rejects_false_positives(name):
    assert (
        find_validated_secrets(
            f"{encode_pem(NON_SECRETS[name])} {NON_SECRETS[name].hex().upper()}."
        )
        == []
    )


def test_jwt_requires_valid_header_and_matching_signature_length():
    for algorithm, signature_bytes in (("HS256", 32), ("ES384", 96), ("RS256", 256)):
        token = make_jwt({"alg": algorithm, "typ": "JWT"}, signature_bytes)
        assert find_validated_secrets(f"a.b.{token}. Next") == [(algorithm, token)]
    for header, signature_bytes in (
        ({"alg": "HS256"}, 33),
        ({"alg": ["x"] * 5}, 32),
        (["no object"] * 2, 32),
    ):
        assert find_validated_secrets(make_jwt(header, signature_bytes)) == []


def test_scan_covers_full_text_and_handles_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} passwd=made-up"),
        (2, encode_pem(PRIVATE_KEYS["dsa"])),
    ]
    start = len(LONG_TEXT) + 1
    findings = find_secrets(create_documents_df(spark, rows)).collect()
    assert_rows_equal(
        [(row.doc_id, [tuple(span) for span in row.spans]) for row in findings],
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
        + [(1, [("assign", start, start + 14, start + 7, None)])]
        + [(2, [("private_key", 0, len(rows[-1][1]), 0, "dsa")])],
    )
    assert_rows_equal(find_secrets(create_documents_df(spark, [])), [])


def test_redaction_replaces_all_secrets_and_preserves_other_text(spark):
    text = f'é token = "{"ab12" * 10}", AKIA{"Z" * 16} {encode_pem(PRIVATE_KEYS["openssh"])} secret: tiny'
    redacted = 'é token = "[REDACTED]", [REDACTED] [REDACTED] secret: tiny'
    result_df = redact_secrets(create_documents_df(spark, [(1, text), *EDGE_CASE_ROWS]))
    assert_rows_equal(
        result_df,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in [(1, redacted), *EDGE_CASE_ROWS]],
    )
    assert scan(redacted) == []
