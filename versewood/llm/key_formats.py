"""Structural validation that distinguishes real key material from random bytes."""

from __future__ import annotations

import base64
import binascii
import json
import re

# Several times the size of the largest keys in use: a 16,384-bit RSA key is under 10 kB.
MAX_KEY_BYTES = 1 << 16

# Universal DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# Encoded OID prefixes 1.2.840.113549.1.5 and 1.2.840.113549.1.12, which cover the
# password-based encryption schemes of PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes for each JSON Web Signature algorithm (RFC 7518, 8037, 8812).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}
_RSA_ALGORITHM = re.compile(r"[RP]S(256|384|512)")
_RSA_SIGNATURE_SIZES = range(128, 2049)

Element = tuple[int, "bytes | list[Element]"]


class _MalformedKeyError(ValueError):
    """Raised when the input does not match the format being parsed."""


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring any trailing partial byte."""
    usable_length = len(encoded) - (len(encoded) % 4 == 1)
    try:
        return base64.urlsafe_b64decode(encoded[:usable_length] + "==")
    except binascii.Error:
        return b""


def has_private_key_prefix(prefix: bytes) -> bool:
    """Return whether ``prefix`` (at least 16 bytes) could be the start of a private key."""
    return prefix.startswith((_OPENSSH_MAGIC, bytes([_SEQUENCE])))


def private_key(data: bytes) -> tuple[str, int] | None:
    """Return the format and size of the complete private key at the start of ``data``, if any.

    Public keys and certificates are well-formed but not secret, so they return None.
    """
    if not has_private_key_prefix(data):
        return None
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh", _parse_openssh_key_size(data)
        (_, fields), size = _parse_der_element(data, 0, len(data), _MAX_NESTING)
    except _MalformedKeyError:
        return None
    key_format = _detect_der_key_format(fields)
    return (key_format, size) if key_format else None


def detect_jws_algorithm(header: str, signature: str) -> str | None:
    """Return the algorithm of a compact JSON Web Signature if the signature size is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return None
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str):
        return None
    is_rsa = _RSA_ALGORITHM.fullmatch(algorithm)
    valid_sizes = (
        _RSA_SIGNATURE_SIZES if is_rsa else _SIGNATURE_SIZES.get(algorithm, ())
    )
    return algorithm if len(decode_base64(signature)) in valid_sizes else None


def _parse_der_element(
    data: bytes, start: int, limit: int, max_depth: int
) -> tuple[Element, int]:
    """Return the DER element at ``start`` and its end offset. Nested lengths must sum exactly."""
    if start + 2 > limit or not max_depth:
        raise _MalformedKeyError
    tag = data[start]
    size = data[start + 1]
    offset = start + 2
    if size & 0x80:
        num_length_bytes = size & 0x7F
        if not 1 <= num_length_bytes <= 4:
            raise _MalformedKeyError
        size = int.from_bytes(data[offset : offset + num_length_bytes], "big")
        offset += num_length_bytes
    end = offset + size
    if end > limit:
        raise _MalformedKeyError
    if not tag & _CONSTRUCTED:
        return (tag, data[offset:end]), end
    children = []
    while offset < end:
        child, offset = _parse_der_element(data, offset, end, max_depth - 1)
        children.append(child)
    return (tag, children), end


def _detect_der_key_format(fields: list[Element]) -> str | None:
    """Identify the private key format from its outer sequence's fields (RFC 8017, 5958, 5915)."""
    tags = [tag for tag, _ in fields]
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(fields[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "pkcs8_encrypted"
    if not fields or fields[0] not in ((_INTEGER, b"\0"), (_INTEGER, b"\1")):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "pkcs1_rsa"
    if tags == [_INTEGER] * 6:
        return "dsa"
    if tags[1:3] == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(fields[1]):
        return "pkcs8"
    if (
        tags[1:2] == [_OCTETS]
        and fields[0][1] == b"\1"
        and 20 <= len(fields[1][1]) <= 72
    ):
        return "sec1_ec"
    return None


def _get_algorithm_oid(identifier: Element) -> bytes:
    """Return a sequence's leading OID, or empty bytes if it does not start with one."""
    _, fields = identifier
    return fields[0][1] if fields and fields[0][0] == _OID else b""


def _parse_openssh_key_size(data: bytes) -> int:
    """Return the key's byte size by scanning its cipher, KDF, KDF options, public and private keys."""

    def read_uint32(offset: int) -> int:
        if offset + 4 > len(data):
            raise _MalformedKeyError
        return int.from_bytes(data[offset : offset + 4], "big")

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + read_uint32(offset)
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = read_uint32(offset)
    end = skip_strings(offset + 4, num_keys + 1)
    if not num_keys or end > len(data):
        raise _MalformedKeyError
    return end
