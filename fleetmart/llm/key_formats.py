"""Detect private keys by parsing their binary encodings.

Every declared length must fit exactly within its enclosing structure, so random bytes,
truncated keys, public keys and certificates never match.
"""

import math

OPENSSH_MAGIC = b"openssh-key-v1\0"

_MAX_LENGTH_BYTES = 3

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes for password-based encryption (PKCS #5 and #12) and for PKCS #7.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")


def max_key_length(header: bytes) -> float:
    """Return the maximum byte length of a key with this header, or 0 if it cannot start a key."""
    if header.startswith(OPENSSH_MAGIC):
        return math.inf
    if header[0] != _SEQUENCE or header[1] > 0x80 + _MAX_LENGTH_BYTES:
        return 0
    return sum(_der_header(header, 0))


def parse_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of the private key at the start of ``data``, or None."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return "openssh_key", _openssh_length(data)
        tag, body, length = _der_element(data, 0)
        kind = _der_key_kind(body) if tag == _SEQUENCE else None
    except (ValueError, IndexError):
        return None
    return (kind, length) if kind else None


def _der_key_kind(body: bytes) -> str | None:
    tags, values = zip(*_der_elements(body))
    version = _decode_uint(values[0]) if tags[0] == _INTEGER else None
    if version in (0, 1) and tags[:9] == (_INTEGER,) * 9:
        modulus = _decode_uint(values[1])
        prime_product = _decode_uint(values[4]) * _decode_uint(values[5])
        return "rsa_key" if prime_product > 1 and modulus % prime_product == 0 else None
    if version == 0 and tags == (_INTEGER,) * 6:
        modulus = _decode_uint(values[1])
        order = _decode_uint(values[2])
        return "dsa_key" if order > 1 and modulus % order == 1 else None
    if version == 1 and tags[1] == _OCTETS and all(tag >> 4 == 0xA for tag in tags[2:]):
        return "ec_key" if 20 <= len(values[1]) <= 72 else None
    if version in (0, 1) and tags[1:3] == (_SEQUENCE, _OCTETS):
        return (
            "pkcs8_key"
            if _algorithm_oid(values[1]) and len(_der_elements(values[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS) and _algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    if (
        version == 3
        and tags[1] == _SEQUENCE
        and _algorithm_oid(values[1]).startswith(_PKCS7_OID_PREFIX)
    ):
        return "key_store"
    return None


def _algorithm_oid(body: bytes) -> bytes:
    tag, oid = _der_elements(body)[0]
    return oid if tag == _OBJECT_ID else b""


def _der_elements(body: bytes) -> list[tuple[int, bytes]]:
    """Parse ``body`` into (tag, content) pairs. The elements must consume it exactly."""
    elements, offset = [], 0
    while offset < len(body):
        tag, content, offset = _der_element(body, offset)
        elements.append((tag, content))
    return elements


def _der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    return data[offset], *_read_bytes(data, *_der_header(data, offset))


def _der_header(data: bytes, offset: int) -> tuple[int, int]:
    """Return the start offset and length of a DER element's content."""
    if data[offset + 1] < 0x80:
        return offset + 2, data[offset + 1]
    length_bytes, start = _read_bytes(data, offset + 2, data[offset + 1] - 0x80)
    return start, _decode_uint(length_bytes)


def _openssh_length(data: bytes) -> int:
    def read_string(offset: int) -> tuple[bytes, int]:
        length_bytes, offset = _read_bytes(data, offset, 4)
        return _read_bytes(data, offset, _decode_uint(length_bytes))

    cipher, offset = read_string(len(OPENSSH_MAGIC))
    _kdf_name, offset = read_string(offset)
    _kdf_options, offset = read_string(offset)
    key_count_bytes, offset = _read_bytes(data, offset, 4)
    for _ in range(_decode_uint(key_count_bytes)):
        _public_key, offset = read_string(offset)
    private_section, offset = read_string(offset)
    checkints_ok = cipher != b"none" or private_section[:4] == private_section[4:8]
    if not (
        _decode_uint(key_count_bytes)
        and private_section
        and len(private_section) % 8 == 0
        and checkints_ok
    ):
        raise ValueError("not a private section")
    return offset


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(data):
        raise ValueError("a length runs past the end")
    return data[offset : offset + length], offset + length


def _decode_uint(data: bytes) -> int:
    return int.from_bytes(data, "big")
