"""Test secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm import jobs
from fleetmart.llm.key_formats import OPENSSH_MAGIC, parse_private_key
from fleetmart.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from fleetmart.llm.spans import redact, span_report
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

RANDOM_BYTES = random.Random(0).randbytes(300)
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, n.to_bytes(n.bit_length() // 8 + 1, "big")) for n in numbers
    )


def encode_ssh_strings(*contents: bytes) -> bytes:
    return b"".join(len(content).to_bytes(4, "big") + content for content in contents)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: object, *parts: bytes) -> str:
    segments = (json.dumps(header).encode(), *parts)
    return ".".join(
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    )


def make_openssh_key(private_section: bytes) -> bytes:
    header = OPENSSH_MAGIC + encode_ssh_strings(b"none", b"none", b"")
    return header + b"\0\0\0\1" + encode_ssh_strings(RANDOM_BYTES[:51], private_section)


P, Q = 2**521 - 1, 2**127 - 1
RSA_KEY = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
RSA_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
PBES2_ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(0x30, integers(0, P * Q + 1, Q, 2, 3, 4)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81")),
    ),
    "pkcs8_key": encode_der(0x30, integers(0), RSA_ALGORITHM, encode_der(4, RSA_KEY)),
    "encrypted_key": encode_der(0x30, PBES2_ALGORITHM, encode_der(4, RANDOM_BYTES)),
    "openssh_key": make_openssh_key(b"samesame" + RANDOM_BYTES[:128]),
}
SIGNED_JWT = make_jwt({"alg": "HS256"}, b'{"sub":"nobody"}', RANDOM_BYTES[:32])
ENCRYPTED_JWT = make_jwt(
    {"alg": "dir", "enc": "A128GCM"}, b"", RANDOM_BYTES[:12], b"x", RANDOM_BYTES[:16]
)


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (s.kind, text[s.start : s.end])
        for s in find_secrets(text)
        if s.origin == "structure"
    ]


def reference_regex_scan(text: str | None) -> tuple:
    rules = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    counts = [sum(span[1] == kind for span in spans) for kind in range(3)]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("line_break", ["", "\n", "\r\n  ", "\\n"])
@pytest.mark.parametrize("encode", [b64, bytes.hex])
def test_detects_exact_key_span_across_encodings_and_line_breaks(
    kind, line_break, encode
):
    encoded_key = line_break.join(textwrap.wrap(encode(KEYS[kind]), 64))
    assert find_validated_secrets(
        f"é🙂 {line_break}{encoded_key}{line_break} and more"
    ) == [(kind, encoded_key)]


@pytest.mark.parametrize(
    "harmless",
    [
        b64(RANDOM_BYTES),
        b64(RSA_KEY[:-9]),
        b64(encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13))),
        b64(encode_der(0x30, RSA_ALGORITHM, encode_der(3, RANDOM_BYTES))),
        b64(make_openssh_key(b"mismatch" + RANDOM_BYTES[:128])),
        b64(b"an ordinary sentence that is encoded for no good reason"),
        make_jwt({"alg": "HS256"}, b"{}", RANDOM_BYTES[:20]),
        make_jwt({"alg": "none"}, b"{}", b""),
        make_jwt({"alg": ["HS256"], "typ": "JWT"}, b"{}", RANDOM_BYTES[:32]),
        "Basic understanding",
    ],
)
def test_structural_validation_rejects_false_positives(harmless):
    assert find_validated_secrets(f"see {harmless}.") == []


def test_detects_jwts_basic_auth_and_base64_wrapped_secrets():
    secrets = [
        ("signed_token", SIGNED_JWT),
        ("encrypted_token", ENCRYPTED_JWT),
        (
            "wrapped_secret",
            b64(b64(f"-----BEGIN-----\n{b64(RSA_KEY)}\n".encode()).encode()),
        ),
        ("basic_login", b64(b"someone:made-up")),
    ]
    assert (
        find_validated_secrets("{}. {}, {}; Basic {}".format(*dict(secrets).values()))
        == secrets
    )


def test_detects_key_after_long_list_of_digests():
    digests = "\n".join(hashlib.sha1(b"%d" % i).hexdigest() for i in range(100_000))
    assert find_validated_secrets(f"{digests}\n{RSA_KEY.hex()}") == [
        ("rsa_key", RSA_KEY.hex())
    ]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 400), st.binary(max_size=4))
@settings(max_examples=500, deadline=None)
def test_parser_handles_corrupted_keys(key, offset, replacement):
    corrupted_key = key[:offset] + replacement + key[offset + 2 :]
    parsed = parse_private_key(corrupted_key)
    assert parsed is None or parsed[1] <= len(corrupted_key)


def test_pattern_scan_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "toKen",
        "api_key",
        "AKIA",
        "ABCD1234",
        "0123abcdef01",
        *"=: '\"é🙂\n",
    ]
    texts = [None, "", "a" * 2_000_000, "token=" * 100_000, "token= " + " " * 500_000]
    texts += [SIGNED_JWT] * 2 + [
        "".join(rng.choices(fragments, k=30)) for _ in range(2000)
    ]
    scanned_df = scan_secrets(make_texts_df(spark, texts))
    report_df = scanned_df.select(
        "doc_id", *span_report(scanned_df["spans"], PATTERN_KINDS)
    )
    expected = [(i, *reference_regex_scan(text)) for i, text in enumerate(texts)]
    assert_same_rows(report_df.drop("spans"), expected)
    assert (
        report_df.filter("doc_id = 5").first().spans
        == f"signed_token:0:{len(SIGNED_JWT)}"
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark):
    texts = [f"é secret={'ab' * 12} and {SIGNED_JWT}!", "clean", None]
    scanned_df = scan_secrets(add_conflicting_columns(make_texts_df(spark, texts)))
    actual = sorted(
        scanned_df.withColumn(
            "text", redact(scanned_df["text"], scanned_df["spans"])
        ).collect()
    )
    assert [row.text for row in actual] == [
        "é [ASSIGN] and [SIGNED_TOKEN]!",
        "clean",
        None,
    ]
    assert_conflicting_columns_preserved(actual)
    assert scan_secrets(make_texts_df(spark, [])).isEmpty()


def test_secret_report_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = [
        (doc["doc_id"], *reference_regex_scan(doc["text"]))
        for doc in read_sample_rows(sample_dir)
    ]
    assert_same_rows(jobs.secret_report(spark, sample_dir).drop("spans"), expected)
