"""Secret detection with regex patterns and structural validation.

Patterns detect assignments to credential-like names, access key ids and long hexadecimal strings.
Anything else that looks encoded is only a candidate. It is decoded and reported only if it parses
as a private key, a signed or encrypted token, Basic auth credentials, or text with a nested secret.
"""

import base64
import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.llm.batches import with_text_columns
from fleetmart.llm.key_formats import max_key_length, parse_private_key
from fleetmart.llm.spans import SPANS_SCHEMA, Span, sort_spans, scan_with_prefilter

ORIGIN_STRUCTURE = "structure"
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "key_store",
    "openssh_key",
    "signed_token",
    "encrypted_token",
    "basic_login",
    "wrapped_secret",
)

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{12,}(?:\.[\w-]*){2,4}", re.ASCII)
_BASIC_AUTH = re.compile(r"\b[Bb]asic +([A-Za-z0-9+/]{8,}={0,2})")
_PREFILTER_PATTERN = (
    r"(?i:passw|secret|token|api_?key)|AKIA|[Bb]asic |[A-Za-z0-9+/_-]{24}"
)

# Signature sizes in bytes per JSON Web Signature algorithm. RSA signatures match the key size.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}
_PRINTABLE = re.compile(rb"[\t\n\r\x20-\x7e]*")
_HEAD_CHARACTERS = 40


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the secrets in each full text, sorted by start and then kind.

    ``origin`` is ``pattern`` or ``structure``, and spans of different kinds may overlap. Null or
    empty texts have no spans. All rows and other columns are preserved, and no shuffle is needed.
    """

    def scan_batch(texts: pa.Array) -> dict:
        return {"spans": scan_with_prefilter(texts, _PREFILTER_PATTERN, find_secrets)}

    return with_text_columns(docs, text, scan_batch, SPANS_SCHEMA)


def find_secrets(text: str) -> list[Span]:
    """Return the sorted spans of the secrets in a single text."""
    assignments = (
        match
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _AWS_ACCESS_KEY.finditer(text), _HEX.finditer(text)),
    )
    spans = [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]
    for detector in (_find_jwts, _find_basic_auth, _BASE64.confirm, _BASE16.confirm):
        spans += [Span(*match, ORIGIN_STRUCTURE) for match in detector(text)]
    return sort_spans(spans, PATTERN_KINDS + CONFIRMED_KINDS)


def _from_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe Base64, ignoring an incomplete trailing byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _from_base16(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


@dataclass(frozen=True)
class _Encoding:
    """A binary-to-text encoding whose output may wrap across literal or escaped line breaks."""

    digit: str
    bits: int
    decode: Callable[[str], bytes]

    def confirm(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield the kind, start and end of each encoded private key or nested secret."""
        scan_offset = 0
        for match in re.finditer(rf"(?<!\\){self.digit}{{{_HEAD_CHARACTERS},}}", text):
            if match.start() < scan_offset:
                continue
            prefix = self.decode(match[0][:_HEAD_CHARACTERS])
            if _PRINTABLE.fullmatch(prefix):
                lines, data = self._read(text, match, _PRINTABLE.fullmatch)
                kind, length = _find_nested_secret(data)
            elif max_length := max_key_length(prefix):
                lines, data = self._read(
                    text, match, lambda data: len(data) < max_length
                )
                kind, length = parse_private_key(data) or (None, 0)
            else:
                continue
            scan_offset = self._end(text, lines, length)
            if kind:
                yield kind, match.start(), scan_offset

    def _read(
        self, text: str, first_match: re.Match, needs_more: Callable[[bytes], object]
    ) -> tuple[list[tuple[int, int]], bytes]:
        """Decode lines in doubling batches to avoid rereading a long block from every line."""
        remaining, lines = self._lines(text, first_match), []
        while next_lines := list(islice(remaining, len(lines) + 1)):
            lines += next_lines
            data = self.decode("".join(text[start:end] for start, end in lines))
            if not needs_more(data):
                break
        return lines, data

    def _lines(self, text: str, first_match: re.Match) -> Iterator[tuple[int, int]]:
        """Yield the spans of the match and its continuation lines, through the first short line."""
        continuation = re.compile(rf"(?:\s|\\[rn])+({self.digit}+)")
        start, end = first_match.span()
        yield start, end
        while end - start >= _HEAD_CHARACTERS and (
            line := continuation.match(text, end)
        ):
            start, end = line.span(1)
            yield start, end

    def _end(self, text: str, lines: list[tuple[int, int]], length: int) -> int:
        """Return the text offset just past the first ``length`` encoded bytes and any padding."""
        digits = math.ceil(8 * length / self.bits)
        for start, end in lines:
            if digits <= end - start:
                break
            digits -= end - start
        end = start + digits
        return end + text.startswith("=", end) + text.startswith("==", end)


_BASE64 = _Encoding("[A-Za-z0-9+/_-]", 6, _from_base64)
_BASE16 = _Encoding("[0-9A-Fa-f]", 4, _from_base16)


def _find_nested_secret(data: bytes) -> tuple[str | None, int]:
    """Scan the printable prefix for secrets. Each decoded layer is shorter, so recursion ends."""
    decoded_text = _PRINTABLE.match(data)[0].decode()
    has_secret = any(span.kind != "hex" for span in find_secrets(decoded_text))
    return "wrapped_secret" if has_secret else None, len(decoded_text)


def _find_jwts(text: str) -> Iterator[tuple[str, int, int]]:
    """Find JWTs whose segment sizes are consistent with the algorithm in their header."""
    for candidate in _JWT.finditer(text):
        parts = candidate[0].split(".")
        try:
            header = json.loads(_from_base64(parts[0]))
        except (ValueError, RecursionError):
            continue
        if not isinstance(algorithm := header.get("alg"), str):
            continue
        sizes = [len(_from_base64(part)) for part in parts]
        has_jwe_layout = (
            len(parts) == 5 and sizes[2] in (12, 16) and sizes[4] in (16, 24, 32)
        )
        if "enc" in header and has_jwe_layout:
            yield "encrypted_token", *candidate.span()
        elif sizes[2] in _SIGNATURE_BYTES.get(algorithm, ()):
            yield "signed_token", candidate.start(), candidate.start() + len(
                ".".join(parts[:3])
            )


def _find_basic_auth(text: str) -> Iterator[tuple[str, int, int]]:
    """Find HTTP Basic auth credentials that decode to a username and password."""
    for candidate in _BASIC_AUTH.finditer(text):
        credentials = _from_base64(candidate[1].rstrip("="))
        if len(candidate[1]) % 4 == 0 and re.fullmatch(
            rb"[\w.@\\-]+:[\x20-\x7e]{3,}", credentials
        ):
            yield "basic_login", *candidate.span(1)
