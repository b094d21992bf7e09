"""Patterns for structured PII: emails, IP addresses, card and international phone numbers."""

import re
import string
from collections.abc import Iterator

from fleetmart.llm.spans import ORIGIN_PATTERN, Span

PATTERN_KINDS = ("email", "ip", "card", "phone")
PREFILTER_PATTERN = "[0-9@]"
REFUTED = "refuted"

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def match_patterns(text: str) -> list[Span]:
    """Return the leftmost matches of each PII kind, in time linear in the text length.

    Matches that fail validation have origin ``refuted``: IP addresses with an octet over 255, and
    numbers of 12 to 19 digits that fail the Luhn check. Phone numbers must have 9 to 15 digits.
    """
    spans = list(_find_emails(text))
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        spans.append(Span("ip", *match.span(), ORIGIN_PATTERN if is_valid else REFUTED))
    for match in _CARD.finditer(text):
        if (
            len(match[0]) >= 12
            and 12 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19
        ):
            spans.append(
                Span(
                    "card",
                    *match.span(),
                    REFUTED if luhn_checksum(digits) else ORIGIN_PATTERN,
                )
            )
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, searching from the ``@`` to avoid quadratic scans of long letter runs."""
    previous_end = previous_at = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        min_start = max(previous_end, previous_at)
        previous_at = domain.start()
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            previous_end = domain.end()
            yield Span("email", start, previous_end)
