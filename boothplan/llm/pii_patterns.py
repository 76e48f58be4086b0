"""Linear-time detection of fixed-format PII using regex patterns and checksums."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn", "secret", "name")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span of one of the ``KINDS``, covering code points ``[start, end)``."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` has a valid Luhn checksum."""
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def is_ip(text: str) -> bool:
    """Return whether ``text`` is a dotted-decimal IPv4 address."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return bool(_IPV4_PATTERN.fullmatch(text)) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def is_card(text: str) -> bool:
    """Return whether the digits in ``text`` form a valid payment card number."""
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain first, then scan left for the local part. A left-to-right search would rescan long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Matches that fail validation are simply dropped."""
    spans = list(_find_emails(text))
    detectors = (
        ("ip", _IPV4_PATTERN, is_ip),
        ("card", _DIGIT_GROUPS_PATTERN, is_card),
        ("phone", _INTERNATIONAL_PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans
