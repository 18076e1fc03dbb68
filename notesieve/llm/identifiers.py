"""Detect direct identifiers in a text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Group 1 captures the identifier. Where present, the second alternative consumes a run of characters that
# cannot start an identifier, which keeps matching linear in the length of the run.
_EMAIL = re.compile(
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])+)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A text span with code point offsets and its normalized value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Span]:
    """Return identifiers ordered by kind, then start. Matching is leftmost; invalid matches are dropped, not retried."""
    detectors = [("email", _EMAIL, str.lower)] if "@" in text else []
    if _DIGIT.search(text):
        detectors += [
            ("ip", _IP, _normalize_ip_address),
            ("card", _CARD, _normalize_card_number),
            ("phone", _PHONE, _normalize_phone_number),
        ]
    return [
        Span(kind, *match.span(), value)
        for kind, pattern, normalize in detectors
        for match in pattern.finditer(text)
        if match[1] and (value := normalize(match[1]))
    ]


def _normalize_ip_address(spelling: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in spelling.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card_number(spelling: str) -> str | None:
    digits = _DIGIT.findall(spelling)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return "".join(digits) if luhn_sum % 10 == 0 else None


def _normalize_phone_number(spelling: str) -> str | None:
    digits = _DIGIT.findall(spelling)
    return "".join(digits) if 9 <= len(digits) <= 15 else None
