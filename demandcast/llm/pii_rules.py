"""Rule-based PII detection using regular expressions and validators."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A character range from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The first two patterns also consume a bare prefix, which their validators then reject. Otherwise
# the search would restart at each character of that prefix and take quadratic time.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}

RULE_KINDS = tuple(_RULES)


def find_rule_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Each kind is matched independently, left to right and without overlap. A match that fails
    validation is dropped without retrying a shorter one. Spans are sorted by start, then in
    ``RULE_KINDS`` order.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
