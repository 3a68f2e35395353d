"""Detect personally identifiable information (PII): email and IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII match, as code point offsets from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _PiiRule(NamedTuple):
    kind: str
    needs: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_valid_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_valid_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


# The email and IP patterns make their suffix optional and leave it to the validator to require it.
# A run without the suffix is then consumed in one match instead of being rescanned from each character.
_PII_RULES = (
    _PiiRule(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    _PiiRule("ip", ".", re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_valid_ip),
    _PiiRule("card", "", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card),
    _PiiRule(
        "phone",
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
)

PII_KINDS = tuple(rule.kind for rule in _PII_RULES)

# Every identifier contains at least one of these characters.
TRIGGER_CHARS = "@0123456789"


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, sorted by start, then ``PII_KINDS``.

    IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits. Spans of different kinds may overlap.
    """
    spans = [
        Span(rule.kind, *match.span())
        for rule in _PII_RULES
        if rule.needs in text
        for match in rule.pattern.finditer(text)
        if rule.is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def normalize_identifier(text: str, span: Span) -> str:
    """Return the identifier's canonical ``kind:value`` form, ignoring formatting and case."""
    value = text[span.start : span.end]
    return f"{span.kind}:{extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
