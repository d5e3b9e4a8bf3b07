"""High-confidence PII detection using regex patterns and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of text in code point offsets, with an exclusive `end`."""

    kind: str
    start: int
    end: int


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""
    digits = _digits(value)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


# Maps each kind to (trigger characters, regex, validator). Every valid match contains a trigger.
# The optional suffixes let a regex consume an invalid run in one pass instead of retrying from
# each of its characters.
_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    return [
        Span(kind, *match.span())
        for kind, (trigger_chars, pattern, is_valid) in _RULES.items()
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def is_plausible_value(kind: str, value: str) -> bool:
    """Return whether a candidate value passes the digit or length checks for its PII kind."""
    if kind == "name":
        return len(value.split()) <= 6
    if kind == "card":
        return any(map(_is_card, [value, *value.split()]))
    if kind == "ip":
        return value.count(":") >= 2 or any(map(_is_ip, re.findall(r"[0-9.]+", value)))
    return kind not in ("phone", "ssn") or len(_digits(value)) >= 7
