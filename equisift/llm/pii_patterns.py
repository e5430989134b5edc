"""Rule-based detection of well-formed PII using regular expressions and validators."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of one kind. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit, as payment card numbers do."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_card_number(digits: str) -> bool:
    """Return whether `digits` is 13 to 19 digits long and passes the Luhn check."""
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder of an IBAN, which is 1 if its checksum is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_iban(text: str) -> bool:
    """Return whether `text` is an IBAN with valid check digits, ignoring spaces and hyphens."""
    iban = re.sub("[ -]", "", text)
    is_well_formed = re.fullmatch("[A-Za-z]{2}[0-9]{2}[A-Za-z0-9]{11,30}", iban)
    return bool(is_well_formed) and iban_remainder(iban) == 1


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# The optional domain and the lookbehind do not affect the results. They stop the search from
# restarting at every character of a long word or number, which would take quadratic time.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda found: is_card_number(extract_digits(found)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
