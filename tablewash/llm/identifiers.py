"""PII detection using regular expressions and validity checks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "name")


class Span(NamedTuple):
    """A PII match with its kind and code point offsets; the end is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_valid_ipv4(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


# Each pattern runs in linear time: a non-matching run of characters is either consumed or only tried from its start.
_PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], object]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda match: 13 <= len(digits := _extract_digits(match)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_identifiers(text: str) -> Iterator[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, ordered by kind and offset.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not shortened.
    """
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            )
