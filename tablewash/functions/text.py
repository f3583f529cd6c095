"""Text matching and normalization."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from functools import lru_cache
from itertools import groupby
from string import ascii_letters, digits

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from tablewash.functions.sql import Sql, literal

# Space, tab, line feed, carriage return and no-break space.
_WHITE_SPACE = r"[ \t\n\r\xA0]+"
_PADDING = " \t\N{NO-BREAK SPACE}"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Sql, pattern: str) -> Sql:
    """Return a predicate that is true when ``text`` fully matches a Java regex."""
    return f"regexp_like({text}, {literal(anchor_pattern(pattern))})"


@lru_cache(maxsize=1024)
def is_valid_pattern(pattern: str) -> bool:
    """Return whether the pattern is valid for ``matches``. Checked in the JVM, as Python's regex syntax differs."""
    java_pattern_class = SparkSession.active().sparkContext._jvm.java.util.regex.Pattern
    try:
        java_pattern_class.compile(pattern)
        java_pattern_class.compile(anchor_pattern(pattern))
    except IllegalArgumentException:
        return False
    return True


def squeeze(text: Sql) -> Sql:
    """Collapse repeated spaces and trim; an empty result becomes null."""
    return f"nullif(trim(regexp_replace({text}, '  +', ' ')), '')"


def match_key(text: Sql) -> Sql:
    """Normalize text for record matching: collapse spaces, trim and lowercase, preserving accents."""
    return f"lower({squeeze(text)})"


def shape(text: Sql) -> Sql:
    """Replace each ASCII letter with ``A`` and each ASCII digit with ``9``, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_letters}{digits}', '{'A' * len(ascii_letters)}{'9' * len(digits)}')"


def shape_pattern(text_shape: str) -> str:
    """Build a regex that matches exactly the strings with this ``shape``."""
    parts = []
    for symbol, run in groupby(text_shape):
        length = len(list(run))
        atom = {"A": "[A-Za-z]", "9": "[0-9]"}.get(symbol) or re.escape(symbol)
        parts.append(atom if length == 1 else f"{atom}{{{length}}}")
    return "".join(parts)


def truncate_text(text: Sql, width: int) -> Sql:
    """Truncate text to ``width`` characters for display, appending an ellipsis if it was longer."""
    return f"IF(length({text}) > {width}, concat(left({text}, {width}), '...'), {text})"


def normalize_label(text: Sql, case: str | None = "lower") -> Sql:
    """Collapse whitespace to single spaces, trim, and convert the case (``None`` preserves it)."""
    if case not in (None, "lower", "upper", "initcap"):
        raise ValueError(
            f"case must be 'lower', 'upper', 'initcap' or None, not {case!r}"
        )
    normalized = f"trim(regexp_replace({text}, {literal(_WHITE_SPACE)}, ' '))"
    return f"{case}({normalized})" if case else normalized


def trim_and_lower(text: Sql) -> Sql:
    """Strip leading and trailing spaces, tabs and no-break spaces from a label and lowercase it."""
    return f"lower(btrim({text}, {literal(_PADDING)}))"


def standardize_label(
    text: Sql, placeholders: Collection[str], variants: Mapping[str, str]
) -> Sql:
    """Map placeholders to null and known variants to their canonical label, leaving other text unchanged."""
    replacements = {variant: literal(label) for variant, label in variants.items()}
    replacements |= dict.fromkeys(placeholders, "NULL")
    branches = " ".join(
        f"WHEN {literal(source)} THEN {target}"
        for source, target in replacements.items()
    )
    return f"CASE {text} {branches} ELSE {text} END" if replacements else text
