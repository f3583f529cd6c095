"""Parsing of monetary amounts in accounting format."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

from tablewash.functions.sql import Sql, literal
from tablewash.functions.text import matches

# An optional dollar sign, digits with optional thousands separators, and up to two decimal places.
_UNSIGNED = r"\$?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]{1,2})?"
_AMOUNT = rf"-?{_UNSIGNED}|\({_UNSIGNED}\)"


def parse_amount(text: Sql, precision: int = 14) -> Sql:
    """Parse ``$1,234.50``, ``-12.00`` or ``(12.00)`` as an exact decimal with scale 2.

    Ambiguous formats, such as ``1.234,50``, and amounts that exceed the precision return null.
    """
    trimmed = f"trim({text})"
    normalized = f"translate({trimmed}, {literal('($,)')}, '-')"
    data_type = DecimalType(precision, 2).simpleString()
    return (
        f"IF({matches(trimmed, _AMOUNT)}, try_cast({normalized} AS {data_type}), NULL)"
    )
