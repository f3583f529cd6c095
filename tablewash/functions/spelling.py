"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim, round, and parse ``1d`` as a number or ``2024`` as a date. That is unsafe
for data cleaning, so a string must fully match one of these formats, unpadded and with ASCII digits:

* integers: an optional minus sign and digits, within the type's range;
* doubles: the same, with an optional decimal point and fractional digits;
* decimals: the double format, with a value that the type can represent exactly;
* booleans: ``true`` or ``false``, case-insensitive;
* timestamps: ``yyyy-MM-dd HH:mm:ss``;
* dates: one of ``DATE_FORMATS``, with exact field widths and case-insensitive English month names.

Dates and times must be valid, in year 1 or later.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from tablewash.functions.sql import Sql, literal
from tablewash.functions.text import matches
from tablewash.functions.values import FLOATING_TYPES, TIMESTAMP_TYPES

DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")

# Candidate types for type inference, narrowest first.
INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DATE_PARTS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def parse_type_name(name: str) -> DataType | None:
    """Give the type that a rule names, such as ``int`` or ``decimal(12,2)``; ``None`` if text cannot spell it."""
    if decimal_match := re.fullmatch(r"decimal\(([0-9]{1,2}), ?([0-9]{1,2})\)", name):
        precision, scale = map(int, decimal_match.groups())
        return (
            DecimalType(precision, scale) if max(scale, 1) <= precision <= 38 else None
        )
    return (INFERRED_TYPES | {"int": IntegerType()}).get(name)


def spelled(text: Sql, data_type: DataType) -> Sql:
    """Strictly cast ``text`` to ``data_type``, returning null for invalid input."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    is_match = matches(text, _form(data_type))
    if isinstance(data_type, TIMESTAMP_TYPES):
        is_match = (
            f"{_matches_format_length(text, 'yyyy-MM-dd HH:mm:ss')} AND {is_match}"
        )
    return f"IF({is_match}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def exported(text: Sql, data_type: DataType) -> Sql:
    """Cast like ``spelled``, but also accept machine-generated formats: exponents, NaN, infinities and microseconds."""
    if isinstance(data_type, FLOATING_TYPES):
        pattern = f"{_form(data_type)}(?:[eE][+-]?[0-9]+)?|(?i:nan|-?inf(?:inity)?)"
    elif isinstance(data_type, TIMESTAMP_TYPES):
        pattern = rf"{_form(data_type)}(?:\.[0-9]{{1,6}})?"
    else:
        return spelled(text, data_type)
    return f"IF({matches(text, pattern)}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def parse_date(text: Sql, formats: Sequence[str] = DATE_FORMATS) -> Sql:
    """Parse ``text`` as a date using the first matching format, or return null.

    A format combines ``yyyy``, ``dd`` and either ``MM`` or ``MMM`` with any separators.
    """
    return f"coalesce({', '.join(_parse_date_with_format(text, date_format) for date_format in formats)})"


def infer_value_type(text: Sql) -> Sql:
    """Return the first type name in ``INFERRED_TYPES`` that parses ``text``, else ``string``; ``missing`` for null."""
    conditions = {
        name: f"{spelled(text, data_type)} IS NOT NULL"
        for name, data_type in INFERRED_TYPES.items()
    }
    # Any string matching the double pattern is a valid double, so skip the expensive cast.
    conditions["double"] = matches(text, _form(DoubleType()))
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE WHEN {text} IS NULL THEN 'missing' {branches} ELSE 'string' END"


def parse_constant(text: str, data_type: DataType) -> object | None:
    """Parse a Python string, such as a rule's fill value, the same way ``spelled`` parses a column."""
    if isinstance(data_type, StringType):
        return text
    try:
        if isinstance(data_type, DateType):
            return _parse_date_constant(text)
        if not re.fullmatch(_form(data_type), text, re.ASCII):
            return None
        if isinstance(data_type, TIMESTAMP_TYPES):
            return datetime.fromisoformat(text)
    except ValueError:
        return None
    if isinstance(data_type, BooleanType):
        return text.lower() == "true"
    return cast_number_exact(Decimal(text), data_type)


def cast_number_exact(
    number: Decimal, data_type: NumericType
) -> int | float | Decimal | None:
    """Convert ``number`` to ``data_type``, or return ``None`` if it would be truncated or overflow."""
    if isinstance(data_type, FLOATING_TYPES):
        max_value = (
            float(np.finfo(np.float32).max)
            if isinstance(data_type, FloatType)
            else math.inf
        )
        return float(number) if abs(float(number)) < max_value else None
    numerator, denominator = number.as_integer_ratio()
    scale, min_value, max_value = exact_range(data_type)
    unscaled, remainder = divmod(numerator * 10**scale, denominator)
    if remainder or not min_value <= unscaled <= max_value:
        return None
    return number if isinstance(data_type, DecimalType) else unscaled


def exact_range(data_type: NumericType) -> tuple[int, int, int]:
    """Return the scale and the minimum and maximum unscaled values of an integer or decimal type."""
    if isinstance(data_type, DecimalType):
        return data_type.scale, 1 - 10**data_type.precision, 10**data_type.precision - 1
    bound = 2 ** (_INTEGER_BITS[type(data_type)] - 1)
    return 0, -bound, bound - 1


def _form(data_type: DataType) -> str:
    """Return the regex that a string must match before it is cast; the cast itself checks the range."""
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, FLOATING_TYPES):
        return r"-?[0-9]+(?:\.[0-9]+)?"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?"
    if isinstance(data_type, BooleanType):
        return "(?i:true|false)"
    if isinstance(data_type, TIMESTAMP_TYPES):
        return f"{_date_format_to_regex('yyyy-MM-dd')} {_TIME_OF_DAY}"
    raise ValueError(f"text cannot spell a value of type {data_type.simpleString()}")


def _matches_format_length(text: Sql, datetime_format: str) -> Sql:
    """Return a length check that rejects most strings far more cheaply than a regex."""
    return f"octet_length({text}) = {len(datetime_format.encode())}"


def _date_format_to_regex(date_format: str) -> str:
    tokens = re.split(f"({'|'.join(_DATE_PARTS)})", date_format)
    if sorted(token[0] for token in tokens[1::2]) != ["M", "d", "y"]:
        raise ValueError(
            f"date format {date_format!r} needs yyyy, dd and either MM or MMM, once each"
        )
    return "".join(_DATE_PARTS.get(token) or re.escape(token) for token in tokens)


def _parse_date_with_format(text: Sql, date_format: str) -> Sql:
    """Reorder the date parts into ISO format and cast, which is faster than a formatter and ignores parser settings."""

    def get_part(token: str) -> Sql:
        return f"substr({text}, {date_format.index(token) + 1}, {len(token)})"

    is_match = f"{_matches_format_length(text, date_format)} AND {matches(text, _date_format_to_regex(date_format))}"
    if "MMM" in date_format:
        # Avoid lower(): its first call spends seconds loading Unicode tables that ASCII month names do not need.
        month_name = (
            f"translate({get_part('MMM')}, '{ascii_uppercase}', '{ascii_lowercase}')"
        )
        month = f"string(find_in_set({month_name}, {literal(','.join(_MONTHS))}))"
    else:
        month = get_part("MM")
    iso = (
        text
        if date_format == "yyyy-MM-dd"
        else f"concat_ws('-', {get_part('yyyy')}, {month}, {get_part('dd')})"
    )
    return f"IF({is_match}, try_cast({iso} AS DATE), NULL)"


def _parse_date_constant(text: str) -> date | None:
    date_format = next(
        (fmt for fmt in DATE_FORMATS if re.fullmatch(_date_format_to_regex(fmt), text)),
        None,
    )
    if date_format is None:
        return None

    def get_part(token: str) -> str:
        return text[date_format.index(token) :][: len(token)]

    month = (
        _MONTHS.index(get_part("MMM").lower()) + 1
        if "MMM" in date_format
        else int(get_part("MM"))
    )
    return date(int(get_part("yyyy")), month, int(get_part("dd")))
