"""Convert values recorded in the wrong unit, which would be lost if clipped or dropped."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewash.frames import get_fields, with_columns
from tablewash.functions.sql import Sql, cast, count_true, literal, quote
from tablewash.functions.values import is_floating, missing


class Unit(NamedTuple):
    """An alternative unit, in which a value x in the column's expected unit equals ``x * factor + offset``."""

    name: str
    factor: float
    offset: float = 0.0


METRES_FOR_KILOMETRES = Unit("metres", 1000.0)
FAHRENHEIT_FOR_CELSIUS = Unit("fahrenheit", 1.8, 32.0)


def fix_units(
    df: DataFrame, column: str, lo: Sql, hi: Sql, units: Sequence[Unit]
) -> DataFrame:
    """Convert out-of-range values in a floating-point column when exactly one of ``units`` brings them into range.

    ``lo`` and ``hi`` are inclusive bounds and may vary by row. Adds ``unit_fix``: the source unit's name for a
    converted value, ``kept`` for an in-range value, ``ambiguous`` if several units match, ``unexplained`` if none
    matches or a bound is null, and ``missing`` for a missing value. Does not shuffle.
    """
    (field,) = get_fields(df, [column])
    if not is_floating(field):
        raise ValueError(
            f"{column} is {field.dataType.simpleString()}, in which converted values would be rounded"
        )
    original = quote(column)
    conversions = {
        unit.name: f"({original} - {literal(unit.offset)}) / {literal(unit.factor)}"
        for unit in units
    }

    def in_range(value: Sql) -> Sql:
        return f"({value} BETWEEN {lo} AND {hi})"

    cases = [
        (missing(field), "missing", original),
        (in_range(original), "kept", original),
        (
            f"{count_true(map(in_range, conversions.values()))} > 1",
            "ambiguous",
            original,
        ),
        *(
            (in_range(converted), name, cast(converted, field.dataType))
            for name, converted in conversions.items()
        ),
    ]
    values = " ".join(f"WHEN {condition} THEN {value}" for condition, _, value in cases)
    outcomes = " ".join(
        f"WHEN {condition} THEN {literal(outcome)}" for condition, outcome, _ in cases
    )
    return with_columns(
        df,
        {
            column: f"CASE {values} ELSE {original} END",
            "unit_fix": f"CASE {outcomes} ELSE 'unexplained' END",
        },
    )
