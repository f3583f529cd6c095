"""Rule actions exposed as standalone fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.frames import get_fields
from tablewash.functions.sql import all_of
from tablewash.functions.values import missing, none_missing
from tablewash.plans.cleaning import apply_rules
from tablewash.plans.rules import make_rule
from tablewash.plans.usability import require_usable


def fix_clip(
    df: DataFrame, column: str, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Clip values to the given bounds. Null and NaN are left unchanged."""
    return _apply_single_rule(df, "range", column, action="clip", lo=lo, hi=hi)


def fix_fill(df: DataFrame, column: str, value: object) -> DataFrame:
    """Replace null and NaN with a constant, which must be exactly representable in the column's type."""
    return _apply_single_rule(
        df, "not_null", column, action="fill", fill_value=str(value)
    )


def fix_abs(df: DataFrame, column: str) -> DataFrame:
    """Replace negative values with their absolute value. An integer type's minimum would overflow and becomes null."""
    return _apply_single_rule(df, "non_negative", column, action="abs")


def fix_column_order(
    df: DataFrame, first: str, second: str, action: str = "drop"
) -> DataFrame:
    """Where ``first`` is not before ``second``, ``drop`` the row, ``swap`` the values or ``set_null`` the first."""
    return _apply_single_rule(df, "column_order", first, second, action=action)


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = (), one_of: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with missing values in any ``required`` column or in all ``one_of`` columns."""
    complete_df = df.where(none_missing(get_fields(df, required)))
    return (
        complete_df.where(f"NOT {all_of(map(missing, get_fields(df, one_of)))}")
        if one_of
        else complete_df
    )


def _apply_single_rule(
    df: DataFrame, kind: str, *columns: str, **settings: object
) -> DataFrame:
    rule = make_rule(kind, *columns, status="accepted", **settings)
    require_usable([rule], df.schema)
    return apply_rules(df, [rule])
