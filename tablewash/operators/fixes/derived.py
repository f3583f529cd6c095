"""Deriving missing values from sum constraints and interpolation rather than summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegralType, StructField

from tablewash.frames import aggregate, get_fields, with_columns
from tablewash.functions.sql import cast, count_true, literal, quote
from tablewash.functions.times import epoch_seconds
from tablewash.functions.values import (
    finite_or_null,
    finite_double,
    is_floating,
    missing,
    none_missing,
)
from tablewash.operators.fixes.fills import join_fill_values
from tablewash.operators.sequences import with_previous
from tablewash.operators.skew import materialize


def fill_from_sum(
    df: DataFrame, total: str, first: str, second: str, *, signed: bool = False
) -> DataFrame:
    """Derive a single missing amount in ``total = first + second`` from the other two, without a shuffle.

    Adds ``restored``, the name of the filled column, or null. An amount is not filled if its type cannot
    represent the result exactly. Unless ``signed`` is set, it is also not filled if any of the three would be
    negative, since one of the two inputs must then be wrong.
    """
    fields = get_fields(df, [total, first, second])
    if unsupported_cols := [
        field.name
        for field in fields
        if not isinstance(field.dataType, (IntegralType, DecimalType))
    ]:
        raise ValueError(f"{unsupported_cols} must hold integers or decimals")
    total_col, first_col, second_col = amount_cols = [
        quote(field.name) for field in fields
    ]
    derived_exprs = [
        f"try_add({first_col}, {second_col})",
        f"try_subtract({total_col}, {second_col})",
        f"try_subtract({total_col}, {first_col})",
    ]

    fill_exprs, when_clauses = {}, []
    for field, derived_expr in zip(fields, derived_exprs, strict=True):
        cast_expr = f"try_cast({derived_expr} AS {field.dataType.simpleString()})"
        has_valid_signs = (
            "true"
            if signed
            else f"{count_true(f'{amount} < 0' for amount in (*amount_cols, derived_expr))} = 0"
        )
        can_fill = (
            f"{missing(field)} AND {cast_expr} = {derived_expr} AND {has_valid_signs}"
        )
        fill_exprs[field.name] = f"IF({can_fill}, {cast_expr}, {quote(field.name)})"
        when_clauses.append(f"WHEN {can_fill} THEN {literal(field.name)}")
    return with_columns(
        df, fill_exprs | {"restored": f"CASE {' '.join(when_clauses)} END"}
    )


def interpolate(
    df: DataFrame, column: str, row_key: str, by: Sequence[str], time_col: str
) -> DataFrame:
    """Fill a floating-point column by linear interpolation over time between the group's nearest finite values.

    Adds ``interpolated``. A missing value is filled only if there is an observation on both sides; one with the
    same timestamp counts for both. Among observations with equal timestamps, the largest is treated as the last.
    Rows with a missing ``time_col`` or ``by`` value are neither filled nor used as sources, and infinities are
    left unchanged. ``row_key`` must be unique.
    """
    (field,) = get_fields(df, [column])
    if not is_floating(field):
        raise ValueError(
            f"{column} is {field.dataType.simpleString()}, in which interpolated values would be rounded"
        )
    fill_values = materialize(
        _compute_linear_fills(df, field, row_key, by, time_col)
    ).renamed(row_key, "_fill")
    fill_exprs = {
        column: f"coalesce(_fill, {quote(column)})",
        "interpolated": "_fill IS NOT NULL",
    }
    return with_columns(
        join_fill_values(df, field, fill_values, [row_key]), fill_exprs
    ).drop("_fill")


def _compute_linear_fills(
    df: DataFrame, field: StructField, row_key: str, by: Sequence[str], time_col: str
) -> DataFrame:
    """Return the ``key`` and interpolated ``fill`` for each missing value between two observations.

    Each group is duplicated in reverse order, so a single sort of a narrow DataFrame finds both the previous
    and the next observation, even when a group has to be split into chunks.
    """
    group_cols = {f"group{i}": quote(name) for i, name in enumerate(by)}
    eligible_df = df.where(none_missing(get_fields(df, [*by, time_col])))
    series_df = eligible_df.where(
        f"{missing(field)} OR {finite_or_null(field)} IS NOT NULL"
    ).selectExpr(
        *(f"{name} AS {alias}" for alias, name in group_cols.items()),
        f"{quote(row_key)} AS key",
        f"{epoch_seconds(quote(time_col), df.schema[time_col].dataType)} AS moment",
        f"{finite_double(field)} AS value",
        "explode(array(1, -1)) AS way",
    )
    order = ["way * moment", "value IS NULL", "way * coalesce(value, 0)", "key"]
    lag_exprs = {"nearest": "IF(value IS NULL, NULL, struct(moment, value))"}
    lagged_df = with_previous(
        series_df, lag_exprs, [*group_cols, "way"], order, at_most=2 * df.count()
    )
    neighbour_exprs = (
        "max(IF(way = 1, nearest, NULL)) AS earlier",
        "max(IF(way = -1, nearest, NULL)) AS later",
    )
    gaps_df = aggregate(
        lagged_df.where("value IS NULL"),
        ["key"],
        "max(moment) AS moment",
        *neighbour_exprs,
    )
    weight = "coalesce(try_divide(moment - earlier.moment, later.moment - earlier.moment), 0)"
    fill_expr = cast(
        f"earlier.value * (1 - {weight}) + later.value * {weight}", field.dataType
    )
    return gaps_df.where("earlier IS NOT NULL AND later IS NOT NULL").selectExpr(
        "key", f"{fill_expr} AS fill"
    )
