"""Outlier detection across a whole table or within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from tablewash.frames import aggregate, collect_small, get_fields
from tablewash.functions.sql import (
    count_where,
    literal,
    quote,
    explode_records,
    typed_literal,
)
from tablewash.functions.values import (
    finite_or_null,
    finite_double,
    none_missing,
    nan_to_null,
)
from tablewash.operators.ranks import QUARTILES, column_ranks
from tablewash.operators.reshape import summarize
from tablewash.operators.skew import lookup_join, materialize


def iqr_bounds(q1: float, q3: float, multiplier: float = 1.5) -> tuple[float, float]:
    """Return the bounds ``multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def count_iqr_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = 1.5
) -> DataFrame:
    """Return each numeric column's IQR bounds (``lo``, ``hi``) and outlier counts (``n_low``, ``n_high``).

    The quartiles are exact. Infinities do not affect the bounds but do count as outliers.
    """
    quartiles = column_ranks(df, columns, QUARTILES)
    return _count_out_of_bounds(
        df,
        columns,
        {
            name: iqr_bounds(row.q1, row.q3, multiplier)
            for name, row in quartiles.items()
        },
    )


def count_zscore_outliers(
    df: DataFrame, columns: Sequence[str], max_z: float = 3.0
) -> DataFrame:
    """Count outliers like ``count_iqr_outliers``, with bounds ``max_z`` sample standard deviations from the mean."""
    value_exprs = {
        field.name: finite_double(field) for field in get_fields(df, columns)
    }
    moments_df = summarize(
        df,
        {
            name: {"mean": f"avg({x})", "sd": f"stddev_samp({x})"}
            for name, x in value_exprs.items()
        },
    )
    bounds = {
        name: (mean - max_z * sd, mean + max_z * sd)
        for name, mean, sd in collect_small(moments_df.dropna())
    }
    return _count_out_of_bounds(df, columns, bounds)


def find_group_outliers(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    row_key: str,
    max_z: float = 3.0,
) -> DataFrame:
    """Find finite values more than ``max_z`` sample standard deviations from their group's mean.

    Returns ``row_key``, ``column_name``, the ``group_by`` columns, ``value`` and ``z_score``. Rows with a
    missing group key and groups whose values are all equal are skipped.
    """
    indexed_fields = list(enumerate(get_fields(df, columns)))
    values_df = df.where(none_missing(get_fields(df, group_by))).selectExpr(
        quote(row_key),
        *map(quote, group_by),
        *(f"{finite_double(field)} AS _x{i}" for i, field in indexed_fields),
    )
    agg_exprs = [f"avg(_x{i}) AS _mean{i}" for i, _ in indexed_fields]
    agg_exprs += [
        f"IF(min(_x{i}) < max(_x{i}), stddev_samp(_x{i}), NULL) AS _spread{i}"
        for i, _ in indexed_fields
    ]
    scores_expr = explode_records(
        {
            "column_name": literal(field.name),
            "value": f"_x{i}",
            "z_score": f"try_divide(_x{i} - _mean{i}, _spread{i})",
        }
        for i, field in indexed_fields
    )
    scored_df = lookup_join(
        values_df,
        materialize(aggregate(values_df, group_by, *agg_exprs)),
        group_by,
        "inner",
    ).selectExpr("*", scores_expr)
    outliers_df = scored_df.where(
        f"abs(z_score) > {literal(float(max_z))} AND NOT isnan(z_score)"
    )
    return outliers_df.selectExpr(
        quote(row_key), "column_name", *map(quote, group_by), "value", "z_score"
    )


def _count_out_of_bounds(
    df: DataFrame, columns: Sequence[str], bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    agg_exprs = {}
    for field in get_fields(df, columns):
        lo, hi = (
            typed_literal(bound, DoubleType())
            for bound in bounds.get(field.name, (None, None))
        )
        agg_exprs[field.name] = {
            "n": f"count({finite_or_null(field)})",
            "lo": lo,
            "hi": hi,
            "n_low": count_where(f"{nan_to_null(field)} < {lo}"),
            "n_high": count_where(f"{nan_to_null(field)} > {hi}"),
        }
    return summarize(df, agg_exprs)
