"""Imputing missing values with group statistics or forward fill."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewash.frames import aggregate, get_fields, select_columns, with_columns
from tablewash.functions.sql import cast, quote, struct
from tablewash.functions.values import (
    finite_or_null,
    is_integer,
    missing,
    none_missing,
    nan_to_null,
)
from tablewash.operators.ranks import rank_at, values_at_ranks
from tablewash.operators.sequences import with_previous
from tablewash.operators.skew import SizedTable, lookup_join, materialize


def fill_from_group(
    df: DataFrame, statistics: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute each column's nulls and NaNs with the group's ``mean``, lower ``median`` or ``mode``.

    Rows with a missing group key and groups with no values fall back to the global statistic. Statistics are
    exact and computed from the original finite values; mode ties resolve to the smallest value. Adds
    ``<column>_origin``: ``given``, ``group``, ``table`` or ``none``.
    """
    if unknown := sorted(set(statistics.values()) - set(_STATISTICS)):
        raise ValueError(
            f"unknown statistics {unknown}; choose from {list(_STATISTICS)}"
        )
    if not set(by).isdisjoint(statistics):
        raise ValueError("a column cannot be filled from groups that it defines itself")
    filled_df = df
    for field in get_fields(df, statistics):
        values = _expand_to_global_and_group(df, field, by)
        fill_values = materialize(
            _STATISTICS[statistics[field.name]](values, values.columns[:-1])
        )
        filled_df = _fill_column(
            filled_df, field, fill_values.renamed("_whole", *by, "_fill"), by
        )
    return filled_df


def fill_forward(
    df: DataFrame,
    columns: Sequence[str],
    row_key: str,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Forward-fill all ``columns`` from the group's previous complete row wherever any of them is missing.

    The columns are filled together so that values from different rows, such as a point's coordinates, are never
    mixed. Adds ``source_key``, the key of the source row. Rows with a missing ``by`` or ``order`` value are
    neither filled nor used as sources.
    """
    has_window_keys = none_missing(get_fields(df, [*by, *order]))
    is_complete = none_missing(get_fields(df, columns))
    source_expr = f"IF({is_complete}, {struct({name: quote(name) for name in (row_key, *columns)})}, NULL)"
    lagged_df = with_previous(
        df.where(has_window_keys),
        {"_giver": source_expr},
        by,
        [quote(name) for name in (*order, row_key)],
    )
    can_fill = f"NOT {is_complete} AND _giver IS NOT NULL"
    fill_exprs = {
        name: f"IF({can_fill}, _giver.{quote(name)}, {quote(name)})" for name in columns
    }
    filled_df = with_columns(
        lagged_df,
        fill_exprs | {"source_key": f"IF({can_fill}, _giver.{quote(row_key)}, NULL)"},
    )
    return filled_df.drop("_giver").unionByName(
        df.where(f"NOT {has_window_keys}"), allowMissingColumns=True
    )


def join_fill_values(
    df: DataFrame, field: StructField, fill_values: SizedTable, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``fill_values``. If too large to broadcast, only rows missing ``field`` are shuffled and joined."""
    if fill_values.fits_broadcast:
        return lookup_join(df, fill_values, join_keys)
    missing_df = lookup_join(df.where(missing(field)), fill_values, join_keys)
    return missing_df.unionByName(
        df.where(f"NOT {missing(field)}"), allowMissingColumns=True
    )


def _expand_to_global_and_group(
    df: DataFrame, field: StructField, by: Sequence[str]
) -> DataFrame:
    """Emit each ``value`` once globally (``_whole``) and once for its group, to aggregate both in one pass."""
    has_group_key = none_missing(get_fields(df, by)) if by else "false"
    expanded_df = df.where(f"{finite_or_null(field)} IS NOT NULL").selectExpr(
        "*", f"explode(IF({has_group_key}, array(true, false), array(true))) AS _whole"
    )
    group_exprs = (
        f"IF(_whole, NULL, {quote(name)}) AS _group{i}" for i, name in enumerate(by)
    )
    return expanded_df.selectExpr(
        "_whole", *group_exprs, f"{quote(field.name)} AS value"
    )


def _fill_column(
    df: DataFrame, field: StructField, fill_values: SizedTable, by: Sequence[str]
) -> DataFrame:
    group_fills = fill_values.bounding(
        select_columns(fill_values.table.where("NOT _whole"), [*by, "_fill"])
    )
    joined_df = (
        join_fill_values(df, field, group_fills, by)
        if by
        else with_columns(df, {"_fill": "NULL"})
    )
    joined_df = joined_df.withColumn(
        "_fallback", fill_values.table.where("_whole").select("_fill").scalar()
    )
    origin = (
        f"CASE WHEN NOT {missing(field)} THEN 'given' WHEN _fill IS NOT NULL THEN 'group' "
        "WHEN _fallback IS NOT NULL THEN 'table' ELSE 'none' END"
    )
    fill_exprs = {
        field.name: f"coalesce({nan_to_null(field)}, _fill, _fallback)",
        f"{field.name}_origin": origin,
    }
    return with_columns(joined_df, fill_exprs).drop("_fill", "_fallback")


def _mean(values: DataFrame, scope: Sequence[str]) -> DataFrame:
    field = values.schema["value"]
    mean = "round(avg(value))" if is_integer(field) else "avg(value)"
    return aggregate(values, scope, f"{cast(mean, field.dataType)} AS _fill")


def _median(values: DataFrame, scope: Sequence[str]) -> DataFrame:
    return values_at_ranks(values, scope, {"_fill": rank_at(1, 2)}).drop("n")


def _mode(values: DataFrame, scope: Sequence[str]) -> DataFrame:
    counts_df = aggregate(values, [*scope, "value"], "count(*) AS _n")
    return aggregate(counts_df, scope, "min_by(value, struct(-_n, value)) AS _fill")


_STATISTICS: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "mean": _mean,
    "median": _median,
    "mode": _mode,
}
