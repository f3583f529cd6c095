"""Cross-row rule actions, computed as findings for the affected rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, get_fields, select_columns, with_columns
from tablewash.functions.sql import quote
from tablewash.functions.values import (
    finite_or_null,
    missing,
    none_missing,
    nan_to_null,
)
from tablewash.operators.ranks import rank_at, values_at_ranks
from tablewash.operators.sequences import with_previous
from tablewash.operators.skew import lookup_join, materialize
from tablewash.plans.rules import Rule


def repairs_from_other_rows(df: DataFrame, rule: Rule, row_key: str) -> DataFrame:
    """Return ``row_key`` and a non-null finding: the fill value or, for a superseded row, the latest row's key."""
    handler = {
        "keep_latest": _find_superseded_rows,
        "fill_median": _get_median_fills,
        "fill_forward": _get_forward_fills,
    }[rule.action]
    return handler(
        select_columns(df, dict.fromkeys([row_key, *rule.used_columns])), rule, row_key
    )


def _find_superseded_rows(df: DataFrame, rule: Rule, row_key: str) -> DataFrame:
    keyed_df = df.where(none_missing(get_fields(df, rule.column_names)))
    latest_expr = f"max_by({quote(row_key)}, struct({', '.join(map(quote, (*rule.order_by, row_key)))})) AS _latest"
    # Count first so that the slower version comparison skips the many keys that have no duplicates.
    duplicate_keys = materialize(
        aggregate(keyed_df, rule.column_names, "count(*) AS _n")
        .where("_n > 1")
        .drop("_n")
    )
    versions = materialize(
        lookup_join(keyed_df, duplicate_keys, rule.column_names, "semi")
    )
    latest_per_key = versions.bounding(
        aggregate(versions.table, rule.column_names, latest_expr)
    )
    joined_df = lookup_join(versions.table, latest_per_key, rule.column_names, "inner")
    return select_columns(
        joined_df.where(f"{quote(row_key)} != _latest"), [row_key, "_latest"]
    )


def _get_median_fills(df: DataFrame, rule: Rule, row_key: str) -> DataFrame:
    target = df.schema[rule.column_names[0]]
    keys = ["_all", *rule.group_by]
    keyed_df = with_columns(
        df.where(none_missing(get_fields(df, rule.group_by))), {"_all": "0"}
    )
    values_df = keyed_df.selectExpr(
        *map(quote, keys), f"{finite_or_null(target)} AS value"
    ).where("value IS NOT NULL")
    medians = materialize(
        values_at_ranks(values_df, keys, {"_median": rank_at(1, 2)}).drop("n")
    )
    return select_columns(
        lookup_join(keyed_df.where(missing(target)), medians, keys, "inner"),
        [row_key, "_median"],
    )


def _get_forward_fills(df: DataFrame, rule: Rule, row_key: str) -> DataFrame:
    target = df.schema[rule.column_names[0]]
    keyed_df = df.where(none_missing(get_fields(df, [*rule.group_by, *rule.order_by])))
    order_by = [quote(name) for name in (*rule.order_by, row_key)]
    filled_df = with_previous(
        keyed_df, {"_known": nan_to_null(target)}, rule.group_by, order_by
    )
    return select_columns(
        filled_df.where(f"{missing(target)} AND _known IS NOT NULL"),
        [row_key, "_known"],
    )
