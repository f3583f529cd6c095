"""Per-column distribution drift between two versions of a table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from tablewash.frames import (
    aggregate,
    collect_small,
    create_local_dataframe,
    select_columns,
    materialize_locally,
    stack,
    with_columns,
)
from tablewash.functions.shares import ratio_at_least
from tablewash.functions.sql import Sql, array, count_where, literal
from tablewash.functions.values import missing
from tablewash.operators.evolution import align_to_schema
from tablewash.operators.reshape import count_keys, summarize
from tablewash.operators.sequences import with_preceding_sum
from tablewash.workspace import store


def distribution_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    ordered: Collection[str],
    threshold: float = 0.1,
    rare_share: float = 0.001,
) -> DataFrame:
    """Compute exact drift for the shared columns, after casting text columns in ``new_df`` to the old types.

    ``distance`` ranges from 0 to 1, ignores missing values, and is null if either side has no values. For ``ordered``
    columns it is the Kolmogorov-Smirnov statistic. For others it is the total variation distance, with values below
    ``rare_share`` on both sides pooled into one category. Also returns ``n_old`` and ``n_new`` (non-missing counts),
    ``missing_old`` and ``missing_new`` (missing rates), and ``drifted``: whether the distance or the absolute change
    in missing rate exceeds ``threshold``.
    """
    shared_columns = [name for name in old_df.columns if name in new_df.columns]
    dfs_by_flag = {
        "false": select_columns(old_df, shared_columns),
        "true": select_columns(align_to_schema(new_df, old_df.schema), shared_columns),
    }
    combined_df = stack(
        with_columns(df, {"_new": flag}) for flag, df in dfs_by_flag.items()
    )
    totals_df = materialize_locally(
        summarize(
            combined_df,
            {
                name: _completeness_metrics(combined_df.schema[name])
                for name in shared_columns
            },
        )
    )
    column_totals = {
        row.column_name: row
        for row in collect_small(totals_df)
        if row.n_old and row.n_new
    }

    distance_dfs = [
        create_local_dataframe(
            old_df.sparkSession, [], "column_name string, distance double"
        )
    ]
    if ordered_totals := {
        name: row for name, row in column_totals.items() if name in ordered
    }:
        distance_dfs.append(_ks_distance(store(_counts(combined_df, ordered_totals))))
    if categorical_totals := {
        name: row for name, row in column_totals.items() if name not in ordered
    }:
        distance_dfs.append(
            _total_variation_distance(
                _counts(combined_df, categorical_totals), rare_share
            )
        )
    drifted_expr = f"coalesce(greatest(distance, abs(missing_old - missing_new)) > {literal(threshold)}, false) AS drifted"
    return totals_df.join(stack(distance_dfs), "column_name", "left").selectExpr(
        "*", drifted_expr
    )


def _completeness_metrics(field: StructField) -> dict[str, Sql]:
    version_filters = {"old": "NOT _new", "new": "_new"}
    non_missing_counts = {
        f"n_{name}": count_where(f"{condition} AND NOT {missing(field)}")
        for name, condition in version_filters.items()
    }
    return non_missing_counts | {
        f"missing_{name}": f"try_divide({count_where(f'{condition} AND {missing(field)}')}, {count_where(condition)})"
        for name, condition in version_filters.items()
    }


def _counts(combined_df: DataFrame, column_totals: Mapping[str, Row]) -> DataFrame:
    """Return ``in_old`` and ``in_new`` counts per value, grouped in its native type, with the column totals."""
    counts_df = count_keys(combined_df, [[name] for name in column_totals], ["_new"])
    lookup_exprs = {
        field_name: f"{array(literal(row[field_name]) for row in column_totals.values())}[key_no]"
        for field_name in ("column_name", "n_old", "n_new")
    }
    return with_columns(
        counts_df, lookup_exprs | {"in_old": "n - _new", "in_new": "_new"}
    )


def _ks_distance(counts_df: DataFrame) -> DataFrame:
    value_columns = [name for name in counts_df.columns if name.startswith("_slot")]
    cumulative_df = with_preceding_sum(
        counts_df,
        {"old_below": "in_old", "new_below": "in_new"},
        ["key_no"],
        value_columns,
    )
    cdf_diff = "abs((old_below + in_old) / n_old - (new_below + in_new) / n_new)"
    return aggregate(cumulative_df, ["column_name"], f"max({cdf_diff}) AS distance")


def _total_variation_distance(counts_df: DataFrame, rare_share: float) -> DataFrame:
    is_common = f"{ratio_at_least('in_old', 'n_old', rare_share)} OR {ratio_at_least('in_new', 'n_new', rare_share)}"
    common_diff = "sum(IF(common, abs(in_old / n_old - in_new / n_new), 0))"
    pooled_rare_diff = "abs(sum(IF(common, 0, in_old)) / max(n_old) - sum(IF(common, 0, in_new)) / max(n_new))"
    flagged_df = with_columns(counts_df, {"common": is_common})
    return aggregate(
        flagged_df,
        ["column_name"],
        f"({common_diff} + {pooled_rare_diff}) / 2 AS distance",
    )
