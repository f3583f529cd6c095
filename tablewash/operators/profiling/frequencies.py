"""Exact counts of values, text patterns and missing-value patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tablewash.frames import aggregate, collect_small, get_fields, with_columns
from tablewash.functions.shares import ratio_at_least
from tablewash.functions.sql import array, count_true, literal
from tablewash.functions.text import shape
from tablewash.functions.values import (
    is_scalar,
    missing,
    missing_column_names,
    nan_to_null,
)
from tablewash.operators.reshape import count_keys, pad_column_report, melt, summarize

# A value or pattern is rare if it accounts for less than this share of a column's values.
RARE_SHARE = 0.01


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_name``, ``value``, ``n`` and a 64-bit ``fingerprint`` for each distinct non-missing value.

    Values are grouped in their native type before being cast to string, so 0.0 equals -0.0.
    """
    names = [field.name for field in get_fields(df, columns)]
    counts_df = count_keys(df, [[name] for name in names])
    value_columns = [col for col in counts_df.columns if col not in ("key_no", "n")]
    return counts_df.selectExpr(
        f"{array(map(literal, names))}[key_no] AS column_name",
        f"coalesce({', '.join(f'string({col})' for col in value_columns)}) AS value",
        "n",
        f"xxhash64({', '.join(col if is_scalar(counts_df.schema[col]) else f'string({col})' for col in value_columns)})"
        " AS fingerprint",
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``n_present``, ``n_distinct``, ``n_single`` (values seen once) and ``ratio`` for each column."""
    counts_df = aggregate(
        value_counts(df, columns),
        ["column_name"],
        "sum(n) AS n_present",
        "count(*) AS n_distinct",
        "count_if(n = 1) AS n_single",
        "count(*) / sum(n) AS ratio",
    )
    return pad_column_report(
        counts_df, columns or df.columns, ["n_present", "n_distinct", "n_single"]
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return ``position``, ``value``, ``n`` and ``share`` for each column's ``k`` most frequent values."""
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)"
    # Spark applies the limit in each task before the shuffle, so no partition receives all of a column's values.
    ranked_df = with_columns(value_counts(df, columns), {"position": rank_expr}).where(
        f"position <= {k}"
    )
    top_df = _with_totals(ranked_df, df, columns)
    return top_df.selectExpr(
        "column_name", "position", "value", "n", "n / n_present AS share"
    )


def common_values(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float]]:
    """Map each column to its values that meet ``RARE_SHARE``, with their shares (at most 100 per column)."""
    counts_df = _with_totals(value_counts(df, columns), df, columns)
    common_df = counts_df.where(ratio_at_least("n", "n_present", RARE_SHARE))
    rows = sorted(
        collect_small(
            common_df.selectExpr("column_name", "value", "n / n_present AS share")
        )
    )
    return {
        name: {row.value: row.share for row in rows if row.column_name == name}
        for name in columns
    }


def patterns(
    df: DataFrame, columns: Sequence[str], rare_share: float = RARE_SHARE
) -> DataFrame:
    """Return each ``pattern`` (see ``shape``) in the text columns, with ``n``, ``is_rare`` and an ``example``."""
    values_df = melt(
        df,
        {
            field.name: f"string({nan_to_null(field)})"
            for field in get_fields(df, columns)
        },
    )
    patterns_df = with_columns(values_df, {"pattern": shape("value")})
    counts_df = aggregate(
        patterns_df,
        ["column_name", "pattern"],
        "count(*) AS n",
        "min(value) AS example",
    )
    return _with_totals(counts_df, df, columns).selectExpr(
        "column_name",
        "pattern",
        "n",
        f"NOT {ratio_at_least('n', 'n_present', rare_share)} AS is_rare",
        "example",
    )


def common_patterns(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Map each text column to its patterns that meet ``RARE_SHARE`` (at most 100 per column)."""
    rows = sorted(
        collect_small(
            patterns(df, columns).where("NOT is_rare").select("column_name", "pattern")
        )
    )
    return {
        name: [row.pattern for row in rows if row.column_name == name]
        for name in columns
    }


def missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each distinct set of ``missing_columns``, with ``n_columns``, ``n`` and its ``share`` of rows."""
    fields = get_fields(df, columns)
    missing_df = df.selectExpr(
        f"{missing_column_names(fields)} AS missing_columns",
        f"{count_true(map(missing, fields))} AS n_columns",
    )
    counts_df = aggregate(missing_df, missing_df.columns, "count(*) AS n")
    return counts_df.withColumn(
        "share", F.col("n") / df.selectExpr("count(*)").scalar()
    )


def _with_totals(
    counts_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each column's ``n_present``. The totals are broadcast because they have only one row per column."""
    agg_exprs = {
        field.name: {"n_present": f"count({nan_to_null(field)})"}
        for field in get_fields(df, columns)
    }
    return counts_df.join(broadcast(summarize(df, agg_exprs)), "column_name")
