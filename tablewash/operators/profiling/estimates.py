"""Approximate profiles with error bounds, for tables too large to count exactly. Only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.frames import (
    aggregate,
    get_fields,
    create_local_dataframe,
    select_columns,
    with_columns,
)
from tablewash.functions.sql import array, literal, quote
from tablewash.functions.times import truncate_to_day, format_year_month
from tablewash.functions.values import (
    HLL_PRECISION,
    finite_double,
    is_scalar,
    missing,
    nan_to_null,
    value_hash,
)
from tablewash.operators.ranks import rank_at, values_at_ranks
from tablewash.operators.reshape import (
    pad_column_report,
    melt,
    compute_partial_sketches,
    summarize,
)
from tablewash.operators.sampling import sample_stratified
from tablewash.operators.skew import materialize

# Sample weights are scaled to integers so that their sums do not depend on the order of addition.
_WEIGHT_UNITS = 1000


def approximate_distinct(df: DataFrame, time_column: str) -> DataFrame:
    """Estimate ``n_distinct`` for every column per ``period``: each month of ``time_column``, plus ``all``.

    The monthly sketches are merged for ``all``, so the table is scanned once. ``n_present`` is exact.
    """
    input_exprs = {"_month": f"trunc({truncate_to_day(quote(time_column))}, 'MONTH')"}
    agg_exprs = {}
    for index, field in enumerate(df.schema):
        hash_column = f"_hash{index}"
        input_exprs[hash_column] = value_hash(
            nan_to_null(field) if is_scalar(field) else f"string({quote(field.name)})"
        )
        agg_exprs[field.name] = {
            "n": f"count({hash_column})",
            "sketch": f"hll_sketch_agg({hash_column}, {HLL_PRECISION})",
        }
    monthly_df = compute_partial_sketches(df, input_exprs, agg_exprs, by=["_month"])
    periods_df = monthly_df.selectExpr(
        "column_name",
        "n",
        "sketch",
        f"explode(array({format_year_month('_month')}, 'all')) AS period",
    )
    defaults_df = create_local_dataframe(
        df.sparkSession,
        [(name, "all") for name in agg_exprs],
        "column_name string, period string",
    )
    return aggregate(
        periods_df.where("period IS NOT NULL").unionByName(
            defaults_df, allowMissingColumns=True
        ),
        ["column_name", "period"],
        "coalesce(sum(n), 0) AS n_present",
        "least(hll_sketch_estimate(hll_union_agg(sketch, true)), coalesce(sum(n), 0)) AS n_distinct",
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return a finite ``value`` per column and percentile ``pct``, with a rank error of at most ``rank_error * n``."""
    # Each partial sketch holds evenly spaced quantiles. The grid spacing and the approximation error each use a
    # third of the error budget, leaving the rest for rank rounding.
    n_points = math.ceil(3 / rank_error)
    grid = array(f"{(index + 0.5) / n_points:.9f}D" for index in range(n_points))
    input_exprs = {
        field.name: finite_double(field) for field in get_fields(df, columns)
    }
    agg_exprs = {
        name: {
            "n": f"count({quote(name)})",
            "points": f"percentile_approx({quote(name)}, {grid}, {n_points})",
        }
        for name in input_exprs
    }
    points_df = compute_partial_sketches(df, input_exprs, agg_exprs).selectExpr(
        "column_name", "n", "explode(points) AS point"
    )
    cumulative_df = points_df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY column_name ORDER BY point) AS reached",
        "sum(n) OVER (PARTITION BY column_name) AS total",
    )
    quantiles_expr = array(
        f"min(IF(100D * reached >= {pct}D * total, point, NULL))" for pct in percentiles
    )
    merged_df = aggregate(
        cumulative_df,
        ["column_name"],
        f"max(total) DIV {n_points} AS n",
        f"{quantiles_expr} AS found",
    )
    explode_expr = f"posexplode({array(map(str, percentiles))}) AS (place, pct)"
    exploded_df = pad_column_report(merged_df, input_exprs, ["n"]).selectExpr(
        "*", explode_expr
    )
    return exploded_df.selectExpr(
        "column_name", "pct", "n", "get(found, place) AS value"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find frequent values in columns of the same type, with an estimated count ``n`` and exact ``n_present``.

    Reports every value that makes up at least ``min_share`` of the non-missing values, and none below half
    of that. A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, here under a
    quarter of ``min_share``, so the cutoff is set midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share) + 1
    n_counters = math.ceil(16 / min_share)
    input_exprs = {field.name: nan_to_null(field) for field in get_fields(df, columns)}
    agg_exprs = {
        name: {
            "n_present": f"count({quote(name)})",
            "sketch": f"approx_top_k_accumulate({quote(name)}, {n_counters})",
        }
        for name in input_exprs
    }
    merge_exprs = (
        "sum(n_present) AS n_present",
        f"approx_top_k_combine(sketch, {n_counters}) AS sketch",
    )
    merged_df = aggregate(
        compute_partial_sketches(df, input_exprs, agg_exprs),
        ["column_name"],
        *merge_exprs,
    )
    estimates_expr = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, n)"
    candidates_df = merged_df.selectExpr("column_name", estimates_expr, "n_present")
    return candidates_df.where(
        f"value IS NOT NULL AND n >= n_present * {literal(0.75 * min_share)}"
    )


def profile_from_sample(
    df: DataFrame,
    columns: Sequence[str],
    row_key: str,
    strata: Sequence[str],
    max_rows: int = 50_000,
) -> DataFrame:
    """Estimate ``pct_missing`` and ``median`` of numeric columns from one weighted, stratified sample.

    The sample has at most ``max_rows`` rows plus one per stratum, and is deterministic for a given
    input. ``n_rows`` is exact.
    """
    n_rows = df.count()
    projected_df = select_columns(df, dict.fromkeys([row_key, *strata, *columns]))
    # The sample size is random, so target eight standard deviations below the limit to stay within it.
    fraction = (
        1.0
        if n_rows <= max_rows
        else max(0.0, max_rows - 8 * math.sqrt(max_rows)) / n_rows
    )
    weighted_df = sample_stratified(projected_df, row_key, strata, fraction)
    sample = materialize(
        with_columns(
            weighted_df, {"weight": f"bigint(round(weight * {_WEIGHT_UNITS}))"}
        )
    )

    fields = get_fields(df, columns)
    row_counts = {"n_rows": literal(n_rows), "n_sampled": literal(sample.n_rows)}
    agg_exprs = {
        field.name: row_counts
        | {"pct_missing": f"100 * (sum(IF({missing(field)}, weight, 0)) / sum(weight))"}
        for field in fields
    }
    values_df = melt(
        sample.table, {field.name: finite_double(field) for field in fields}, ["weight"]
    )
    medians_df = values_at_ranks(
        values_df, ["column_name"], {"median": rank_at(1, 2)}, weight="weight"
    )
    return summarize(sample.table, agg_exprs).join(
        medians_df.drop("n"), "column_name", "left"
    )
