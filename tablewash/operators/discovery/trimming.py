"""Outlier-resistant range discovery using sigma clipping and a single table scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from tablewash.frames import (
    aggregate,
    collect_small,
    get_fields,
    create_local_dataframe,
    with_columns,
)
from tablewash.functions.sql import any_of, literal
from tablewash.functions.values import finite_double
from tablewash.operators.reshape import melt
from tablewash.overlap import run_concurrently
from tablewash.workspace import store

# 32 buckets per power of two, so the full range of doubles needs fewer than 140,000 buckets.
_BUCKET = "IF(value = 0, 0, floor(signum(value) * (log2(abs(value)) + 1100) * 32))"


def discover_trimmed_ranges(
    df: DataFrame, columns: Sequence[str], n_sigma: float = 4.0
) -> DataFrame:
    """Iteratively remove finite values over ``n_sigma`` standard deviations from the mean, until convergence.

    Returns the final ``lo`` and ``hi``, ``n_rounds`` (iterations that removed values), ``n_kept`` and
    ``n_removed``. Removed values are never reconsidered. Clipping runs on per-bucket moments. Only buckets that
    straddle a bound are recomputed, from stored value counts that are sorted to enable data skipping.
    """
    values_df = melt(
        df, {field.name: finite_double(field) for field in get_fields(df, columns)}
    )
    counts = store(
        aggregate(
            values_df, values_df.columns, "count(*) AS copies"
        ).sortWithinPartitions(*values_df.columns)
    )
    results = run_concurrently(
        df.sparkSession,
        *(partial(_sigma_clip, counts, name, n_sigma) for name in columns),
    )
    schema = "column_name string, lo double, hi double, n_rounds int, n_kept bigint, n_removed bigint"
    return create_local_dataframe(df.sparkSession, results, schema)


def _sigma_clip(counts: DataFrame, name: str, n_sigma: float) -> tuple:
    counts = counts.where(f"column_name = {literal(name)}")
    buckets = _moments(counts)
    n_initial = sum(bucket.n for bucket in buckets)
    n_rounds = 0
    while (n := sum(bucket.n for bucket in buckets)) > 1:
        min_value = min(bucket.lo for bucket in buckets)
        max_value = max(bucket.hi for bucket in buckets)
        mean = math.fsum(bucket.n / n * bucket.mean for bucket in buckets)
        sum_squares = sum(
            bucket.squares + bucket.n * (bucket.mean - mean) * (bucket.mean - mean)
            for bucket in buckets
        )
        margin = n_sigma * math.sqrt(sum_squares / (n - 1))
        lo, hi = (
            (min_value, max_value)
            if min_value == max_value
            else (mean - margin, mean + margin)
        )
        if not (min_value < lo or max_value > hi):
            return name, lo, hi, n_rounds, n, n_initial - n

        clipped_ranges = [
            (max(lo, bucket.lo), min(hi, bucket.hi))
            for bucket in buckets
            if bucket.lo < lo or bucket.hi > hi
        ]
        predicates = [
            f"value BETWEEN {literal(start)} AND {literal(end)}"
            for start, end in clipped_ranges
            if start <= end
        ]
        buckets = [bucket for bucket in buckets if lo <= bucket.lo and bucket.hi <= hi]
        buckets += _moments(counts.where(any_of(predicates))) if predicates else []
        n_rounds += 1
    return name, None, None, n_rounds, n, n_initial - n


def _moments(counts: DataFrame) -> list[Row]:
    """Return each bucket's count, min, max, mean and sum of squared deviations.

    Spark's numerically stable variance does not support weights, so values are first aggregated by frequency.
    """
    agg_exprs = [
        "sum(copies) AS n",
        "min(value) AS lo",
        "max(value) AS hi",
        "avg(value) AS mean",
        "var_pop(value) AS v",
    ]
    partial_stats_df = aggregate(
        with_columns(counts, {"bucket": _BUCKET}), ["bucket", "copies"], *agg_exprs
    )
    bucket_mean = (
        "sum(n * mean) OVER (PARTITION BY bucket) / sum(n) OVER (PARTITION BY bucket)"
    )
    merge_exprs = [
        "sum(n) AS n",
        "min(lo) AS lo",
        "max(hi) AS hi",
        "max(centre) AS mean",
    ]
    sum_squares = "sum(n * (v + pow(mean - centre, 2))) AS squares"
    return sorted(
        collect_small(
            aggregate(
                with_columns(partial_stats_df, {"centre": bucket_mean}),
                ["bucket"],
                *merge_exprs,
                sum_squares,
            )
        )
    )
