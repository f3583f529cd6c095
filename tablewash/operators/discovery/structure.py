"""Discovery of candidate keys and monotonic columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tablewash.frames import (
    aggregate,
    collect_small,
    get_fields,
    create_local_dataframe,
)
from tablewash.functions.shares import ratio_at_most, exact_fraction_of
from tablewash.functions.sql import count_where, quote
from tablewash.functions.values import HLL_PRECISION, none_missing
from tablewash.operators.reshape import count_keys, compute_partial_sketches, summarize
from tablewash.operators.validation import DEFAULT_TOLERANCE, with_lagged_values

Key = tuple[str, ...]

# An HLL estimate this far below the true distinct count would be off by twelve standard errors.
_SKETCH_MARGIN = 0.9


def filter_candidate_keys(
    df: DataFrame, keys: Sequence[Key], min_support: float
) -> list[Key]:
    """Return the keys whose distinct ratio may reach ``min_support``, based on HyperLogLog sketches.

    This scan shuffles no input rows and avoids exact distinct counts for keys that are clearly not unique.
    """
    hash_exprs, agg_exprs = {}, {}
    for i, key in enumerate(keys):
        hash_col = f"_hash{i}"
        hash_exprs[hash_col] = (
            f"IF({none_missing(get_fields(df, key))}, xxhash64({', '.join(map(quote, key))}), NULL)"
        )
        agg_exprs[str(i)] = {
            "n": f"count({hash_col})",
            "sketch": f"hll_sketch_agg({hash_col}, {HLL_PRECISION})",
        }
    merge_exprs = (
        "sum(n) AS n",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS estimate",
    )
    estimates = (
        collect_small(
            aggregate(
                compute_partial_sketches(df, hash_exprs, agg_exprs, "key_no"),
                ["key_no"],
                *merge_exprs,
            )
        )
        if keys
        else []
    )
    return [
        keys[int(key_no)]
        for key_no, n, estimate in estimates
        if n and estimate + 2 >= _SKETCH_MARGIN * min_support * n
    ]


def discover_keys(
    df: DataFrame, columns: Sequence[str], max_size: int = 3, min_support: float = 0.95
) -> DataFrame:
    """Find minimal column combinations that are nearly unique, ignoring rows with a missing key value.

    Returns ``column_names``, ``n_applicable``, the exact ``n_distinct`` and their ratio ``support``. A combination
    is counted exactly only if it passes the sketch filter and all its subsets are known to be below ``min_support``.
    """
    all_keys = [
        key
        for size in range(1, max_size + 1)
        for key in combinations(sorted(columns), size)
    ]
    candidates = filter_candidate_keys(df, all_keys, min_support)
    discovered_keys: dict[Key, tuple[int, int]] = {}
    while candidates:
        minimal_keys = [
            key for key in candidates if not _is_superset_of_any(key, candidates)
        ]
        counts_df = aggregate(
            count_keys(df, minimal_keys),
            ["key_no"],
            "sum(n) AS n",
            "count(*) AS n_distinct",
        )
        for key_no, n_applicable, n_distinct in collect_small(counts_df):
            if n_distinct >= exact_fraction_of(n_applicable, min_support):
                discovered_keys[minimal_keys[key_no]] = (n_applicable, n_distinct)
        candidates = [
            key
            for key in candidates
            if key not in minimal_keys and not _is_superset_of_any(key, discovered_keys)
        ]
    rows = [
        (",".join(key), n, n_distinct, n_distinct / n)
        for key, (n, n_distinct) in discovered_keys.items()
    ]
    schema = (
        "column_names string, n_applicable bigint, n_distinct bigint, support double"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def _is_superset_of_any(key: Key, other_keys: Iterable[Key]) -> bool:
    return any(set(other) < set(key) for other in other_keys)


def discover_monotonic(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    order: Sequence[str],
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Count each column's increases and decreases within groups and classify its ``direction``.

    A column is ``rising`` if the fraction of decreasing steps is at most ``tolerance``, else ``falling`` if the
    same holds for increasing steps, else ``none``. ``order`` must be unique within each group.
    """
    lagged_df, lag_pairs = with_lagged_values(df, columns, by, order)
    agg_exprs = {
        name: {
            "n_steps": f"count({previous}, {current})",
            "n_up": count_where(f"{current} > {previous}"),
            "n_down": count_where(f"{current} < {previous}"),
        }
        for name, (previous, current) in lag_pairs.items()
    }
    direction = (
        f"CASE WHEN n_steps = 0 THEN 'none' WHEN {ratio_at_most('n_down', 'n_steps', tolerance)} THEN 'rising' "
        f"WHEN {ratio_at_most('n_up', 'n_steps', tolerance)} THEN 'falling' ELSE 'none' END"
    )
    return summarize(lagged_df, agg_exprs).selectExpr("*", f"{direction} AS direction")
