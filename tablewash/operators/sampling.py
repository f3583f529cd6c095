"""Deterministic sampling strategies, and a check that a sample is representative of its table.

Rows are selected by a seeded hash (see ``hash_to_unit_interval``), so samples do not depend on row order or
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewash.frames import (
    aggregate,
    get_fields,
    limit_partitions,
    get_single_row,
    select_columns,
    with_columns,
)
from tablewash.functions.draws import DEFAULT_SEED, hash_to_unit_interval
from tablewash.functions.sql import Sql, count_true, is_in, literal, quote
from tablewash.functions.text import shape
from tablewash.functions.values import finite_double, is_scalar, missing
from tablewash.operators.profiling.frequencies import common_patterns
from tablewash.operators.profiling.outliers import iqr_bounds
from tablewash.operators.ranks import QUARTILES, column_ranks, rank_at
from tablewash.operators.reshape import unpivot_records, pad_column_report, melt
from tablewash.operators.sequences import with_preceding_sum
from tablewash.operators.skew import lookup_join, materialize


def sample_rows(
    df: DataFrame, row_key: str, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``n_rows`` rows with the smallest key hashes. Only the key column is read to select them."""
    hashed_df = df.selectExpr(
        quote(row_key), f"{hash_to_unit_interval(row_key, seed)} AS _draw"
    )
    sampled_keys = materialize(
        limit_partitions(hashed_df)
        .orderBy("_draw", quote(row_key))
        .limit(n_rows)
        .drop("_draw")
    )
    return lookup_join(df, sampled_keys, [row_key], "semi")


def sample_fraction(
    df: DataFrame, row_key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows whose key hash, scaled to the unit interval, is below ``fraction``."""
    return df.where(
        f"{hash_to_unit_interval(row_key, seed)} < {literal(float(fraction))}"
    )


def sample_by_content(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a table with no key by hashing each row's scalar values, so duplicates are kept or dropped together."""
    hash_args = ", ".join(
        [literal(seed), *(quote(field.name) for field in df.schema if is_scalar(field))]
    )
    return df.where(
        f"shiftrightunsigned(xxhash64({hash_args}), 32) < {literal(fraction * 2.0**32)}"
    )


def sample_stratified(
    df: DataFrame,
    row_key: str,
    strata: Sequence[str],
    fraction: float,
    min_rows: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``fraction`` of the rows, with at least ``min_rows`` from every stratum, including the null stratum.

    Adds ``weight``, the stratum size divided by its sample size, so that weighted metrics estimate the full table.
    """
    hashed_df = with_columns(df, {"_draw": hash_to_unit_interval(row_key, seed)})
    in_random_sample = f"_draw < {literal(float(fraction))}"
    stratum_sizes = materialize(
        aggregate(
            hashed_df,
            strata,
            "count(*) AS _size",
            f"count_if({in_random_sample}) AS _lucky",
        )
    )
    # Only strata with fewer than min_rows sampled rows need ranking, and those are small. In the other strata
    # each row gets its own window partition, so that no large stratum is ever sorted in one task.
    is_undersampled = f"_lucky < {min_rows}"
    candidates_df = lookup_join(
        hashed_df, stratum_sizes, strata, "inner", match_nulls=True
    ).where(f"{is_undersampled} OR {in_random_sample}")
    partition_by = ", ".join(
        [*map(quote, strata), f"IF({is_undersampled}, NULL, {quote(row_key)})"]
    )
    row_number = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY _draw, {quote(row_key)})"
    sample_df = with_columns(candidates_df, {"_place": row_number}).where(
        f"_place <= {max(min_rows, 1)}"
    )
    weight = f"_size / greatest(_lucky, least(_size, {min_rows}))"
    return sample_df.selectExpr(*map(quote, df.columns), f"{weight} AS weight")


def sample_rare(
    df: DataFrame,
    row_key: str,
    *,
    strata: Sequence[str] = (),
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    fraction: float = 0.01,
    rows_per_reason: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a sample guaranteed to include the rare rows needed to infer rules.

    Adds ``reasons``, a sorted, comma-separated list of the following, where "first" means in key hash order:

    * ``extreme``: the first row with the minimum, and the first with the maximum, of a ``numbers`` column;
    * ``missing``: the first row for each combination of missing columns;
    * ``outlier``: the first ``rows_per_reason`` rows outside the 1.5 IQR bounds of a ``numbers`` column;
    * ``random``: rows whose scaled key hash is below ``fraction``;
    * ``shape``: the first ``rows_per_reason`` rows for each rare pattern in a ``texts`` column;
    * ``stratum``: the first row for each value of ``strata``.
    """
    groups = [_sampling_group("missing", "", _missing_bitmask(df.schema), 1)]
    if strata:
        groups.append(_sampling_group("stratum", "", _stratum_key(strata), 1))
    if numbers:
        groups += _number_groups(df, numbers, rows_per_reason)
    if texts:
        groups += _shape_groups(df, texts, rows_per_reason)

    hashed_df = with_columns(df, {"_draw": hash_to_unit_interval(row_key, seed)})
    candidates_df = unpivot_records(hashed_df, groups, [row_key, "_draw"]).where(
        "_group IS NOT NULL"
    )
    row_number = f"row_number() OVER (PARTITION BY _group, _column, _reason ORDER BY _draw, {quote(row_key)})"
    # A constant limit lets Spark apply a window group limit before the shuffle.
    top_rows_df = with_columns(candidates_df, {"_place": row_number}).where(
        f"_place <= {max(rows_per_reason, 1)}"
    )
    reasons_df = aggregate(
        top_rows_df.where("_place <= _quota"),
        [row_key],
        "collect_set(_reason) AS _reasons",
    )

    in_random_sample = f"_draw < {literal(float(fraction))}"
    reasons = f"concat(coalesce(_reasons, array()), IF({in_random_sample}, array('random'), array()))"
    sample_df = lookup_join(hashed_df, materialize(reasons_df), [row_key]).where(
        f"_reasons IS NOT NULL OR {in_random_sample}"
    )
    return sample_df.selectExpr(
        *map(quote, df.columns), f"array_join(sort_array({reasons}), ',') AS reasons"
    )


def sample_fidelity(
    df: DataFrame,
    in_sample: Sql,
    categories: Sequence[str] = (),
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Compare each column's distribution in the rows matching ``in_sample`` against the full table.

    ``distance`` is the total variation distance, from 0 (identical) to 1. Each categorical value, including null,
    is its own bucket. Numeric values are bucketed by the table's deciles, with one extra bucket for null and
    non-finite values.
    """
    deciles = (
        column_ranks(df, numbers, {f"d{k}": rank_at(k, 10) for k in range(1, 10)})
        if numbers
        else {}
    )
    bucket_exprs = {name: f"string({quote(name)})" for name in categories}
    for field in get_fields(df, numbers):
        boundaries = (
            [deciles[field.name][f"d{k}"] for k in range(1, 10)]
            if field.name in deciles
            else []
        )
        bucket_exprs[field.name] = _decile_bucket(field, boundaries)

    flagged_df = with_columns(df, {"_sampled": in_sample})
    count_exprs = ("count(*) AS n_rows", "count_if(_sampled) AS n_sampled")
    n_rows, n_sampled = map(
        literal, get_single_row(flagged_df.selectExpr(*count_exprs))
    )
    counts_df = aggregate(
        melt(flagged_df, bucket_exprs, ["_sampled"], keep_nulls=True),
        ["column_name", "value"],
        *count_exprs,
    )
    frequency_diff = f"abs(n_rows / {n_rows} - try_divide(n_sampled, {n_sampled}))"
    distances_df = pad_column_report(
        aggregate(counts_df, ["column_name"], f"sum({frequency_diff}) / 2 AS distance"),
        bucket_exprs,
    )
    return distances_df.selectExpr(
        "column_name", f"{n_rows} AS n_rows", f"{n_sampled} AS n_sampled", "distance"
    )


def chunk_by_group(
    df: DataFrame,
    row_key: str,
    by: Sequence[str],
    order_by: Sequence[str],
    size_expr: Sql,
    chunk_size: int,
) -> DataFrame:
    """Assign each group's rows to chunks of about ``chunk_size``, ordered by ``order_by`` (nulls last).

    Returns ``row_key``, ``by``, ``row_size`` and ``chunk_no``. Rows are never split, so a chunk's total ``row_size``
    may exceed ``chunk_size`` by up to the size of its last row.
    """
    required_cols = dict.fromkeys([row_key, *by, *order_by])
    sized_df = df.selectExpr(
        *map(quote, required_cols), f"bigint({size_expr}) AS row_size"
    )
    sort_exprs = [
        expr for name in order_by for expr in (f"{quote(name)} IS NULL", quote(name))
    ]
    offsets_df = with_preceding_sum(
        sized_df, {"_offset": "row_size"}, by, [*sort_exprs, quote(row_key)]
    )
    return select_columns(
        with_columns(offsets_df, {"chunk_no": f"_offset DIV {chunk_size}"}),
        [row_key, *by, "row_size", "chunk_no"],
    )


def _sampling_group(
    reason: str, column: str, group_key: Sql, quota: int
) -> dict[str, Sql]:
    """Build a spec for sampling the first ``quota`` rows per ``group_key``. Rows with a null key are excluded."""
    return {
        "_reason": literal(reason),
        "_column": literal(column),
        "_group": group_key,
        "_quota": str(quota),
    }


def _stratum_key(strata: Sequence[str]) -> Sql:
    """Encode a row's stratum as a string. Each part is length-prefixed to prevent collisions between strata."""
    string_exprs = (f"string({quote(name)})" for name in strata)
    parts = (
        f"coalesce(concat(string(length({expr})), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"concat({', '.join(parts)})"


def _missing_bitmask(fields: Iterable[StructField]) -> Sql:
    """Encode a row's missing columns as a bitmask, which sorts faster than names. Null if none are missing."""
    masks = [
        " + ".join(
            f"IF({missing(field)}, {1 << bit}L, 0L)" for bit, field in enumerate(batch)
        )
        for batch in batched(fields, 63)
    ]
    return f"nullif(concat_ws(',', {', '.join(f'string({mask})' for mask in masks)}), '{','.join('0' * len(masks))}')"


def _number_groups(
    df: DataFrame, numbers: Sequence[str], rows_per_reason: int
) -> list[Mapping[str, Sql]]:
    groups = []
    for name, stats in column_ranks(
        df, numbers, QUARTILES | {"least": "1", "most": "n"}
    ).items():
        value = f"nanvl(double({quote(name)}), NULL)"
        extreme_label = f"CASE {value} WHEN {literal(stats.least)} THEN 'min' WHEN {literal(stats.most)} THEN 'max' END"
        lo, hi = map(literal, iqr_bounds(stats.q1, stats.q3))
        groups.append(_sampling_group("extreme", name, extreme_label, 1))
        groups.append(
            _sampling_group(
                "outlier",
                name,
                f"IF({value} NOT BETWEEN {lo} AND {hi}, 'beyond', NULL)",
                rows_per_reason,
            )
        )
    return groups


def _shape_groups(
    df: DataFrame, texts: Sequence[str], rows_per_reason: int
) -> list[Mapping[str, Sql]]:
    groups = []
    for name, frequent_patterns in common_patterns(df, texts).items():
        pattern = shape(quote(name))
        groups.append(
            _sampling_group(
                "shape",
                name,
                f"IF({is_in(pattern, map(literal, frequent_patterns))}, NULL, {pattern})",
                rows_per_reason,
            )
        )
    return groups


def _decile_bucket(field: StructField, boundaries: Sequence[float]) -> Sql:
    value = finite_double(field)
    return f"IF({value} IS NULL, NULL, string({count_true(f'{literal(boundary)} < {value}' for boundary in boundaries)}))"
