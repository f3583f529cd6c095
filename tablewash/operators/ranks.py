"""Exact order statistics without a global sort.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here each pass builds a
histogram instead, keeps only the bucket that contains the target rank, and subdivides that bucket in the
next pass. Only histograms are shuffled. Two passes are typical, and doubles need at most about five,
as each pass narrows a bucket by a factor of 4,096.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tablewash.frames import (
    aggregate,
    collect_small,
    get_fields,
    select_columns,
    stack,
    with_columns,
)
from tablewash.functions.sql import Sql, literal, quote, explode_records
from tablewash.functions.values import finite_double
from tablewash.operators.reshape import melt
from tablewash.operators.skew import SizedTable, lookup_join, materialize

_FAN_OUT = 4096
# A bucket with at most this many rows is resolved with exact per-value counts.
_RESOLVABLE_ROWS = 200_000
_LINEAR_BUCKET = (
    f"floor(CAST(value - _lo AS DOUBLE) / CAST(_hi - _lo AS DOUBLE) * {_FAN_OUT})"
)


def rank_at(numerator: int, denominator: int) -> Sql:
    """Return SQL for the rank ``ceiling(n * numerator / denominator)``, using exact integer arithmetic."""
    return f"((n * {numerator} + {denominator - 1}) DIV {denominator})"


QUARTILES = {"q1": rank_at(1, 4), "q3": rank_at(3, 4)}


def values_at_ranks(
    values_df: DataFrame,
    by: Sequence[str],
    ranks: Mapping[str, Sql],
    *,
    weight: Sql = "1",
    resolvable_rows: int = _RESOLVABLE_ROWS,
) -> DataFrame:
    """Find the values at the given ascending ranks within each group.

    ``values_df`` has the ``by`` columns (at least one) and a finite, non-null numeric ``value``. Each rank
    is an expression of the group size ``n``, from 1 to ``n``. Each row is counted ``weight`` times, which must
    be a positive integer. Returns ``by``, ``n`` and one column per rank, with the same type as ``value``.
    """
    values_df = values_df.selectExpr(
        *map(quote, by), "value", f"{weight} AS _weight", f"{_cell('value')} AS _cell"
    )
    targets = explode_records(
        {"_target": literal(name), "_rank": f"bigint({rank})"}
        for name, rank in ranks.items()
    )
    group_size = f"sum(_size) OVER (PARTITION BY {', '.join(map(quote, by))}) AS n"
    brackets_df = _select_rank_bucket(
        _histogram(values_df, by, ["_cell"])
        .selectExpr("*", group_size)
        .selectExpr("*", targets),
        by,
    )

    resolved_dfs = []
    while True:
        state = materialize(
            brackets_df, "max(IF(_lo < _hi, _size, NULL)) AS largest_open"
        )
        resolved_dfs.append(state.table.where("_lo = _hi"))
        if state.figures["largest_open"] is None:
            break
        bucket_exprs = {
            "_bucket": _LINEAR_BUCKET,
            "_exact": f"IF(_size <= {resolvable_rows}, value, NULL)",
        }
        candidates_df = with_columns(
            _join_unresolved_brackets(values_df, state, by), bucket_exprs
        )
        brackets_df = _select_rank_bucket(
            _histogram(
                candidates_df, [*by, "n", "_target", "_rank"], list(bucket_exprs)
            ),
            by,
        )
        if state.figures["largest_open"] <= resolvable_rows:
            resolved_dfs.append(brackets_df)
            break

    pivot_exprs = (
        f"max(IF(_target = {literal(name)}, _lo, NULL)) AS {quote(name)}"
        for name in ranks
    )
    return aggregate(stack(resolved_dfs), [*by, "n"], *pivot_exprs)


def column_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Mapping[str, Sql]
) -> dict[str, Row]:
    """Return each numeric column's finite values at ``ranks`` as doubles, omitting columns with no finite values."""
    values_df = melt(
        df, {field.name: finite_double(field) for field in get_fields(df, columns)}
    )
    return {
        row.column_name: row
        for row in collect_small(values_at_ranks(values_df, ["column_name"], ranks))
    }


def _cell(value: Sql) -> Sql:
    """Return the first-pass bucket, on a log scale so that outliers cannot force all other values into one bucket.

    The offset makes the logarithm of the smallest double positive, which preserves bucket order.
    """
    return f"IF({value} = 0, 0, floor(signum({value}) * (log2(abs(double({value}))) + 1100) * {_FAN_OUT}))"


def _join_unresolved_brackets(
    values_df: DataFrame, state: SizedTable, by: Sequence[str]
) -> DataFrame:
    """Join each bracket that still spans multiple distinct values to the values in its range."""
    unresolved_df = state.table.where("_lo < _hi")
    if state.fits_broadcast:
        # A semi join on one integer filters out nearly all values and is much cheaper than the join on the group keys.
        cells = state.bounding(unresolved_df.selectExpr(f"{_cell('_lo')} AS _cell"))
        values_df = lookup_join(values_df, cells, ["_cell"], "semi")
    joined_df = lookup_join(
        values_df, state.bounding(unresolved_df), by, "inner", match_nulls=True
    )
    return joined_df.where("value BETWEEN _lo AND _hi")


def _histogram(
    values_df: DataFrame, by: Sequence[str], bucket_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's size, min and max, and the number of values ``_below`` it within its group."""
    buckets_df = aggregate(
        values_df,
        [*by, *bucket_cols],
        "sum(_weight) AS _size",
        "min(value) AS _lo",
        "max(value) AS _hi",
    )
    window = f"PARTITION BY {', '.join(map(quote, by))} ORDER BY _lo ROWS UNBOUNDED PRECEDING"
    return buckets_df.selectExpr("*", f"sum(_size) OVER ({window}) - _size AS _below")


def _select_rank_bucket(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target rank, and make the rank relative to that bucket's start."""
    matched_df = histogram_df.where("_rank > _below AND _rank <= _below + _size")
    rebased_df = with_columns(matched_df, {"_rank": "_rank - _below"})
    return select_columns(
        rebased_df, [*by, "n", "_target", "_rank", "_size", "_lo", "_hi"]
    )
