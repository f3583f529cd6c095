"""Skew-resistant running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which fails when a placeholder account, or the absence of any
grouping key, puts much of a table in one group. Here such groups are range-partitioned at sampled
boundaries. Each range is its own window partition, and a table with one row per range carries over the
aggregate of the preceding ranges. Without large groups this reduces to a plain window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tablewash.frames import aggregate, collect_small, materialize_locally, with_columns
from tablewash.functions.sql import Sql, quote, struct
from tablewash.operators.skew import join_on, sample_for_partitioning

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over preceding rows, defined by three SQL expression templates."""

    over_rows: str
    of_piece: str
    combined: str


LAST_NON_NULL = RunningAggregate(
    over_rows="last({value}, true)",
    of_piece="max_by({value}, IF({value} IS NULL, NULL, {position}))",
    combined="coalesce({within}, {carried})",
)
RUNNING_SUM = RunningAggregate(
    over_rows="sum({value})",
    of_piece="sum({value})",
    combined="coalesce({within}, 0) + coalesce({carried}, 0)",
)
RUNNING_MIN = RunningAggregate(
    over_rows="min({value})",
    of_piece="min({value})",
    combined="least({within}, {carried})",
)


def with_previous(
    df: DataFrame,
    value_exprs: Mapping[str, Sql],
    by: Sequence[str],
    order_by: Sequence[Sql],
    at_most: int | None = None,
) -> DataFrame:
    """Add a column per named expression with its last non-null value among the group's preceding rows.

    ``order_by`` must be unique within each group. Null keys form their own group, and without ``by``
    the whole table is one group. Passing ``at_most``, an upper bound on the row count, saves a scan.
    """
    return with_running_aggregates(
        df,
        {name: (LAST_NON_NULL, sql) for name, sql in value_exprs.items()},
        by,
        order_by,
        at_most,
    )


def with_preceding_sum(
    df: DataFrame,
    value_exprs: Mapping[str, Sql],
    by: Sequence[str],
    order_by: Sequence[Sql],
) -> DataFrame:
    """Add a column per named expression with its sum over the group's preceding rows, or 0 for the first row."""
    return with_running_aggregates(
        df,
        {name: (RUNNING_SUM, sql) for name, sql in value_exprs.items()},
        by,
        order_by,
    )


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[RunningAggregate, Sql]],
    by: Sequence[str],
    order_by: Sequence[Sql],
    at_most: int | None = None,
) -> DataFrame:
    """Add a column per named aggregate, computed over the group's preceding rows. All aggregates share one sort."""
    sort_key = struct({f"part{index}": sql for index, sql in enumerate(order_by)})
    partitioned_df = _split_large_groups(df, by, sort_key, at_most)
    local_window = _over_clause(
        [*map(quote, by), *([] if partitioned_df is None else ["_piece"])], order_by
    )
    local_exprs = {
        name: f"{agg.over_rows.format(value=sql)} {local_window}"
        for name, (agg, sql) in aggregates.items()
    }
    if partitioned_df is None:
        unsplit_exprs = {
            name: agg.combined.format(within=local_exprs[name], carried="NULL")
            for name, (agg, _) in aggregates.items()
        }
        return with_columns(df, unsplit_exprs)

    carry_window = _over_clause([quote(name) for name in by], ["_piece"])
    partial_exprs = []
    carry_exprs = {}
    result_exprs = {}
    for index, (name, (agg, sql)) in enumerate(aggregates.items()):
        alias = f"_carried{index}"
        partial_exprs.append(
            f"{agg.of_piece.format(value=sql, position=sort_key)} AS {alias}"
        )
        carry_exprs[alias] = f"{agg.over_rows.format(value=alias)} {carry_window}"
        result_exprs[name] = agg.combined.format(within=quote(name), carried=alias)
    carry_df = with_columns(
        aggregate(partitioned_df.where("_is_cut"), [*by, "_piece"], *partial_exprs),
        carry_exprs,
    )
    # Safe to broadcast: there is one row per range, and sample_for_partitioning bounds the number of ranges.
    joined_df = join_on(
        with_columns(partitioned_df, local_exprs),
        broadcast(carry_df),
        [*by, "_piece"],
        "left",
        match_nulls=True,
    )
    return with_columns(joined_df, result_exprs).drop("_piece", "_is_cut", *carry_exprs)


def with_range_partition(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Add the range index ``_piece``: the number of boundaries in the sorted array ``_cuts`` that are <= ``_position``.

    This is a binary search, unrolled into projections so that it stays inside whole-stage code generation.
    """
    partitioned_df = with_columns(df, {"_piece": "0"})
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        next_index = (
            f"_piece + IF(get(_cuts, _piece + {step - 1}) <= _position, {step}, 0)"
        )
        partitioned_df = with_columns(partitioned_df, {"_piece": next_index})
    return partitioned_df


def _over_clause(partition_by: Sequence[Sql], order_by: Sequence[Sql]) -> Sql:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"


def _split_large_groups(
    df: DataFrame, by: Sequence[str], sort_key: Sql, at_most: int | None
) -> DataFrame | None:
    """Add the range index ``_piece`` and flag split groups with ``_is_cut``. Return ``None`` if no group is split."""
    sampling_result = sample_for_partitioning(
        df.selectExpr(*map(quote, by), f"{sort_key} AS _position"), at_most
    )
    if sampling_result is None:
        return None
    sample_df, samples_per_partition = sampling_result
    row_number = (
        f"count(*) {_over_clause([quote(name) for name in by], ['_position'])} + 1"
    )
    boundary_rows_df = with_columns(sample_df, {"_place": row_number}).where(
        f"_place % {samples_per_partition} = 0"
    )
    boundaries_df = materialize_locally(
        aggregate(boundary_rows_df, by, "sort_array(collect_list(_position)) AS _cuts")
    )
    max_boundaries = max(
        (row.n for row in collect_small(boundaries_df.selectExpr("size(_cuts) AS n"))),
        default=0,
    )
    if max_boundaries == 0:
        return None

    if by:
        with_boundaries_df = join_on(
            df, broadcast(boundaries_df), by, "left", match_nulls=True
        )
    else:
        with_boundaries_df = df.withColumn("_cuts", boundaries_df.scalar())
    with_boundaries_df = with_columns(
        with_boundaries_df, {"_is_cut": "_cuts IS NOT NULL", "_position": sort_key}
    )
    return with_range_partition(with_boundaries_df, max_boundaries).drop(
        "_cuts", "_position"
    )
