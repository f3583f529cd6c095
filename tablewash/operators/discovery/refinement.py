"""Refine range rules incrementally by week, using stored statistics instead of rescanning historical data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DateType

from tablewash.frames import aggregate, collect_small, get_fields, with_columns
from tablewash.functions.shares import exact_fraction_of
from tablewash.functions.sql import array, literal, quote, typed_literal
from tablewash.functions.times import truncate_to_week
from tablewash.functions.values import finite_double
from tablewash.operators.ranks import rank_at, values_at_ranks
from tablewash.operators.reshape import melt

# A week's observed range excludes the lowest and the highest 2% of its values.
_WEEKLY_RANGE_RANKS = {"lo": rank_at(1, 50), "hi": rank_at(49, 50)}
# Batch size for backfills. The number of aggregated rows per scan grows quadratically with it.
_WEEKS_PER_SCAN = 104


class WeeklyRuleStats(NamedTuple):
    """One week's statistics for a column's range rule, with the resulting bounds."""

    column_name: str
    week_start: date
    n: int
    n_violations: int
    status: str
    lo: float
    hi: float
    total_n: int
    total_violations: int


WEEKLY_RULE_STATS_SCHEMA = (
    "column_name string, week_start date, n bigint, n_violations bigint, status string, "
    "lo double, hi double, total_n bigint, total_violations bigint"
)


def refine_ranges(
    df: DataFrame,
    columns: Sequence[str],
    time_column: str,
    latest_stats: Mapping[str, WeeklyRuleStats] | None = None,
    tolerance: float = 0.04,
) -> list[WeeklyRuleStats]:
    """Update each column's range rule for each Monday-to-Sunday week in ``df``, in chronological order.

    The first week's observed range is the initial proposal. The rule is ``kept`` while the violation rate among
    a week's finite values is at most ``tolerance``; otherwise it is widened to cover that week's range and
    ``proposed`` again. ``latest_stats`` holds each column's last statistics, which must predate all weeks in ``df``.
    """
    latest_stats = dict(latest_stats or {})
    value_exprs = {
        field.name: finite_double(field) for field in get_fields(df, columns)
    }
    with_week_df = with_columns(
        df, {"_week": truncate_to_week(quote(time_column))}
    ).where("_week IS NOT NULL")
    values_df = melt(with_week_df, value_exprs, ["_week"]).withColumnRenamed(
        "_week", "week"
    )
    ranges_by_week = defaultdict(list)
    for week_range in collect_small(
        values_at_ranks(values_df, ["column_name", "week"], _WEEKLY_RANGE_RANKS)
    ):
        if (
            week_range.column_name in latest_stats
            and week_range.week <= latest_stats[week_range.column_name].week_start
        ):
            raise ValueError(
                f"{week_range.n} values of {week_range.column_name} fall into the settled week of {week_range.week}"
            )
        ranges_by_week[week_range.week].append(week_range)

    history = []
    for weeks in batched(sorted(ranges_by_week), _WEEKS_PER_SCAN):
        batch_ranges = [
            week_range for week in weeks for week_range in ranges_by_week[week]
        ]
        tail_counts = _count_tails(values_df, batch_ranges, latest_stats)
        for week_range in batch_ranges:
            stats = _update_range(
                latest_stats.get(week_range.column_name),
                week_range,
                tail_counts[week_range.column_name, week_range.week],
                tolerance,
            )
            latest_stats[week_range.column_name] = stats
            history.append(stats)
    return history


def _count_tails(
    values_df: DataFrame,
    batch_ranges: Sequence[Row],
    latest_stats: Mapping[str, WeeklyRuleStats],
) -> dict[tuple[str, date], list[Row]]:
    """Count each week's outliers, binned by the nearest candidate bound they violate.

    Each week's rule depends on the previous week, but its bounds always come from an earlier range. One
    scan against all candidate bounds is therefore enough for every week, regardless of how the rule changes.
    """
    candidate_ranges = defaultdict(list)
    for bounds in (*latest_stats.values(), *batch_ranges):
        candidate_ranges[bounds.column_name].append(bounds)
    outlier_cases = []
    lower_cases = []
    upper_cases = []
    for name, ranges in candidate_ranges.items():
        when_clause = f"WHEN {literal(name)} THEN"
        outlier_cases.append(
            f"{when_clause} value NOT BETWEEN {literal(ranges[0].lo)} AND {literal(ranges[0].hi)}"
        )
        lower_cases.append(
            f"{when_clause} array_min(filter({array(literal(r.lo) for r in ranges)}, lo -> lo > value))"
        )
        upper_cases.append(
            f"{when_clause} array_max(filter({array(literal(r.hi) for r in ranges)}, hi -> hi < value))"
        )
    is_outlier, under_lo, over_hi = (
        f"CASE column_name {' '.join(cases)} END"
        for cases in (outlier_cases, lower_cases, upper_cases)
    )

    first_week, last_week = (
        typed_literal(week_range.week, DateType())
        for week_range in (batch_ranges[0], batch_ranges[-1])
    )
    outliers_df = values_df.where(
        f"week BETWEEN {first_week} AND {last_week} AND {is_outlier}"
    )
    binned_df = with_columns(outliers_df, {"under_lo": under_lo, "over_hi": over_hi})
    counts_df = aggregate(
        binned_df, ["column_name", "week", "under_lo", "over_hi"], "count(*) AS n"
    )
    tail_counts = defaultdict(list)
    for row in collect_small(
        counts_df, limit=len(candidate_ranges) * 2 * (_WEEKS_PER_SCAN + 2) ** 2
    ):
        tail_counts[row.column_name, row.week].append(row)
    return tail_counts


def _update_range(
    previous: WeeklyRuleStats | None,
    week_range: Row,
    tail_counts: Sequence[Row],
    tolerance: float,
) -> WeeklyRuleStats:
    if previous is None:
        return WeeklyRuleStats(
            week_range.column_name,
            week_range.week,
            week_range.n,
            0,
            "proposed",
            week_range.lo,
            week_range.hi,
            week_range.n,
            0,
        )
    n_below = sum(
        tail.n
        for tail in tail_counts
        if tail.under_lo is not None and tail.under_lo <= previous.lo
    )
    n_above = sum(
        tail.n
        for tail in tail_counts
        if tail.over_hi is not None and tail.over_hi >= previous.hi
    )
    updated = previous._replace(
        week_start=week_range.week,
        n=week_range.n,
        n_violations=n_below + n_above,
        status="kept",
        total_n=previous.total_n + week_range.n,
        total_violations=previous.total_violations + n_below + n_above,
    )
    if updated.n_violations <= exact_fraction_of(week_range.n, tolerance):
        return updated
    return updated._replace(
        status="proposed",
        lo=min(previous.lo, week_range.lo),
        hi=max(previous.hi, week_range.hi),
    )
