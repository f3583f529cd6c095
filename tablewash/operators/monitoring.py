"""Monitor data quality over time. The counting operators support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.types import StructType

from tablewash.frames import aggregate, with_columns
from tablewash.functions.shares import ratio_at_most
from tablewash.functions.sql import Sql, any_of, count_where, literal, quote
from tablewash.functions.times import truncate_to_day
from tablewash.operators.reshape import melt, summarize
from tablewash.plans.expressions import applies, breaks
from tablewash.plans.rules import Rule
from tablewash.plans.usability import require_usable


@dataclass(frozen=True)
class AlertPolicy:
    """Alert on windows with at least ``min_rows`` rows, of which more than ``max_share`` violate any of ``faults``."""

    faults: Sequence[Rule]
    length: str = "24 hours"
    slide: str = "6 hours"
    min_rows: int = 20
    max_share: float = 0.1


def violates_any(rules: Sequence[Rule], schema: StructType) -> Sql:
    """Return a predicate that is true for rows violating at least one row-level rule. It is never null."""
    require_usable(rules, schema)
    return any_of(breaks(rule, schema) for rule in rules)


def daily_violations(df: DataFrame, rules: Sequence[Rule], time_col: str) -> DataFrame:
    """Count violations of each row-level rule per calendar day of ``time_col``, excluding null timestamps.

    Returns ``window_start``, ``rule_id``, ``n_rows``, ``n_applicable`` and ``n_violations``. Streaming
    state is one row per day, so no watermark is needed and late data is always counted.
    """
    require_usable(rules, df.schema)
    conditions = {
        rule.rule_id: (applies(rule, df.schema), breaks(rule, df.schema))
        for rule in rules
    }
    metrics = {
        rule_id: {
            "n_rows": "count(*)",
            "n_applicable": count_where(applicable),
            "n_violations": count_where(violated),
        }
        for rule_id, (applicable, violated) in (
            conditions or {"": ("false", "false")}
        ).items()
    }
    timestamped_df = df.where(f"{quote(time_col)} IS NOT NULL")
    dated_df = with_columns(
        timestamped_df,
        {"_day": f"CAST({truncate_to_day(quote(time_col))} AS TIMESTAMP_NTZ)"},
    )
    counts_df = summarize(dated_df, metrics, "rule_id", ["_day"]).withColumnRenamed(
        "_day", "window_start"
    )
    return counts_df if rules else counts_df.where("rule_id != ''")


def sliding_alerts(
    df: DataFrame, policy: AlertPolicy, time_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return ``window_start``, ``group_by``, ``n_rows``, ``n_faulty`` and ``alert`` per sliding window and group."""
    counts_df = df.groupBy(
        window(quote(time_col), policy.length, policy.slide), *map(quote, group_by)
    ).agg(
        expr("count(*) AS n_rows"),
        expr(f"{count_where(violates_any(policy.faults, df.schema))} AS n_faulty"),
    )
    alert = f"n_rows >= {policy.min_rows} AND NOT {ratio_at_most('n_faulty', 'n_rows', policy.max_share)}"
    return counts_df.selectExpr(
        "window.start AS window_start",
        *map(quote, group_by),
        "n_rows",
        "n_faulty",
        f"{alert} AS alert",
    )


def forecast_rates(
    daily_df: DataFrame, history_days: int = 7, threshold: float = 0.03
) -> DataFrame:
    """Forecast each rule's violation rate one day ahead from the output of ``daily_violations``.

    ``expected`` extrapolates a least-squares trend over the preceding ``history_days`` days, all of which must
    have data. ``actual`` is the observed rate, if any, and ``alert`` is true when ``expected`` exceeds ``threshold``.
    """
    if history_days < 2:
        raise ValueError("a trend needs at least two days of history")
    # Explode each day's rate into one row for that day and one for each later day whose forecast uses it.
    rates_df = daily_df.selectExpr(
        "rule_id",
        "window_start",
        "n_violations / n_rows AS rate",
        f"explode(sequence(0, {history_days})) AS age",
    )
    trends_df = aggregate(
        with_columns(
            rates_df,
            {"forecast_date": f"date_add({truncate_to_day('window_start')}, age)"},
        ),
        ["rule_id", "forecast_date"],
        "count_if(age > 0) AS n_days",
        "regr_intercept(rate, -age) FILTER (WHERE age > 0) AS trend",
        "max(rate) FILTER (WHERE age = 0) AS actual",
    )
    expected = "round(least(greatest(trend, 0), 1), 9)"
    return trends_df.where(f"n_days = {history_days}").selectExpr(
        "rule_id",
        "forecast_date",
        f"{expected} AS expected",
        "actual",
        f"{expected} > {literal(threshold)} AS alert",
    )


def find_hotspots(
    df: DataFrame,
    rules: Sequence[Rule],
    segments: Mapping[str, Sql],
    min_rows: int = 20,
    min_z: float = 4.0,
) -> DataFrame:
    """Find segment values (e.g. a vehicle or a day) with a significantly elevated fault rate.

    Returns ``segment``, ``value``, ``n_rows``, ``n_faulty`` and ``z_score``, the excess over the overall fault
    rate in binomial standard deviations. Fixing a root cause upstream is cheaper than repairing the affected rows.
    """
    flagged_df = with_columns(df, {"_faulty": violates_any(rules, df.schema)})
    long_df = melt(
        flagged_df,
        {name: f"string({sql})" for name, sql in segments.items()},
        ["_faulty"],
    )
    counts_df = aggregate(
        long_df,
        ["column_name", "value"],
        "count(*) AS n_rows",
        "count_if(_faulty) AS n_faulty",
    )
    stats_df = counts_df.where(f"n_rows >= {min_rows}").withColumn(
        "rate", flagged_df.selectExpr("avg(int(_faulty))").scalar()
    )
    z_score = "try_divide(n_faulty - n_rows * rate, sqrt(n_rows * rate * (1 - rate)))"
    scored_df = stats_df.selectExpr(
        "column_name AS segment", "value", "n_rows", "n_faulty", f"{z_score} AS z_score"
    )
    return scored_df.where(f"z_score >= {literal(float(min_z))}")
