"""Histograms and exact statistics. Nulls, NaN and infinities are always excluded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewash.frames import (
    aggregate,
    collect_small,
    get_fields,
    create_local_dataframe,
)
from tablewash.functions.sql import Sql, literal, quote
from tablewash.functions.times import truncate_to_day
from tablewash.functions.values import finite_double, is_text
from tablewash.operators.ranks import values_at_ranks
from tablewash.operators.reshape import melt, summarize

_QUARTILE_INDEXES = {"q1": 1, "median": 2, "q3": 3}
_CALENDAR_UNITS = ("day", "week", "month", "year")


@dataclass(frozen=True)
class BinSpec:
    """Equal-width bins for the double expression ``value``. Bins are left-closed, and the last includes ``hi``."""

    value: Sql
    lo: float
    hi: float
    n_bins: int

    @property
    def bin(self) -> Sql:
        """SQL expression for the bin index. Out-of-range values are clamped; a zero-width range has one bin."""
        index_expr = "0"
        if self.lo < self.hi:
            scaled = f"{self.n_bins} * ({self.value} - {literal(self.lo)}) / {literal(self.hi - self.lo)}"
            index_expr = f"int(least(greatest(floor({scaled}), 0), {self.n_bins - 1}))"
        return f"IF({self.value} IS NULL, NULL, {index_expr})"

    def edges(self) -> list[tuple[int, float, float]]:
        """Return each bin's index, lower edge and upper edge."""
        if self.lo == self.hi:
            return [(0, self.lo, self.hi)]
        boundaries = [
            self.lo + index * (self.hi - self.lo) / self.n_bins
            for index in range(self.n_bins + 1)
        ]
        return [
            (index, boundaries[index], boundaries[index + 1])
            for index in range(self.n_bins)
        ]


def histogram(df: DataFrame, columns: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Return ``bin``, ``lo``, ``hi`` and ``n`` for equal-width bins between each numeric column's min and max."""
    return count_bins(df, fit_bin_specs(df, columns, n_bins))


def fit_bin_specs(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, BinSpec]:
    """Fit a ``BinSpec`` to each numeric column's finite range, skipping columns with no finite values."""
    value_exprs = {
        field.name: finite_double(field) for field in get_fields(df, columns)
    }
    bounds_df = summarize(
        df,
        {
            name: {"lo": f"min({expr})", "hi": f"max({expr})"}
            for name, expr in value_exprs.items()
        },
    )
    return {
        name: BinSpec(value_exprs[name], lo, hi, n_bins)
        for name, lo, hi in collect_small(bounds_df)
        if lo is not None
    }


def count_bins(df: DataFrame, bin_specs: Mapping[str, BinSpec]) -> DataFrame:
    """Count the values per bin for each column in ``bin_specs``, including empty bins."""
    edges = [(name, *edge) for name, spec in bin_specs.items() for edge in spec.edges()]
    bins_df = create_local_dataframe(
        df.sparkSession, edges, "column_name string, bin int, lo double, hi double"
    )
    if not bin_specs:
        return bins_df.selectExpr("*", "0L AS n")
    binned_df = melt(
        df, {name: spec.bin for name, spec in bin_specs.items()}
    ).withColumnRenamed("value", "bin")
    counts_df = aggregate(binned_df, ["column_name", "bin"], "count(*) AS n")
    return bins_df.join(counts_df, ["column_name", "bin"], "left").fillna(0, ["n"])


def time_histogram(
    df: DataFrame, columns: Sequence[str], unit: str = "day"
) -> DataFrame:
    """Return ``bin_date`` and ``n`` for every calendar ``unit`` from each column's earliest value to its latest."""
    if unit not in _CALENDAR_UNITS:
        raise ValueError(f"unit must be one of {_CALENDAR_UNITS}, not {unit!r}")
    day_exprs = {name: truncate_to_day(quote(name)) for name in columns}
    bin_starts = (
        day_exprs
        if unit == "day"
        else {name: f"trunc({day}, '{unit}')" for name, day in day_exprs.items()}
    )
    counts_df = aggregate(
        melt(df, bin_starts), ["column_name", "value"], "count(*) AS n"
    )
    # The window has one row per non-empty bin, so the date range bounds its size. Each row generates the empty bins after it.
    gap_end = "coalesce(lead(value) OVER (PARTITION BY column_name ORDER BY value) - 1, value)"
    filled_df = counts_df.selectExpr("*", f"{gap_end} AS gap_end").selectExpr(
        "*", f"explode(sequence(value, gap_end, INTERVAL 1 {unit})) AS bin_date"
    )
    return filled_df.selectExpr(
        "column_name", "bin_date", "IF(bin_date = value, n, 0) AS n"
    )


def statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean``, ``stddev`` and exact, interpolated quartiles. Text columns use string length."""
    value_exprs = {
        field.name: (
            f"double(length({quote(field.name)}))"
            if is_text(field)
            else finite_double(field)
        )
        for field in get_fields(df, columns)
    }
    moments_df = summarize(
        df,
        {
            name: {
                "n": f"count({x})",
                "mean": f"avg({x})",
                "stddev": f"stddev_samp({x})",
            }
            for name, x in value_exprs.items()
        },
    )
    rank_exprs, quartile_exprs = {}, []
    for name, quartile_index in _QUARTILE_INDEXES.items():
        position = f"((n - 1) * {quartile_index})"
        rank_exprs |= {
            f"{name}_lo": f"{position} DIV 4 + 1",
            f"{name}_hi": f"({position} + 3) DIV 4 + 1",
        }
        quartile_exprs.append(
            f"{name}_lo + {position} % 4 / 4 * ({name}_hi - {name}_lo) AS {name}"
        )
    rank_values_df = values_at_ranks(
        melt(df, value_exprs), ["column_name"], rank_exprs
    ).drop("n")
    return moments_df.join(rank_values_df, "column_name", "left").selectExpr(
        "column_name", "n", "mean", "stddev", *quartile_exprs
    )
