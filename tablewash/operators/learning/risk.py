"""Predict the probability that incoming rows are faulty from historical fault rates."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tablewash.frames import aggregate, collect_small, with_columns
from tablewash.functions.sql import Sql, literal, quote
from tablewash.operators.reshape import melt
from tablewash.operators.skew import SizedTable, lookup_join, materialize
from tablewash.workspace import checkpoint

# A factor is used only if its chi-squared statistic exceeds the expected value by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 3.0


@dataclass(frozen=True)
class RiskModel:
    """Baseline log odds of a fault, with a lookup table of ``_level`` and ``_shift`` per significant factor."""

    log_odds: float
    factors: Mapping[Sql, SizedTable]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fault probability as ``risk``. Unseen levels do not affect the score."""
        scored_df = with_columns(df, {"_log_odds": literal(self.log_odds)})
        for factor, offsets in self.factors.items():
            keyed_df = with_columns(scored_df, {"_level": f"string({factor})"})
            joined_df = lookup_join(keyed_df, offsets, ["_level"], match_nulls=True)
            scored_df = with_columns(
                joined_df, {"_log_odds": "_log_odds + coalesce(_shift, 0)"}
            ).drop("_level", "_shift")
        return scored_df.selectExpr(
            *map(quote, df.columns), "1 / (1 + exp(-_log_odds)) AS risk"
        )


def fit_risk(
    history_df: DataFrame, is_faulty: Sql, factors: Mapping[str, Sql]
) -> RiskModel:
    """Estimate a fault rate for each level of each factor (e.g. vehicle or zone), treating null as a level.

    Each rate is shrunk towards the base rate according to the factor's between-level variance (empirical
    Bayes), so levels with few rows have little effect. Factors that are not significant are excluded.
    """
    labelled_df = with_columns(history_df, {"_faulty": is_faulty})
    long_df = melt(
        labelled_df,
        {name: f"string({sql})" for name, sql in factors.items()},
        ["_faulty"],
        keep_nulls=True,
    )
    count_exprs = ("double(count(*)) AS n", "double(count_if(_faulty)) AS k")
    level_counts_df = checkpoint(
        aggregate(long_df, ["column_name", "value"], *count_exprs)
    )
    factor_stats = collect_small(
        aggregate(
            level_counts_df,
            ["column_name"],
            "count(*) AS n_levels",
            "sum(n) AS n",
            "sum(k) AS k",
            "sum(n * n) AS n_squared",
            "sum(k * k / n) AS k_squared",
        )
    )
    base_rate = (
        (factor_stats[0].k + 0.5) / (factor_stats[0].n + 1) if factor_stats else 0.5
    )
    log_odds = math.log(base_rate / (1 - base_rate))

    offsets = {}
    for stats in sorted(factor_stats):
        if prior_strength := _estimate_prior_strength(stats, base_rate):
            odds = f"(k + {literal(prior_strength * base_rate)}) / (n - k + {literal(prior_strength * (1 - base_rate))})"
            factor_df = level_counts_df.where(
                f"column_name = {literal(stats.column_name)}"
            )
            offsets_df = factor_df.selectExpr(
                "value AS _level", f"ln({odds}) - {literal(log_odds)} AS _shift"
            )
            offsets[factors[stats.column_name]] = materialize(offsets_df)
    return RiskModel(log_odds, offsets)


def _estimate_prior_strength(stats: Row, base_rate: float) -> float | None:
    """Estimate the beta-binomial prior's pseudo-count by the method of moments; ``None`` if not significant."""
    dof = stats.n_levels - 1
    chi_squared = (stats.k_squared - stats.k**2 / stats.n) / (
        base_rate * (1 - base_rate)
    )
    effective_rows = stats.n - stats.n_squared / stats.n - dof
    if effective_rows <= 0 or chi_squared <= dof + _SIGNIFICANCE_THRESHOLD * math.sqrt(
        2 * dof
    ):
        return None
    return max(1.0, effective_rows / (chi_squared - dof) - 1)
