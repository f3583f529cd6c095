"""Outlier-robust linear regression for imputing missing numeric values from other columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tablewash.frames import get_fields, get_single_row
from tablewash.functions.sql import Sql, all_of, array, literal, quote
from tablewash.functions.values import finite_double

# Tukey's biweight gives zero weight to residuals beyond this multiple of the weighted mean absolute error (MAE).
_BIWEIGHT_CUTOFF = 6.0
_MAX_PASSES = 200
# The fit has converged once a pass changes the predictions by less than this fraction of the weighted MAE.
_CONVERGENCE_TOLERANCE = 0.05
# Singular values of the moment matrix below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts ``target`` as ``intercept`` plus a weighted sum of the feature columns."""

    target: str
    intercept: float
    coefficients: Mapping[str, float]

    @property
    def prediction(self) -> Sql:
        """SQL expression for the predicted value, as a double."""
        terms = (
            f"{literal(weight)} * {quote(name)}"
            for name, weight in self.coefficients.items()
        )
        return f"({' + '.join([literal(self.intercept), *terms])})"


def fit_robust_regression(
    df: DataFrame, target: str, features: Sequence[str]
) -> LinearModel:
    """Fit by iteratively reweighted least squares on rows where the target and all features are finite.

    The initial fit uses only rows in the middle 90% of every column. Later passes use all rows, weighted by their
    residuals. With no rows, the model predicts 0. Raises ``ArithmeticError`` if the fit does not converge.
    """
    exprs = (
        f"{finite_double(field)} AS {quote(field.name)}"
        for field in get_fields(df, [*features, target])
    )
    train_df = df.selectExpr(*exprs).dropna().persist()
    try:
        return _build_model(
            target, features, _reweighted_fit(train_df, target, features)
        )
    finally:
        train_df.unpersist()


def _reweighted_fit(df: DataFrame, target: str, features: Sequence[str]) -> np.ndarray:
    cols = [quote(name) for name in df.columns]
    bounds = get_single_row(
        df.selectExpr(
            *(f"percentile_approx({name}, array(0.05, 0.95), 200)" for name in cols)
        )
    )
    if bounds[0] is None:
        return np.zeros(len(cols))

    in_range = all_of(
        f"{x} BETWEEN {literal(lo)} AND {literal(hi)}"
        for x, (lo, hi) in zip(cols, bounds, strict=True)
    )
    solution, _, _ = _fit_residuals(
        df, features, quote(target), f"IF({in_range}, 1D, 0D)"
    )
    target_lo, target_hi = bounds[-1]
    cutoff = (target_hi - target_lo) / _BIWEIGHT_CUTOFF
    for _ in range(_MAX_PASSES):
        residual = (
            f"{quote(target)} - {_build_model(target, features, solution).prediction}"
        )
        weight = f"IF(abs(_residual) < {literal(cutoff)}, pow(1 - pow(_residual / {literal(cutoff)}, 2), 2), 0)"
        update, moments, total_error = _fit_residuals(df, features, residual, weight)
        total_weight = moments[0, 0]
        if total_weight == 0:
            return solution
        solution = solution + update
        weighted_mae = total_error / total_weight
        if (
            update @ moments @ update
            <= total_weight * (_CONVERGENCE_TOLERANCE * weighted_mae) ** 2
        ):
            return solution
        cutoff = _BIWEIGHT_CUTOFF * weighted_mae
        if cutoff <= _EPSILON * max(abs(target_lo), abs(target_hi)):
            return solution
    raise ArithmeticError(f"the fit of {target} did not settle in {_MAX_PASSES} passes")


def _fit_residuals(
    df: DataFrame, features: Sequence[str], residual: Sql, weight: Sql
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the weighted least-squares update, its moment matrix and the total weighted absolute error.

    Fitting an update instead of refitting the model leaves the solution unchanged in underdetermined directions.
    """
    terms = ["1D", *map(quote, features)]
    sums = array(
        array(f"coalesce(sum(_weight * {a} * {b}), 0)" for b in (*terms, "_residual"))
        for a in terms
    )
    weighted_df = df.selectExpr("*", f"{residual} AS _residual").selectExpr(
        "*", f"{weight} AS _weight"
    )
    totals, total_error = get_single_row(
        weighted_df.where("_weight > 0").selectExpr(
            sums, "sum(_weight * abs(_residual))"
        )
    )
    normal_equations = np.nan_to_num(np.array(totals), posinf=0.0, neginf=0.0)
    moments = normal_equations[:, :-1]
    return (
        np.linalg.lstsq(moments, normal_equations[:, -1], rcond=_EPSILON)[0],
        moments,
        total_error,
    )


def _build_model(
    target: str, features: Sequence[str], solution: np.ndarray
) -> LinearModel:
    intercept, *coefficients = solution.tolist()
    return LinearModel(
        target, intercept, dict(zip(features, coefficients, strict=True))
    )
