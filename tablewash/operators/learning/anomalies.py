"""Multivariate outlier detection: find rows whose values are normal individually but anomalous in combination."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tablewash.frames import get_single_row, with_columns
from tablewash.functions.sql import Sql, all_of, array, literal, quote

# A correlation matrix whose smallest eigenvalue is below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def find_multivariate_outliers(
    df: DataFrame, features: Sequence[Sql], keep: Sequence[str], min_score: float
) -> DataFrame:
    """Return the ``keep`` columns and ``score`` of rows whose squared Mahalanobis distance exceeds ``min_score``.

    The mean and sample covariance are computed over all rows, and features must be finite doubles. With too
    few rows or a singular covariance matrix, the distance is undefined and the result is empty.
    """
    names = [f"_x{i}" for i in range(len(features))]
    features_df = with_columns(df, dict(zip(names, features, strict=True)))
    stats = get_single_row(
        features_df.selectExpr(
            "count(*) AS n",
            f"{all_of(f'min({name}) < max({name})' for name in names)} AS all_vary",
            f"{array(f'avg({name})' for name in names)} AS mean",
            f"{array(array(f'covar_samp({min(a, b)}, {max(a, b)})' for b in names) for a in names)} AS covariance",
        )
    )
    whitening = (
        _whitening_matrix(np.array(stats.covariance))
        if stats.n > len(names) and stats.all_vary
        else None
    )
    if whitening is None:
        return features_df.selectExpr(*map(quote, keep), "double(NULL) AS score").where(
            "false"
        )

    centred = [
        f"({name} - {literal(mean)})"
        for name, mean in zip(names, stats.mean, strict=True)
    ]
    axes = (
        " + ".join(f"{literal(w)} * {x}" for w, x in zip(row, centred, strict=True))
        for row in whitening.tolist()
    )
    score = " + ".join(f"pow({axis}, 2)" for axis in axes)
    return features_df.selectExpr(*map(quote, keep), f"{score} AS score").where(
        f"score > {literal(float(min_score))}"
    )


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the matrix mapping centred features to uncorrelated unit-variance components, or ``None`` if singular."""
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues[0] < _SINGULARITY_TOLERANCE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddev
