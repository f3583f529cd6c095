"""Shared training utilities: holdout splits, bounded sampling, logistic regression and calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from tablewash.frames import collect_small, stack
from tablewash.functions.sql import all_of, literal
from tablewash.workspace import checkpoint

_FOLDS = 5
_HASH_RANGE = 2**40


def is_held_out(key: Column) -> Column:
    """Deterministically assign one in five keys to the test set. Null keys are never held out."""
    return coalesce(crc32(key.cast("string").cast("binary")) % _FOLDS == 0, lit(False))


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` whose ``label`` is 0 or 1, dropping null ids and conflicting labels."""
    typed = labels.select("doc_id", col("label").cast("int").alias("label"))
    averaged = (
        typed.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return averaged.where("label IN (0, 1)").select(
        "doc_id", col("label").cast("int").alias("label")
    )


def sample_per_group(
    candidates: DataFrame, group_cols: Sequence[str], n_per_group: int, seed: int = 0
) -> DataFrame:
    """Sample the ``n_per_group`` rows with the lowest ``doc_id`` hashes from each group, adding ``group_size``.

    Assumes unique ids and few groups. The sample does not depend on partitioning. Groups are counted and
    downsampled to about twice the target size first, so that no task sorts more than that.
    """
    candidates = checkpoint(candidates)
    id_hash = pmod(xxhash64("doc_id", lit(seed)), lit(_HASH_RANGE))
    samples = [candidates.limit(0).withColumn("group_size", lit(0).cast("long"))]
    for *group_key, size in collect_small(candidates.groupBy(*group_cols).count()):
        group_df = candidates.where(
            all_of(
                f"{name} = {literal(value)}"
                for name, value in zip(group_cols, group_key)
            )
        )
        downsampled = group_df.where(
            id_hash / _HASH_RANGE * size <= 2 * n_per_group + 100
        )
        samples.append(
            downsampled.orderBy(id_hash, "doc_id")
            .limit(n_per_group)
            .withColumn("group_size", lit(size))
        )
    return stack(samples)


def join_sample_values(docs: DataFrame, sample: DataFrame, column: str) -> DataFrame:
    """Join a column of ``docs`` to a small, broadcast sample of ids, taking the minimum value for duplicate ids."""
    joined = docs.select("doc_id", column).join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min(column).alias(column))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its coefficients, with the intercept last.

    The loss is strictly convex, so Newton's method with backtracking line search always converges.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-2)

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty @ coefficients**2 / 2
        )

    params = np.zeros(design.shape[1])
    while True:
        probabilities = sigmoid(design @ params)
        gradient = design.T @ (weights * (probabilities - targets)) + penalty * params
        scaled = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        current_loss = loss(params)
        if not gradient @ step > 1e-6 * (1 + current_loss):
            return params
        while loss(params - step) > current_loss:
            step /= 2
        params -= step


@dataclass(frozen=True)
class Calibration:
    """Linear mapping from a raw score to the log-odds of label 1, assuming balanced classes."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, score: np.ndarray | Column) -> np.ndarray | Column:
        return score * self.slope + self.intercept


def calibrate(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> Calibration:
    """Fit Platt scaling to held-out scores, using ``counts`` as frequency weights.

    Returns a neutral calibration (zero log-odds) if a class is missing or the fitted slope is not positive.
    """
    counts = np.ones(len(scores)) if counts is None else counts
    class_sizes = np.bincount(labels, counts, minlength=2)
    if not class_sizes.all():
        return Calibration()
    targets = np.array([1 / (class_sizes[0] + 2), 1 - 1 / (class_sizes[1] + 2)])[labels]
    slope, intercept = fit_logistic(
        scores[:, None],
        targets,
        counts * class_sizes.mean() / class_sizes[labels],
        ridge=1e-2,
    )
    return Calibration(float(slope), float(intercept)) if slope > 0 else Calibration()


class Adam:
    """Adam optimiser that updates an array in place, with a learning rate that decays linearly to zero."""

    def __init__(self, values: np.ndarray, learning_rate: float, n_steps: int) -> None:
        self._values = values
        self._rate = learning_rate
        self._n_steps = n_steps
        self._mean, self._square, self._done = 0.0, 0.0, 0

    def step(self, gradient: np.ndarray, lasso: float = 0.0) -> None:
        """Apply one update, then soft-threshold the values for an L1 penalty of strength ``lasso``."""
        learning_rate = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * np.square(gradient)
        step_sizes = learning_rate / (
            np.sqrt(self._square / (1 - 0.99**self._done)) + 1e-8
        )
        self._values -= step_sizes * self._mean / (1 - 0.9**self._done)
        self._values -= np.clip(self._values, -step_sizes * lasso, step_sizes * lasso)
