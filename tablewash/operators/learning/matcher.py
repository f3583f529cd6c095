"""Classify candidate duplicate pairs with a model trained on manually labelled pairs.

Each field comparison yields one of a few similarity levels. Any number of labelled pairs therefore reduces
to counts per combination of levels, and one aggregation is enough to fit a logistic regression for every fold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tablewash.frames import aggregate, collect_small
from tablewash.functions.contacts import email_key, standard_phone
from tablewash.functions.spelling import parse_date
from tablewash.functions.sql import Sql, array, literal, quote
from tablewash.functions.text import match_key
from tablewash.operators.skew import lookup_join, materialize
from tablewash.workspace import checkpoint, store

_N_FOLDS = 10
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 500


@dataclass(frozen=True)
class Comparison:
    """A field's normalization function and its predicates on ``{a}`` and ``{b}``, from strictest to loosest."""

    normalize: Callable[[Sql], Sql]
    tests: Sequence[str] = ("{a} = {b}",)

    @property
    def n_levels(self) -> int:
        """Number of levels: one per predicate, one for missing values and one for no match."""
        return len(self.tests) + 2

    def level(self, a: Sql, b: Sql) -> Sql:
        """Return 0 if either value is null, else the first matching predicate's 1-based index, else the last level."""
        when_clauses = " ".join(
            f"WHEN {test.format(a=a, b=b)} THEN {n}"
            for n, test in enumerate(self.tests, start=1)
        )
        return f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN 0 {when_clauses} ELSE {self.n_levels - 1} END"


def _within_edit_distance(max_distance: int) -> str:
    return f"levenshtein({{a}}, {{b}}, {max_distance}) >= 0"


def _mailbox_letters(side: str) -> str:
    return f"regexp_replace(substring_index({{{side}}}, '@', 1), '[^a-z]', '')"


NAME = Comparison(
    match_key,
    (
        "{a} = {b}",
        _within_edit_distance(1),
        _within_edit_distance(2),
        _within_edit_distance(5),
    ),
)
EMAIL = Comparison(
    email_key,
    ("{a} = {b}", f"{_mailbox_letters('a')} = nullif({_mailbox_letters('b')}, '')"),
)
PHONE = Comparison(standard_phone)
DATE = Comparison(lambda text: parse_date(f"trim({text})"))
TEXT = Comparison(match_key)


def get_latest_labels(
    labels_df: DataFrame, ids: tuple[str, str], verdict: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest non-null ``label`` for each unordered pair, normalized so that ``id_a`` < ``id_b``."""
    left_id, right_id = map(quote, ids)
    pairs_df = labels_df.where(f"{left_id} != {right_id}").selectExpr(
        f"least({left_id}, {right_id}) AS id_a",
        f"greatest({left_id}, {right_id}) AS id_b",
        f"{quote(verdict)} AS label",
        f"struct({', '.join(map(quote, order))}) AS position",
    )
    return aggregate(
        pairs_df,
        ["id_a", "id_b"],
        "max_by(label, IF(label IS NULL, NULL, position)) AS label",
    )


def score_pairs(
    df: DataFrame,
    key: str,
    comparisons: Mapping[str, Comparison],
    candidates_df: DataFrame,
    labels_df: DataFrame,
) -> DataFrame:
    """Compute the match ``probability`` of every candidate pair and every labelled pair.

    Returns ``id_a``, ``id_b``, ``label``, ``probability`` and ``predicted``. Predictions are out-of-fold,
    so comparing ``predicted`` with ``label`` measures held-out accuracy. Pairs that reference an unknown
    record are dropped.
    """
    union_df = labels_df.unionByName(
        candidates_df.select("id_a", "id_b"), allowMissingColumns=True
    )
    pairs_df = _add_comparison_features(
        aggregate(union_df, ["id_a", "id_b"], "max(label) AS label"),
        df,
        key,
        comparisons,
    )
    levels = [f"level{i}" for i in range(len(comparisons))]
    sizes = [comparison.n_levels for comparison in comparisons.values()]
    counts_df = aggregate(
        pairs_df.where("label IS NOT NULL"),
        ["fold", *levels],
        "count(*) AS n",
        "count_if(label) AS n_same",
    )
    weights = _fit_folds(
        np.array(collect_small(counts_df), dtype=np.int64).reshape(-1, len(levels) + 3),
        sizes,
    )

    terms = []
    for level, size, block in zip(
        levels, sizes, np.split(weights, np.cumsum(sizes)[:-1], axis=1), strict=True
    ):
        terms.append(
            f"{array(map(literal, block.ravel().tolist()))}[fold * {size} + {level}]"
        )
    scored_df = pairs_df.selectExpr(
        "id_a", "id_b", "label", f"1 / (1 + exp(-({' + '.join(terms)}))) AS probability"
    )
    return scored_df.selectExpr("*", "probability >= 0.5 AS predicted")


def _add_comparison_features(
    pairs_df: DataFrame,
    records_df: DataFrame,
    key: str,
    comparisons: Mapping[str, Comparison],
) -> DataFrame:
    """Add each pair's cross-validation ``fold`` and its similarity level for every comparison."""
    normalized = (
        f"{spec.normalize(quote(name))} AS field{i}"
        for i, (name, spec) in enumerate(comparisons.items())
    )
    lookup = materialize(records_df.selectExpr(quote(key), *normalized), keep=store)
    pairs_df = checkpoint(pairs_df)
    for side in "ab":
        side_lookup = lookup.renamed(
            f"id_{side}", *(f"{side}{i}" for i in range(len(comparisons)))
        )
        pairs_df = lookup_join(pairs_df, side_lookup, [f"id_{side}"], "inner")
    level_exprs = (
        f"{spec.level(f'a{i}', f'b{i}')} AS level{i}"
        for i, spec in enumerate(comparisons.values())
    )
    fold_expr = f"int(pmod(xxhash64(id_a, id_b), {_N_FOLDS})) AS fold"
    return checkpoint(
        pairs_df.selectExpr("id_a", "id_b", "label", fold_expr, *level_exprs)
    )


def _fit_folds(counts: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Return one weight per fold and level, fitting each fold's model on the counts from all other folds."""
    folds, *levels, n, n_matches = counts.T
    design = np.hstack(
        [np.eye(size)[level] for size, level in zip(sizes, levels, strict=True)]
    )
    train_masks = (folds != fold for fold in range(_N_FOLDS))
    return np.array(
        [_fit_logistic(design[mask], n[mask], n_matches[mask]) for mask in train_masks]
    )


def _fit_logistic(
    design: np.ndarray, n: np.ndarray, n_positive: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression to grouped counts by Newton's method."""
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (n_positive - n * probs) - _RIDGE_PENALTY * weights
        hessian = (
            design.T * (n * probs * (1 - probs))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        max_abs_step = np.abs(step).max()
        weights += step / max(1.0, max_abs_step)
        if gradient @ step < 1e-14 * (1 + n.sum()):
            return weights
    raise ArithmeticError(
        f"the matcher's weights did not settle in {_MAX_NEWTON_STEPS} steps"
    )
