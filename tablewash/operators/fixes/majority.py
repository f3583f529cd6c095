"""Correct inconsistent values and typos using the most frequent values in the data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tablewash.frames import collect_small, with_columns
from tablewash.functions.shares import ratio_at_least
from tablewash.functions.sql import (
    array,
    pushdown_barrier,
    is_in,
    literal,
    quote,
    struct,
)
from tablewash.operators.profiling.frequencies import value_counts
from tablewash.operators.profiling.relations import get_group_modes
from tablewash.operators.skew import lookup_join, materialize


def fix_dependency(
    df: DataFrame, lhs: str, rhs: str, min_support: float = 0.8
) -> DataFrame:
    """Set ``rhs`` to the mode of its ``lhs`` group when the mode's support is at least ``min_support``.

    Missing values are filled too. Groups below the threshold are left unchanged.
    """
    modes_df = get_group_modes(df, lhs, rhs).where(
        f"support >= {literal(float(min_support))}"
    )
    joined_df = lookup_join(
        df, materialize(modes_df.selectExpr(quote(lhs), "expected AS _usual")), [lhs]
    )
    return with_columns(joined_df, {rhs: f"coalesce(_usual, {quote(rhs)})"}).drop(
        "_usual"
    )


def fix_typos(
    df: DataFrame,
    column: str,
    known: Collection[str] = (),
    *,
    max_distance: int = 2,
    min_ratio: int = 20,
    min_share: float = 0.01,
) -> DataFrame:
    """Replace each rare label with the closest common label within a Levenshtein distance of ``max_distance``.

    A label is common if it makes up at least ``min_share`` of the values. Common and ``known`` labels are never
    replaced; list valid categories in ``known``, since frequency alone cannot distinguish a rare one from a typo.
    A label is also left unchanged if two common labels tie for closest, if the distance exceeds half the closest
    label's length, or if that label is not at least ``min_ratio ** distance`` times as frequent.
    """
    counts = materialize(
        value_counts(df, [column]).select("value", "n"),
        "coalesce(sum(n), 0) AS n_present",
    )
    is_common = ratio_at_least("n", literal(counts.figures["n_present"]), min_share)
    common_labels = collect_small(counts.table.where(is_common))
    if not common_labels:
        return df
    candidates = array(
        struct({"label": literal(label), "n": literal(n)}) for label, n in common_labels
    )
    distance = f"levenshtein(value, offer.label, least({max_distance}, int(length(offer.label) DIV 2)))"
    matches = f"array_sort(filter(transform({candidates}, offer -> struct({distance} AS edits, offer)), each -> each.edits >= 0))"
    rare_df = counts.table.where(
        f"NOT {is_common} AND NOT {is_in('value', map(literal, known))}"
    )
    ranked_df = with_columns(rare_df, {"near": pushdown_barrier(matches)}).selectExpr(
        "*", "get(near, 0) AS best"
    )
    is_typo = f"NOT best.edits <=> get(near, 1).edits AND best.offer.n >= n * pow({literal(min_ratio)}, best.edits)"
    fixes = materialize(
        ranked_df.where(is_typo).selectExpr(
            f"value AS {quote(column)}", "best.offer.label AS _meant"
        )
    )
    joined_df = lookup_join(df, fixes, [column])
    return with_columns(joined_df, {column: f"coalesce(_meant, {quote(column)})"}).drop(
        "_meant"
    )
