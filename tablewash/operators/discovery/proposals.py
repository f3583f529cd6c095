"""Infer candidate rules from the data and merge them with model suggestions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DecimalType, StructType

from tablewash.frames import create_local_dataframe
from tablewash.functions.shares import ratio_at_most
from tablewash.functions.text import shape_pattern
from tablewash.functions.values import is_number, is_scalar, is_temporal
from tablewash.operators.discovery.structure import filter_candidate_keys
from tablewash.operators.profiling.frequencies import common_patterns, common_values
from tablewash.operators.profiling.outliers import iqr_bounds
from tablewash.operators.profiling.types import MAX_CATEGORIES
from tablewash.operators.ranks import QUARTILES, column_ranks
from tablewash.operators.reshape import pad_column_report
from tablewash.operators.validation import (
    DEFAULT_TOLERANCE,
    RuleStats,
    collect_rule_stats,
    measure_rules,
)
from tablewash.overlap import run_concurrently
from tablewash.plans.rules import Rule, make_rule

HEURISTIC = "heuristic"


def describe_rules(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Return one report row per rule, with lists as comma-separated strings and bounds as doubles."""
    rows = [
        (
            rule.rule_id,
            rule.kind,
            ",".join(rule.column_names),
            *(None if bound is None else float(bound) for bound in (rule.lo, rule.hi)),
            rule.pattern,
            (
                ",".join(filter(None, rule.allowed_values))
                if rule.allowed_values
                else None
            ),
            ",".join(rule.sources),
            len(rule.sources),
            rule.status,
        )
        for rule in rules
    ]
    schema = (
        "rule_id string, kind string, column_names string, lo double, hi double, "
        "pattern string, allowed_values string, sources string, votes int, status string"
    )
    return create_local_dataframe(spark, rows, schema)


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], row_key: str | None = None
) -> DataFrame:
    """Join ``describe_rules`` with ``measure_rules``."""
    return measure_rules(df, rules, row_key).join(
        describe_rules(df.sparkSession, rules), "rule_id"
    )


def sanity_candidates(
    schema: StructType, non_negative_columns: Sequence[str] | None = None
) -> list[Rule]:
    """Return generic not-null, non-negative and temporal order rules.

    ``non_negative_columns`` defaults to all numeric columns.
    """
    numeric_columns = (
        [field.name for field in schema if is_number(field)]
        if non_negative_columns is None
        else non_negative_columns
    )
    temporal_columns = [field.name for field in schema if is_temporal(field)]
    return [
        *(make_rule("not_null", name) for name in schema.names),
        *(make_rule("non_negative", name) for name in numeric_columns),
        *(
            make_rule("column_order", *pair)
            for pair in permutations(temporal_columns, 2)
        ),
    ]


def sum_candidates(schema: StructType) -> list[Rule]:
    """Return a sum rule for each decimal column and each pair of other decimal columns."""
    decimal_columns = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    pairs = list(combinations(decimal_columns, 2))
    return [
        make_rule("sum", total, *addends)
        for total in decimal_columns
        for addends in pairs
        if total not in addends
    ]


def range_candidates(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 3.0
) -> list[Rule]:
    """Return a range rule for each column where ``make_iqr_rule`` produces one."""
    quartiles = column_ranks(df, columns, QUARTILES) if columns else {}
    return [
        rule
        for name in sorted(quartiles)
        if (rule := make_iqr_rule(name, quartiles[name], iqr_multiplier))
    ]


def make_iqr_rule(
    column: str, quartiles: Row, iqr_multiplier: float = 3.0
) -> Rule | None:
    """Build a range rule from the interquartile range (IQR) fences, rounded outward to integers.

    Returns ``None`` if the IQR is zero or either bound is not finite.
    """
    lo, hi = iqr_bounds(quartiles.q1, quartiles.q3, iqr_multiplier)
    if quartiles.q1 < quartiles.q3 and math.isfinite(lo) and math.isfinite(hi):
        return make_rule("range", column, lo=math.floor(lo), hi=math.ceil(hi))
    return None


def text_candidates(
    df: DataFrame, columns: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> list[Rule]:
    """Return allowed-values rules for text columns covered by a few frequent values, otherwise pattern rules."""
    rules = []
    for name, frequencies in common_values(df, columns).items() if columns else ():
        if (
            len(frequencies) <= MAX_CATEGORIES
            and sum(frequencies.values()) >= 1 - tolerance
        ):
            rules.append(
                make_rule("allowed_values", name, allowed_values=sorted(frequencies))
            )
    remaining_columns = [
        name for name in columns if all(rule.column_names != (name,) for rule in rules)
    ]
    for name, shapes in (
        common_patterns(df, remaining_columns).items() if remaining_columns else ()
    ):
        if shapes:
            rules.append(
                make_rule("pattern", name, pattern="|".join(map(shape_pattern, shapes)))
            )
    return rules


def discover_sanity(df: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Evaluate all sanity checks in one scan and mark those within ``tolerance`` as ``proposed``."""
    return _evaluate_candidates(
        df, sanity_candidates(df.schema), tolerance, ["kind", "column_names"]
    )


def discover_sums(df: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Evaluate ``sum_candidates`` and mark those within ``tolerance`` as ``proposed``.

    Up to nine decimal columns take one scan. The candidate count is cubic in the number of decimal
    columns, so for wider tables select the related columns first.
    """
    return _evaluate_candidates(
        df, sum_candidates(df.schema), tolerance, ["kind", "column_names"]
    )


def discover_ranges(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = 3.0,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Evaluate ``range_candidates`` and mark those within ``tolerance`` as ``proposed``."""
    select_exprs = ["column_names AS column_name", "lo", "hi"]
    return _evaluate_candidates(
        df, range_candidates(df, columns, iqr_multiplier), tolerance, select_exprs
    )


def discover_text_rules(
    df: DataFrame, columns: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Evaluate ``text_candidates`` and mark those within ``tolerance`` as ``proposed``.

    Free-text columns, which have no frequent values or patterns, get a row with a null ``kind``.
    """
    select_exprs = ["column_names AS column_name", "kind", "allowed_values", "pattern"]
    report_df = _evaluate_candidates(
        df, text_candidates(df, columns, tolerance), tolerance, select_exprs
    )
    return pad_column_report(report_df, columns).fillna(False, ["proposed"])


def heuristic_candidates(
    df: DataFrame,
    measures: Sequence[str] | None = None,
    text_columns: Sequence[str] = (),
    history: tuple[str, str] | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> list[Rule]:
    """Return all heuristic candidates: sanity, uniqueness, monotonicity, range and text rules.

    ``measures`` (all numeric columns by default) get non-negative, range and monotonicity rules.
    ``history`` gives the group and time columns for the monotonicity rules. ``text_columns`` get
    allowed-values or pattern rules.
    """
    if measures is None:
        measures = [field.name for field in df.schema if is_number(field)]
    candidate_keys = [(field.name,) for field in df.schema if is_scalar(field)]
    keys, range_rules, text_rules = run_concurrently(
        df.sparkSession,
        lambda: filter_candidate_keys(df, candidate_keys, 1 - tolerance),
        lambda: range_candidates(df, measures),
        lambda: text_candidates(df, text_columns, tolerance),
    )
    return [
        *sanity_candidates(df.schema, measures),
        *(make_rule("unique", *key) for key in keys),
        *(
            make_rule("monotonic", name, *history)
            for name in (measures if history else ())
        ),
        *range_rules,
        *text_rules,
    ]


def evaluate_proposals(
    df: DataFrame,
    heuristic_rules: Sequence[Rule],
    suggested_rules: Sequence[Rule] = (),
    row_key: str | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> dict[Rule, RuleStats]:
    """Evaluate both rule sets together and merge the heuristic rules within ``tolerance`` with all suggestions.

    Suggested rules are retained even if the data contradicts them, so a reviewer can see their statistics.
    """
    heuristic_ids = {rule.rule_id for rule in heuristic_rules}
    candidates = {rule.rule_id: rule for rule in (*heuristic_rules, *suggested_rules)}
    stats_by_rule = collect_rule_stats(df, list(candidates.values()), row_key)

    proposals = {}
    for rule_id, rule in sorted(candidates.items()):
        stats = stats_by_rule[rule_id]
        sources = {
            *rule.sources,
            *(
                [HEURISTIC]
                if rule_id in heuristic_ids and stats.holds(tolerance)
                else []
            ),
        }
        if sources:
            proposals[
                replace(
                    rule,
                    sources=sorted(sources),
                    rationale=stats.in_words(),
                    status="proposed",
                )
            ] = stats
    return proposals


def _evaluate_candidates(
    df: DataFrame, rules: Sequence[Rule], tolerance: float, select_exprs: Sequence[str]
) -> DataFrame:
    within_tolerance = f"n_applicable > 0 AND {ratio_at_most('n_violations', 'n_applicable', tolerance)}"
    return build_rule_report(df, rules).selectExpr(
        *select_exprs, "n_applicable", "n_violations", f"{within_tolerance} AS proposed"
    )
