"""Propose rules with repair actions, so they can be used for cleaning as soon as they are accepted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import permutations

from pyspark.sql import DataFrame

from tablewash.functions.values import is_number, is_temporal
from tablewash.operators.discovery.proposals import HEURISTIC, make_iqr_rule
from tablewash.operators.ranks import QUARTILES, column_ranks, rank_at
from tablewash.operators.validation import DEFAULT_TOLERANCE, collect_rule_stats
from tablewash.plans.rules import Rule, make_rule
from tablewash.plans.usability import usable_rules

# Leave gaps between priorities so users can insert their own rules.
_PRIORITY_STEP = 10


def propose_repairs(
    df: DataFrame,
    measures: Sequence[str] | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> list[Rule]:
    """Propose schema-compatible repair rules with violation rates within ``tolerance``, in execution order.

    Rows with out-of-order temporal columns are dropped. Then, for each of ``measures`` (all numeric columns by
    default), the rules take the absolute value, clip to the IQR fences and impute missing values with the median.
    """
    if measures is None:
        measures = [field.name for field in df.schema if is_number(field)]
    temporal_columns = [field.name for field in df.schema if is_temporal(field)]
    quantiles = (
        column_ranks(df, measures, QUARTILES | {"median": rank_at(1, 2)})
        if measures
        else {}
    )
    candidates = [
        make_rule("column_order", *pair, action="drop")
        for pair in permutations(temporal_columns, 2)
    ]
    for name in measures:
        candidates.append(make_rule("non_negative", name, action="abs"))
        if name in quantiles:
            if range_rule := make_iqr_rule(name, quantiles[name]):
                candidates.append(replace(range_rule, action="clip"))
            median = f"{Decimal(repr(quantiles[name].median)).normalize():f}"
            candidates.append(
                make_rule("not_null", name, action="fill", fill_value=median)
            )

    prioritized_rules = (
        replace(rule, priority=_PRIORITY_STEP * i)
        for i, rule in enumerate(candidates, start=1)
    )
    compatible_rules = usable_rules(prioritized_rules, df.schema)
    stats_by_rule = collect_rule_stats(df, compatible_rules)
    return [
        replace(
            rule, sources=[HEURISTIC], rationale=stats_by_rule[rule.rule_id].in_words()
        )
        for rule in compatible_rules
        if stats_by_rule[rule.rule_id].holds(tolerance)
    ]
