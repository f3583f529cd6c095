"""Pure-Python reference implementation of the rules over lists of dicts, used to verify the Spark plans."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping

from tablewash.plans.rules import Rule


def is_missing(value: object) -> bool:
    return value is None or value != value


def get_applicable_rows(rule: Rule, rows: Iterable[dict]) -> list[dict]:
    if rule.kind == "not_null":
        return list(rows)
    return [
        row
        for row in rows
        if not any(is_missing(row[name]) for name in rule.column_names)
    ]


def get_violating_row_ids(rule: Rule, rows: Iterable[dict]) -> set[int]:
    """Return the ``row_id`` of every row that violates the rule."""
    values_by_id = {
        row["row_id"]: tuple(row[name] for name in rule.column_names)
        for row in get_applicable_rows(rule, rows)
    }
    if rule.kind == "unique":
        counts = Counter(values_by_id.values())
        return {row_id for row_id, key in values_by_id.items() if counts[key] > 1}
    if rule.kind == "monotonic":
        previous_by_group, violating_ids = {}, set()
        for row_id, (value, group, _) in sorted(
            values_by_id.items(), key=lambda item: (item[1][2], item[0])
        ):
            if value < previous_by_group.get(group, value):
                violating_ids.add(row_id)
            previous_by_group[group] = value
        return violating_ids
    return {
        row_id
        for row_id, values in values_by_id.items()
        if _violates_rule(rule, *values)
    }


def clean(
    rules: Iterable[Rule], rows: Iterable[dict], converters: Mapping[str, Callable]
) -> list[dict]:
    """Apply valid rules in priority order; ``converters`` casts bounds and fill values to each column's type."""
    rows = [dict(row) for row in rows]
    for rule in sorted(rules, key=lambda rule: (rule.priority, rule.rule_id)):
        violating_ids, (column, *other_columns) = (
            get_violating_row_ids(rule, rows),
            rule.column_names,
        )
        for row in (row for row in rows if row["row_id"] in violating_ids):
            if rule.action == "set_null":
                row[column] = None
            elif rule.action == "fill":
                row[column] = converters[column](rule.fill_value)
            elif rule.action == "abs":
                row[column] = -row[column]
            elif rule.action == "clip":
                row[column] = converters[column](
                    rule.lo if _is_below_bound(row[column], rule.lo) else rule.hi
                )
            elif rule.action == "swap":
                row[column], row[other_columns[0]] = row[other_columns[0]], row[column]
        if rule.action == "drop":
            rows = [row for row in rows if row["row_id"] not in violating_ids]
    return rows


def _is_below_bound(value, bound) -> bool:
    return bound is not None and value < (
        float(bound) if isinstance(value, float) else bound
    )


def _violates_rule(rule: Rule, a, b=None, c=None) -> bool:
    match rule.kind:
        case "not_null":
            return is_missing(a)
        case "non_negative":
            return a < 0
        case "range":
            return _is_below_bound(a, rule.lo) or (
                rule.hi is not None and _is_below_bound(-a, -rule.hi)
            )
        case "column_order":
            return a >= b
        case "sum":
            return a != b + c
        case "pattern":
            return not re.fullmatch(rule.pattern, a)
    return a not in rule.allowed_values
