"""Translate usable rules into Spark expressions shared by validation, cleaning, scoring and monitoring."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.types import DataType, DateType, NumericType, StructField, StructType

from tablewash.functions.spelling import (
    exact_range,
    parse_type_name,
    cast_number_exact,
    spelled,
    parse_constant,
)
from tablewash.functions.sql import (
    Sql,
    all_of,
    any_of,
    differs,
    literal,
    quote,
    typed_literal,
)
from tablewash.functions.text import matches, trim_and_lower
from tablewash.functions.times import truncate_to_day
from tablewash.functions.values import is_floating, is_integer, missing, none_missing
from tablewash.plans.rules import Rule

# Resolves a rule's column names to fields: either a schema or the latest column versions in a cleaning plan.
Fields = StructType | Mapping[str, StructField]


def applies(rule: Rule, fields: Fields) -> Sql:
    """Return a predicate for the rows that the rule applies to. It never evaluates to null."""
    return (
        "true"
        if rule.kind == "not_null"
        else none_missing(fields[name] for name in rule.column_names)
    )


def breaks(rule: Rule, fields: Fields) -> Sql:
    """Return a predicate for the rows that violate a row rule. It never evaluates to null."""
    return all_of(
        [
            applies(rule, fields),
            _violation(rule, [fields[name] for name in rule.column_names]),
        ]
    )


def repair_exprs(rule: Rule, fields: Fields) -> dict[str, Sql]:
    """Return, per column, the expression that a row-wise action writes to a violating row."""
    target = rule.column_names[0]
    field = fields[target]
    column_expr = quote(field.name)
    match rule.action:
        case "set_null":
            return {target: "NULL"}
        case "fill":
            return {
                target: typed_literal(
                    parse_constant(rule.fill_value, field.dataType), field.dataType
                )
            }
        case "abs" if is_integer(field):
            # Negating the minimum integer overflows; try_subtract returns null instead of failing the job.
            return {
                target: f"try_subtract({typed_literal(0, field.dataType)}, {column_expr})"
            }
        case "abs":
            return {target: f"abs({column_expr})"}
        case "clip":
            lo, hi = (
                _bound_literal(bound, field.dataType) for bound in (rule.lo, rule.hi)
            )
            return {target: f"IF({_compare_to_bound(field, '<', rule.lo)}, {lo}, {hi})"}
        case "tidy":
            return {target: trim_and_lower(column_expr)}
        case "convert":
            return {target: spelled(column_expr, converted_type(rule))}
        case "swap":
            other = rule.column_names[1]
            return {target: quote(fields[other].name), other: column_expr}
    return {}


def converted_type(rule: Rule) -> DataType:
    """Return the target data type of a usable ``type`` rule."""
    return parse_type_name(rule.data_type)


def alters(rule: Rule, fields: Fields) -> Sql:
    """Return a predicate for the rows in which the rule's action would change a value or set it to null."""
    if rule.action == "convert":
        return breaks(rule, fields)
    change_predicates = [
        differs(quote(fields[name].name), expr)
        for name, expr in repair_exprs(rule, fields).items()
    ]
    return (
        all_of([breaks(rule, fields), any_of(change_predicates)])
        if change_predicates
        else "false"
    )


def drops(rule: Rule, fields: Fields) -> Sql:
    """Return a predicate for the rows that the rule's action would drop."""
    return breaks(rule, fields) if rule.action == "drop" else "false"


def _violation(rule: Rule, fields: list[StructField]) -> Sql:
    first, *others = (quote(field.name) for field in fields)
    match rule.kind:
        case "not_null":
            return missing(fields[0])
        case "non_negative":
            return f"{first} < 0"
        case "range":
            return any_of(
                [
                    _compare_to_bound(fields[0], "<", rule.lo),
                    _compare_to_bound(fields[0], ">", rule.hi),
                ]
            )
        case "column_order" if any(
            isinstance(field.dataType, DateType) for field in fields
        ):
            return f"{truncate_to_day(first)} > {truncate_to_day(others[0])}"
        case "column_order":
            return f"{first} >= {others[0]}"
        case "sum":
            return differs(first, f"try_add({others[0]}, {others[1]})")
        case "pattern":
            return f"NOT {matches(first, rule.pattern)}"
        case "label":
            return f"{first} != {trim_and_lower(first)}"
        case "type":
            return f"{spelled(first, converted_type(rule))} IS NULL"
        case "allowed_values":
            allowed = ", ".join(
                literal(value) for value in rule.allowed_values if value is not None
            )
            return f"{first} NOT IN ({allowed})"
    raise ValueError(
        f"rule {rule.rule_id!r} of kind {rule.kind!r} cannot be judged row by row"
    )


def _compare_to_bound(field: StructField, operator: str, bound: Decimal | None) -> Sql:
    """Compare a column with a bound exactly, using the column's own type to allow predicate pushdown."""
    if bound is None:
        return "false"
    if is_floating(field):
        return f"{quote(field.name)} {operator} {literal(float(bound))}"
    scale, min_unscaled, max_unscaled = exact_range(field.dataType)
    round_fn = math.ceil if operator == "<" else math.floor
    unscaled_bound = round_fn(Fraction(bound) * 10**scale)
    if not min_unscaled <= unscaled_bound <= max_unscaled:
        return literal((unscaled_bound > max_unscaled) == (operator == "<"))
    return f"{quote(field.name)} {operator} {_bound_literal(Decimal(f'{unscaled_bound}E-{scale}'), field.dataType)}"


def _bound_literal(bound: Decimal | None, data_type: NumericType) -> Sql:
    return typed_literal(
        None if bound is None else cast_number_exact(bound, data_type), data_type
    )
