"""Validate rules against a schema. Rules may predate a schema change or be model-generated, so all are checked."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import DataType, DecimalType, NumericType, StringType, StructType

from tablewash.functions.spelling import (
    parse_type_name,
    cast_number_exact,
    parse_constant,
)
from tablewash.functions.text import is_valid_pattern
from tablewash.functions.values import TEMPORAL_TYPES
from tablewash.plans.rules import Rule, sort_by_run_order

_ROW_ACTIONS = ("flag", "drop", "set_null", "fill")


@dataclass(frozen=True)
class Signature:
    """A rule kind's required column types (``None``: one or more of any type) and allowed actions."""

    wording: str
    types: tuple | None
    actions: tuple[str, ...]


SIGNATURES = {
    "not_null": Signature(
        "one column", (DataType,), (*_ROW_ACTIONS, "fill_median", "fill_forward")
    ),
    "non_negative": Signature("one number", (NumericType,), (*_ROW_ACTIONS, "abs")),
    "range": Signature("one number", (NumericType,), (*_ROW_ACTIONS, "clip")),
    "column_order": Signature(
        "two timestamps or dates",
        (TEMPORAL_TYPES, TEMPORAL_TYPES),
        (*_ROW_ACTIONS, "swap"),
    ),
    "sum": Signature("three decimals", (DecimalType,) * 3, _ROW_ACTIONS),
    "pattern": Signature("one string", (StringType,), _ROW_ACTIONS),
    "allowed_values": Signature("one string", (StringType,), _ROW_ACTIONS),
    "label": Signature("one string", (StringType,), (*_ROW_ACTIONS, "tidy")),
    "type": Signature("one string", (StringType,), (*_ROW_ACTIONS, "convert")),
    "unique": Signature("at least one column", None, ("flag", "keep_latest")),
    "monotonic": Signature(
        "a number, a group and a time",
        (NumericType, DataType, TEMPORAL_TYPES),
        ("flag",),
    ),
}


def get_unusable_reason(rule: Rule, schema: StructType) -> str | None:
    """Return the reason ``rule`` cannot run against this schema, or ``None`` if it can."""
    signature = SIGNATURES.get(rule.kind)
    if signature is None:
        return f"unknown kind {rule.kind!r}"
    if unknown_columns := [
        name for name in rule.used_columns if name not in schema.names
    ]:
        return f"unknown column {unknown_columns[0]!r}"
    column_types = [schema[name].dataType for name in rule.column_names]
    expected_types = signature.types or (DataType,) * max(1, len(column_types))
    if len(column_types) != len(expected_types) or not all(
        map(isinstance, column_types, expected_types)
    ):
        return f"{rule.kind} needs {signature.wording}"
    if rule.action not in signature.actions:
        return f"{rule.kind} does not allow the action {rule.action!r}"
    return _parameter_error(rule) or _action_error(rule, column_types)


def usable_rules(rules: Iterable[Rule], schema: StructType) -> list[Rule]:
    """Return the rules that can run against the schema, in run order."""
    return sort_by_run_order(
        rule for rule in rules if get_unusable_reason(rule, schema) is None
    )


def usable_row_rules(rules: Iterable[Rule], schema: StructType) -> list[Rule]:
    """Return the row rules that can run against the schema, in run order."""
    return [rule for rule in usable_rules(rules, schema) if rule.is_row_rule]


def usable_row_wise_rules(rules: Iterable[Rule], schema: StructType) -> list[Rule]:
    """Return the usable rules that have no cross-row action, in run order."""
    return [rule for rule in usable_rules(rules, schema) if not rule.acts_across_rows]


def unusable_rules(rules: Iterable[Rule], schema: StructType) -> dict[str, str]:
    """Return the reason each unusable rule cannot run against the schema, keyed by rule id."""
    return {
        rule.rule_id: reason
        for rule in rules
        if (reason := get_unusable_reason(rule, schema))
    }


def require_usable(rules: Iterable[Rule], schema: StructType) -> None:
    """Raise ``ValueError`` if any rule is unusable. Intended for rules that the caller specified explicitly."""
    if rule_errors := unusable_rules(rules, schema):
        raise ValueError(
            "; ".join(
                f"rule {rule_id!r}: {reason}" for rule_id, reason in rule_errors.items()
            )
        )


def _parameter_error(rule: Rule) -> str | None:
    if rule.kind == "range":
        bounds = [bound for bound in (rule.lo, rule.hi) if bound is not None]
        if not bounds or not all(bound.is_finite() for bound in bounds):
            return "range needs one or two finite bounds"
        if bounds[0] > bounds[-1]:
            return "lo exceeds hi"
    if rule.kind == "pattern" and (
        rule.pattern is None or not is_valid_pattern(rule.pattern)
    ):
        return "pattern needs a valid regular expression"
    if rule.kind == "allowed_values" and all(
        value is None for value in rule.allowed_values or ()
    ):
        return "allowed_values needs a list of values"
    if rule.kind == "type" and parse_type_name(rule.data_type or "") is None:
        return "type needs a data_type that text can spell"
    return None


def _action_error(rule: Rule, column_types: list[DataType]) -> str | None:
    """Return an error message if the action would truncate a value or is incompatible with the column types."""
    target_type = column_types[0]
    if rule.action == "fill" and (
        rule.fill_value is None or parse_constant(rule.fill_value, target_type) is None
    ):
        return f"fill value {rule.fill_value!r} is not a value of type {target_type.simpleString()}"
    if rule.action == "clip":
        for bound in (rule.lo, rule.hi):
            if bound is not None and cast_number_exact(bound, target_type) is None:
                return (
                    f"bound {bound} is not a value of type {target_type.simpleString()}"
                )
    if rule.action == "fill_median" and not isinstance(target_type, NumericType):
        return "fill_median needs a number"
    if rule.action == "swap" and column_types[1] != target_type:
        return "swap needs two columns of the same type"
    return None
