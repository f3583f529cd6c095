"""Auditing for cleaning plans: previews, rule impact, run metrics, change logs and lineage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewash.frames import get_single_row, filter_without_pushdown
from tablewash.functions.sql import (
    Sql,
    all_of,
    any_of,
    count_true,
    count_where,
    literal,
    concat_matching_names,
    quote,
)
from tablewash.functions.times import epoch_seconds
from tablewash.functions.values import is_number, is_temporal
from tablewash.operators.reshape import unpivot_records
from tablewash.operators.validation import collect_rule_stats
from tablewash.plans.cleaning import CleaningPlan, Edit, Step
from tablewash.plans.expressions import alters, drops
from tablewash.plans.rules import Rule
from tablewash.plans.usability import usable_row_wise_rules

_NULL_LOG_VALUES = {
    "old_number": "double(NULL)",
    "new_number": "double(NULL)",
    "old_text": "string(NULL)",
    "new_text": "string(NULL)",
}


class StepCounts(NamedTuple):
    """Row counts for one step. ``rows_broken`` is ``None`` for a table-level rule that was not evaluated."""

    step: int
    rule_id: str
    action: str
    rows_in: int
    rows_broken: int | None
    rows_changed: int
    rows_dropped: int


STEP_COUNTS_SCHEMA = (
    "step int, rule_id string, action string, "
    "rows_in bigint, rows_broken bigint, rows_changed bigint, rows_dropped bigint"
)


class RunCounts(NamedTuple):
    """Row counts for a full run. ``rows_changed`` counts output rows that differ from their input."""

    rows_in: int
    rows_out: int
    rows_changed: int
    changed_by_column: dict[str, int]
    steps: list[StepCounts]


def build_run_metrics(plan: CleaningPlan) -> list[Sql]:
    """Build the aggregate expressions over the plan's trace that ``parse_run_metrics`` needs."""
    conditions = {
        "rows_in": "true",
        "rows_changed": all_of([plan.survives, plan.changed]),
    }
    for i, change in enumerate(plan.changes.values()):
        conditions[f"column{i}"] = all_of([plan.survives, change])
    for step in plan.steps:
        if step.broken:
            conditions[f"broken{step.number}"] = step.broken
        if step.edits:
            conditions[f"changed{step.number}"] = any_of(map(step.altered, step.edits))
    return [
        f"{count_where(condition)} AS {name}" for name, condition in conditions.items()
    ]


def parse_run_metrics(plan: CleaningPlan, metrics: Mapping[str, int]) -> RunCounts:
    """Parse the results of ``build_run_metrics``, collected by either an aggregation or an observed write."""
    steps = []
    n_rows = metrics["rows_in"]
    for step in plan.steps:
        n_violations = metrics.get(f"broken{step.number}")
        n_changed = metrics.get(f"changed{step.number}", 0)
        n_dropped = n_violations if step.rule.removes_rows else 0
        steps.append(
            StepCounts(
                step.number,
                step.rule.rule_id,
                step.rule.action,
                n_rows,
                n_violations,
                n_changed,
                n_dropped,
            )
        )
        n_rows -= n_dropped
    changed_by_column = {
        name: metrics[f"column{i}"] for i, name in enumerate(plan.changes)
    }
    return RunCounts(
        metrics["rows_in"], n_rows, metrics["rows_changed"], changed_by_column, steps
    )


def count_steps(plan: CleaningPlan, row_key: str | None = None) -> list[StepCounts]:
    """Compute per-step row counts as a dry run. Table-level rules are evaluated against their step's input."""
    counts = parse_run_metrics(
        plan, get_single_row(plan.trace.selectExpr(*build_run_metrics(plan))).asDict()
    )
    steps_by_input = defaultdict(list)
    for step in plan.steps:
        if not step.rule.is_row_rule:
            steps_by_input[step.reached, *step.values.values()].append(step)
    rule_stats = {}
    for steps in steps_by_input.values():
        rule_stats |= collect_rule_stats(
            plan.before(steps[0]), [step.rule for step in steps], row_key
        )
    return [
        (
            step._replace(rows_broken=rule_stats[step.rule_id].n_violations)
            if step.rule_id in rule_stats
            else step
        )
        for step in counts.steps
    ]


def preview(
    plan: CleaningPlan, row_key: str, columns: Sequence[str], n_rows: int = 20
) -> DataFrame:
    """Return the first affected rows with the before and after values of ``columns`` side by side."""

    def null_if_dropped(value: Sql) -> Sql:
        return f"IF({plan.survives}, {value}, NULL)"

    diff_exprs = []
    for name in columns:
        diff_exprs.append(f"{quote(name)} AS {quote(name + '_before')}")
        diff_exprs.append(
            f"{null_if_dropped(plan.final[name])} AS {quote(name + '_after')}"
        )
    affected_df = filter_without_pushdown(plan.trace, plan.affected).selectExpr(
        quote(row_key),
        f"NOT {plan.survives} AS dropped",
        f"{null_if_dropped(concat_matching_names(plan.changes))} AS changed_columns",
        *diff_exprs,
    )
    return affected_df.orderBy(quote(row_key)).limit(n_rows)


def get_rule_impact(
    df: DataFrame, rules: Iterable[Rule], keep_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that each applicable row-wise rule would ``drop`` or ``change`` if run in isolation.

    Returns ``rule_id``, the columns in ``keep_columns`` and ``effect``.
    """
    effects = {
        rule.rule_id: (drops(rule, df.schema), alters(rule, df.schema))
        for rule in usable_row_wise_rules(rules, df.schema)
    }
    entries = [
        (
            any_of([dropped, changed]),
            {"rule_id": literal(rule_id), "effect": f"IF({dropped}, 'drop', 'change')"},
        )
        for rule_id, (dropped, changed) in effects.items()
    ]
    impact_df = _explode_entries(
        df, keep_columns, entries, {"rule_id": "''", "effect": "''"}
    )
    return impact_df.selectExpr("rule_id", *map(quote, keep_columns), "effect")


def build_change_log(plan: CleaningPlan, row_key: str) -> DataFrame:
    """Build a log with an ``update`` (old and new value) per changed cell and a ``delete`` per dropped row.

    Numbers and temporal values (as epoch seconds) go in ``old_number`` and ``new_number``; all other types go
    in ``old_text`` and ``new_text``. The log is meant for human review; ``undo`` stores the typed originals.
    """

    def build_entry(
        step_number: int, rule_id: str, column_name: str, op: str
    ) -> dict[str, Sql]:
        base_fields = {
            "step": str(step_number),
            "rule_id": literal(rule_id),
            "column_name": literal(column_name),
        }
        return base_fields | {"op": literal(op)} | _NULL_LOG_VALUES

    entries = []
    for step in plan.steps:
        for edit in step.edits:
            update = build_entry(
                step.number, step.rule.rule_id, edit.column.name, "update"
            ) | _log_value_exprs(edit)
            entries.append((step.altered(edit), update))
        if step.rule.removes_rows:
            entries.append(
                (
                    step.dropped,
                    build_entry(step.number, step.rule.rule_id, "*", "delete"),
                )
            )
    log_df = _explode_entries(
        plan.trace, [row_key], entries, build_entry(0, "", "", "")
    )
    return log_df.selectExpr(
        "step", "rule_id", quote(row_key), "column_name", "op", *_NULL_LOG_VALUES
    )


def build_lineage(plan: CleaningPlan, row_key: str) -> DataFrame:
    """Return the rules that modified each changed cell of a retained row, in execution order, with rationales."""
    edits_by_column: dict[str, list[tuple[Step, Sql]]] = defaultdict(list)
    for step in plan.steps:
        for edit in step.edits:
            edits_by_column[edit.column.name].append((step, step.altered(edit)))

    def build_entry(
        column_name: str, edits: Sequence[tuple[Step, Sql]]
    ) -> dict[str, Sql]:
        rationales = [
            f"IF({changed}, {literal(step.rule.rationale or '')}, NULL)"
            for step, changed in edits
        ]
        return {
            "column_name": literal(column_name),
            "n_changes": count_true(changed for _, changed in edits),
            "rule_ids": concat_matching_names(
                {step.rule.rule_id: changed for step, changed in edits}, ">"
            ),
            "rationales": f"concat_ws({', '.join([literal('|'), *rationales])})",
        }

    entries = [
        (any_of(changed for _, changed in edits), build_entry(name, edits))
        for name, edits in edits_by_column.items()
    ]
    return _explode_entries(
        plan.trace.where(plan.survives), [row_key], entries, build_entry("", [])
    )


def _log_value_exprs(edit: Edit) -> dict[str, Sql]:
    values = {"old": edit.old, "new": edit.new}
    if is_number(edit.column):
        return {
            f"{prefix}_number": f"double({value})" for prefix, value in values.items()
        }
    if is_temporal(edit.column):
        return {
            f"{prefix}_number": epoch_seconds(value, edit.column.dataType)
            for prefix, value in values.items()
        }
    return {f"{prefix}_text": f"string({value})" for prefix, value in values.items()}


def _explode_entries(
    df: DataFrame,
    keep_columns: Sequence[str],
    entries: Sequence[tuple[Sql, dict[str, Sql]]],
    placeholder: dict[str, Sql],
) -> DataFrame:
    """Emit each entry for the rows matching its condition. ``placeholder`` sets the schema if there are no entries."""
    entries = entries or [("false", placeholder)]
    matched_df = filter_without_pushdown(
        df, any_of(condition for condition, _ in entries)
    )
    records = (record | {"_listed": condition} for condition, record in entries)
    return (
        unpivot_records(matched_df, records, keep_columns)
        .where("_listed")
        .drop("_listed")
    )
