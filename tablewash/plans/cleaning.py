"""Apply a rule set to a table as a single chain of projections.

Columns are never overwritten. Each rule adds a violation flag and a new version of each column it repairs, so
the clean rows, counts, change log and undo log all derive from one *trace* DataFrame. Catalyst prunes the
columns that a given output does not use.

Row-wise rules need no shuffle. A cross-row action is computed from just the columns it needs, and only its
results for the affected rows are joined back to the trace.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tablewash.functions.sql import (
    Sql,
    all_of,
    any_of,
    pushdown_barrier,
    differs,
    quote,
    cast_if_needed,
)
from tablewash.operators.fixes.from_others import repairs_from_other_rows
from tablewash.operators.skew import lookup_join, materialize
from tablewash.plans.expressions import breaks, converted_type, repair_exprs
from tablewash.plans.rules import Rule, sort_by_run_order, filter_by_status
from tablewash.plans.usability import get_unusable_reason

# Each column version references the previous one several times, so a predicate pushed down through many
# versions grows exponentially. Insert a pushdown barrier at this interval to limit the growth.
_VERSIONS_PER_BARRIER = 4


@dataclass(frozen=True)
class Edit:
    """A column's value before and after a step. Converted values are cast back to the column's previous type."""

    column: StructField
    old: Sql
    new: Sql


@dataclass(frozen=True)
class Step:
    """The application of one rule within a plan. The expressions reference columns of the plan's trace.

    ``reached`` is true for rows that no earlier step dropped, and ``values`` holds the step's input
    column expressions. ``broken`` is ``None`` for flag-only rules that cannot be evaluated row by row.
    """

    number: int
    rule: Rule
    reached: Sql
    values: Mapping[str, Sql]
    broken: Sql | None
    edits: tuple[Edit, ...]

    @property
    def dropped(self) -> Sql:
        """Predicate for the rows that this step drops."""
        return self.broken if self.rule.removes_rows else "false"

    def altered(self, edit: Edit) -> Sql:
        """Return a predicate for the rows in which this step changes the edited column."""
        return all_of(
            [
                self.reached if self.rule.action == "convert" else self.broken,
                differs(edit.old, edit.new),
            ]
        )


class CleaningPlan:
    """Applies accepted rules to a batch or streaming table in order, each to the previous step's values and types.

    Proposed and rejected rules never run. Accepted rules that are unusable are listed in ``skipped``, as are rules
    with cross-row actions when no ``row_key`` (a column that uniquely identifies each row) is given.
    """

    def __init__(
        self, df: DataFrame, rules: Iterable[Rule], row_key: str | None = None
    ) -> None:
        self.schema = df.schema
        self.steps: list[Step] = []
        self.skipped: dict[str, str] = {}
        builder = _TraceBuilder(df, row_key)
        for rule in sort_by_run_order(filter_by_status(rules, "accepted")):
            if reason := get_unusable_reason(rule, builder.schema()):
                self.skipped[rule.rule_id] = reason
            elif rule.acts_across_rows and row_key is None:
                self.skipped[rule.rule_id] = f"{rule.action} needs a row key"
            else:
                self.steps.append(builder.add(len(self.steps) + 1, rule))
        self.rules = [step.rule for step in self.steps]
        self.clean_schema = builder.schema()
        self.trace = builder.flush()
        self.final = builder.values()
        self.survives = builder.alive()

    @property
    def changes(self) -> dict[str, Sql]:
        """Predicate per edited column, true where the final value does not round-trip to the original."""
        return {
            name: differs(
                quote(name),
                cast_if_needed(
                    final_expr,
                    self.clean_schema[name].dataType,
                    self.schema[name].dataType,
                ),
            )
            for name, final_expr in self.final.items()
            if final_expr != quote(name)
        }

    @property
    def changed(self) -> Sql:
        """Predicate for the rows in which any final value differs from the original."""
        return any_of(self.changes.values())

    @property
    def affected(self) -> Sql:
        """Predicate for the rows that are dropped or changed."""
        return any_of([f"NOT {self.survives}", self.changed])

    def cleaned(
        self,
        trace_df: DataFrame | None = None,
        extra_columns: Mapping[str, Sql] | None = None,
    ) -> DataFrame:
        """Return the retained rows' final values and any ``extra_columns``; ``trace_df`` may be an observed trace."""
        return _select_snapshot(
            self.trace if trace_df is None else trace_df,
            self.survives,
            {**self.final, **(extra_columns or {})},
        )

    def before(self, step: Step) -> DataFrame:
        """Return a snapshot of the table just before ``step`` runs."""
        return _select_snapshot(self.trace, step.reached, step.values)


def apply_rules(
    df: DataFrame, rules: Iterable[Rule], row_key: str | None = None
) -> DataFrame:
    """Clean a table by applying the accepted rules that are usable with its schema."""
    return CleaningPlan(df, rules, row_key).cleaned()


def _select_snapshot(
    trace_df: DataFrame, row_filter: Sql, column_exprs: Mapping[str, Sql]
) -> DataFrame:
    return trace_df.where(row_filter).selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in column_exprs.items())
    )


class _TraceBuilder:
    """Builds the trace, combining independent rules into a single projection."""

    def __init__(self, df: DataFrame, row_key: str | None) -> None:
        self._trace = df
        self._row_key = row_key
        self._latest = {field.name: field for field in df.schema}
        self._depth: Counter[str] = Counter()
        self._pending: dict[str, Sql] = {}
        self._drop_flags: list[Sql] = []

    def schema(self) -> StructType:
        return StructType(
            [StructField(name, field.dataType) for name, field in self._latest.items()]
        )

    def values(self) -> dict[str, Sql]:
        return {name: quote(field.name) for name, field in self._latest.items()}

    def alive(self) -> Sql:
        return all_of(f"NOT {flag}" for flag in self._drop_flags)

    def flush(self) -> DataFrame:
        if self._pending:
            self._trace = self._trace.selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in self._pending.items())
            )
            self._pending = {}
        return self._trace

    def add(self, step_number: int, rule: Rule) -> Step:
        row_filter = self.alive()
        column_exprs = self.values()
        schema = self.schema()
        if rule.acts_across_rows:
            condition, repairs = self._join_findings(step_number, rule)
        elif rule.is_row_rule:
            condition = breaks(rule, self._latest)
            repairs = repair_exprs(rule, self._latest)
        else:
            return Step(step_number, rule, row_filter, column_exprs, None, ())
        if any(self._latest[name].name in self._pending for name in rule.column_names):
            self.flush()

        violation_flag = f"_broken{step_number}"
        self._pending[violation_flag] = condition
        if rule.removes_rows:
            self._drop_flags.append(violation_flag)
        depth = 1 + max(self._depth[name] for name in rule.column_names)
        edits = []
        for index, (name, repair_expr) in enumerate(repairs.items()):
            version_column = f"_value{step_number}_{index}"
            old_type = schema[name].dataType
            if rule.action == "convert":
                self._add_version(
                    name,
                    StructField(version_column, converted_type(rule)),
                    repair_expr,
                    _VERSIONS_PER_BARRIER,
                )
            else:
                expr = f"IF({condition}, {repair_expr}, {column_exprs[name]})"
                self._add_version(
                    name, StructField(version_column, old_type), expr, depth
                )
            edits.append(
                Edit(
                    schema[name],
                    column_exprs[name],
                    cast_if_needed(
                        version_column, self._latest[name].dataType, old_type
                    ),
                )
            )
        return Step(
            step_number,
            rule,
            row_filter,
            column_exprs,
            all_of([row_filter, violation_flag]),
            tuple(edits),
        )

    def _join_findings(
        self, step_number: int, rule: Rule
    ) -> tuple[Sql, dict[str, Sql]]:
        """Join a cross-row action's results to the trace, and return its condition and repair expressions."""
        snapshot_df = _select_snapshot(self.flush(), self.alive(), self.values())
        repair_lookup = materialize(
            repairs_from_other_rows(snapshot_df, rule, self._row_key)
        )
        join_key = self._latest[self._row_key].name
        result_column = f"_found{step_number}"
        self._trace = lookup_join(
            self._trace, repair_lookup.renamed(join_key, result_column), [join_key]
        )
        if rule.removes_rows:
            return f"{result_column} IS NOT NULL", {}
        target = rule.column_names[0]
        return breaks(rule, self._latest), {
            target: f"coalesce({result_column}, {self.values()[target]})"
        }

    def _add_version(
        self, name: str, version_field: StructField, expr: Sql, depth: int
    ) -> None:
        if depth < _VERSIONS_PER_BARRIER:
            self._pending[version_field.name] = expr
        else:
            self._trace = self.flush().selectExpr(
                "*", f"{pushdown_barrier(expr)} AS {version_field.name}"
            )
        self._depth[name] = depth % _VERSIONS_PER_BARRIER
        self._latest[name] = version_field
