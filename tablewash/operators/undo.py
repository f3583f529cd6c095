"""Roll back a cleaning run using only its output and its undo log.

Clipping, filling and dropping are lossy, so the log stores exactly the rows that a run changed or dropped, with
their original values and types. The clean table is partitioned by whether the run changed the row. The input
can then be restored as the union of the unchanged partition and the log, without a join.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tablewash.frames import get_single_row, select_columns, filter_without_pushdown
from tablewash.functions.sql import any_of, differs, quote, cast_if_needed
from tablewash.operators.skew import lookup_join, measure_size
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import Rule

OPERATION_COLUMN = "undo_operation"
CHANGED_COLUMN = "changed_by_run"


def build_undo_log(plan: CleaningPlan, row_key: str) -> DataFrame:
    """Return the original values of every affected row, followed by the operation (``update`` or ``delete``)."""
    if row_key not in plan.final or row_key in plan.changes:
        raise ValueError(
            f"a reversible run needs a row key that no rule edits; {row_key!r} is not one"
        )
    operation_expr = f"IF({plan.survives}, 'update', 'delete') AS {OPERATION_COLUMN}"
    return filter_without_pushdown(plan.trace, plan.affected).selectExpr(
        *map(quote, plan.schema.names), operation_expr
    )


def clean_with_change_flag(
    plan: CleaningPlan, trace_df: DataFrame | None = None
) -> DataFrame:
    """Return the clean rows with the partition column ``CHANGED_COLUMN`` appended."""
    return plan.cleaned(trace_df, {CHANGED_COLUMN: plan.changed})


def require_unique_row_keys(df: DataFrame, undo_df: DataFrame, row_key: str) -> None:
    """Raise if a logged row has a null or duplicate key, since its log entries would be ambiguous."""
    logged_keys = measure_size(select_columns(undo_df, [row_key]))
    matched_df = lookup_join(
        select_columns(df, [row_key]), logged_keys, [row_key], "semi"
    )
    if set(
        get_single_row(
            matched_df.selectExpr("count(*)", f"count(DISTINCT {quote(row_key)})")
        )
    ) != {logged_keys.n_rows}:
        raise ValueError(
            f"{row_key!r} does not identify every changed row, so the run could not be reversed"
        )


def restore(clean_df: DataFrame, undo_df: DataFrame) -> DataFrame:
    """Return the run's input in its original types, plus ``restored``: ``reinserted``, ``reverted`` or ``untouched``."""
    unchanged_df = _restore_original_types(
        clean_df.where(f"NOT {CHANGED_COLUMN}"), undo_df
    ).selectExpr("*", "'untouched' AS restored")
    status_expr = (
        f"IF({OPERATION_COLUMN} = 'delete', 'reinserted', 'reverted') AS restored"
    )
    return unchanged_df.unionByName(
        undo_df.selectExpr("*", status_expr).drop(OPERATION_COLUMN)
    )


def withdraw(
    clean_df: DataFrame,
    undo_df: DataFrame,
    rules: Sequence[Rule],
    withdrawn_ids: Collection[str],
    row_key: str,
) -> DataFrame:
    """Recompute the run's output without the rules in ``withdrawn_ids``. Only logged rows are joined.

    The remaining rules are reapplied to the restored rows, since their input values may now differ. ``effect``
    compares each row with the previous run: ``returned``, ``revised`` or ``same``.
    """
    edited_columns = {
        name
        for rule in rules
        if rule.action != "flag" and not rule.removes_rows
        for name in rule.column_names
    }
    previous_aliases = {
        name: f"_first{index}"
        for index, name in enumerate(undo_df.columns)
        if name in edited_columns
    }
    previous_exprs = [
        f"{quote(name)} AS {alias}" for name, alias in previous_aliases.items()
    ]

    unchanged_df = _restore_original_types(
        clean_df.where(f"NOT {CHANGED_COLUMN}"), undo_df
    ).selectExpr("*", *previous_exprs)
    updated_df = _restore_original_types(
        clean_df.where(CHANGED_COLUMN), undo_df
    ).selectExpr(quote(row_key), *previous_exprs)
    restored_df = unchanged_df.unionByName(
        undo_df.join(updated_df, row_key, "left"), allowMissingColumns=True
    )

    replayed_df = CleaningPlan(
        restored_df,
        [rule for rule in rules if rule.rule_id not in withdrawn_ids],
        row_key,
    ).cleaned()
    replayed_exprs = (
        cast_if_needed(
            quote(name),
            replayed_df.schema[name].dataType,
            undo_df.schema[name].dataType,
        )
        for name in previous_aliases
    )
    is_revised = any_of(map(differs, replayed_exprs, previous_aliases.values()))
    effect_expr = f"CASE WHEN {OPERATION_COLUMN} = 'delete' THEN 'returned' WHEN {is_revised} THEN 'revised' ELSE 'same' END"
    return replayed_df.selectExpr(
        *map(quote, undo_df.drop(OPERATION_COLUMN).columns), f"{effect_expr} AS effect"
    )


def _restore_original_types(clean_df: DataFrame, undo_df: DataFrame) -> DataFrame:
    """Cast columns back to their original types. A row counts as unchanged only if its strings round-trip exactly."""
    original_schema = undo_df.drop(OPERATION_COLUMN).schema
    return clean_df.select(
        *(
            clean_df[quote(field.name)].cast(field.dataType).alias(field.name)
            for field in original_schema
        )
    )
