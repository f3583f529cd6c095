"""Schema evolution: detecting schema changes and checking which rules still apply."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tablewash.frames import create_local_dataframe, get_single_row
from tablewash.functions.spelling import spelled
from tablewash.functions.sql import any_of, count_where, quote
from tablewash.functions.values import is_scalar, is_text
from tablewash.operators.fixes.formats import fix_types
from tablewash.operators.validation import collect_rule_stats
from tablewash.overlap import run_concurrently
from tablewash.plans.rules import Rule
from tablewash.plans.usability import usable_rules


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between two schema versions. ``retyped`` maps a column name to its old and new type."""

    added: list[str]
    removed: list[str]
    retyped: dict[str, tuple[str, str]]


def compare_schemas(old_schema: StructType, new_schema: StructType) -> SchemaChanges:
    """Find the added, removed and retyped columns, matching by name."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old_schema, new_schema)
    )
    return SchemaChanges(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped={
            name: (old_type, new_types[name])
            for name, old_type in old_types.items()
            if new_types.get(name, old_type) != old_type
        },
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert string columns to their types in ``schema``; unparseable values become null."""
    return fix_types(df, _conversions(df.schema, schema))


def revalidate(
    old_df: DataFrame,
    new_df: DataFrame,
    rules: Iterable[Rule],
    row_key: str | None = None,
) -> DataFrame:
    """Evaluate rules on both versions of a table and report how the schema change affects each rule.

    ``change`` is ``removed`` or ``added`` if a rule applies to only one version, else ``retyped`` or
    ``unchanged``. ``n_unconverted`` counts the new rows where type conversion failed for any of the rule's columns.
    """
    rules = list(rules)
    conversions = _conversions(new_df.schema, old_df.schema)
    aligned_df = fix_types(new_df, conversions)
    old_stats, new_stats = run_concurrently(
        old_df.sparkSession,
        lambda: collect_rule_stats(old_df, usable_rules(rules, old_df.schema), row_key),
        lambda: collect_rule_stats(
            aligned_df, usable_rules(rules, aligned_df.schema), row_key
        ),
    )
    applicable_rules = [
        rule for rule in rules if rule.rule_id in old_stats or rule.rule_id in new_stats
    ]
    conversion_failures = _count_failed_conversions(
        new_df, applicable_rules, conversions
    )

    def classify_change(rule_id: str) -> str:
        if rule_id not in new_stats:
            return "removed"
        if rule_id not in old_stats:
            return "added"
        return "retyped" if rule_id in conversion_failures else "unchanged"

    rows = []
    for rule_id in (rule.rule_id for rule in applicable_rules):
        violations = [
            stats[rule_id].n_violations if rule_id in stats else None
            for stats in (old_stats, new_stats)
        ]
        rows.append(
            (
                rule_id,
                classify_change(rule_id),
                *violations,
                conversion_failures.get(rule_id, 0),
            )
        )
    counts_schema = (
        "n_violations_old bigint, n_violations_new bigint, n_unconverted bigint"
    )
    return create_local_dataframe(
        old_df.sparkSession, rows, f"rule_id string, change string, {counts_schema}"
    )


def _conversions(
    source_schema: StructType, target_schema: StructType
) -> dict[str, DataType]:
    target_types = {
        field.name: field.dataType
        for field in target_schema
        if is_scalar(field) and not is_text(field)
    }
    return {
        field.name: target_types[field.name]
        for field in source_schema
        if is_text(field) and field.name in target_types
    }


def _count_failed_conversions(
    df: DataFrame, rules: Sequence[Rule], conversions: Mapping[str, DataType]
) -> dict[str, int]:
    """For each rule on a converted column, count the rows where any of its columns fails to convert."""
    failure_conditions = {
        name: f"{quote(name)} IS NOT NULL AND {spelled(quote(name), data_type)} IS NULL"
        for name, data_type in conversions.items()
    }
    count_exprs = {
        rule.rule_id: count_where(
            any_of(
                failure_conditions[name]
                for name in rule.column_names
                if name in failure_conditions
            )
        )
        for rule in rules
        if not failure_conditions.keys().isdisjoint(rule.column_names)
    }
    return (
        dict(
            zip(
                count_exprs,
                get_single_row(df.selectExpr(*count_exprs.values())),
                strict=True,
            )
        )
        if count_exprs
        else {}
    )
