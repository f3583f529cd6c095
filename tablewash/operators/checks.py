"""Listing the rows that fail a check. Missing values fail only a check for missing values."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tablewash.frames import aggregate, get_fields, select_columns, stack, with_columns
from tablewash.functions.spelling import spelled
from tablewash.functions.sql import (
    Sql,
    all_of,
    any_of,
    count_true,
    is_in,
    literal,
    concat_matching_names,
    quote,
    explode_records,
    struct,
    typed_literal,
)
from tablewash.functions.values import is_floating, none_missing, nan_to_null
from tablewash.operators.profiling.relations import get_group_modes
from tablewash.operators.reshape import unpivot_records
from tablewash.operators.sequences import with_previous
from tablewash.operators.skew import lookup_join, materialize, measure_size
from tablewash.plans.expressions import breaks
from tablewash.plans.rules import Rule, make_rule
from tablewash.plans.usability import require_usable


@dataclass(frozen=True)
class Condition:
    """A named SQL condition that rows must meet, written by the caller and never taken from a model.

    As with a CHECK constraint, a row is not tested where ``holds`` is null; NaN counts as null. ``where``
    narrows the tested rows further.
    """

    name: str
    holds: Sql
    where: Sql = "true"

    @property
    def applies(self) -> Sql:
        """Holds on the rows that are tested."""
        return all_of([f"({self.where}) IS TRUE", f"({self.holds}) IS NOT NULL"])

    @property
    def fails(self) -> Sql:
        """Holds on the tested rows that do not meet the condition."""
        return all_of([f"({self.where}) IS TRUE", f"({self.holds}) IS FALSE"])


def get_violating_rows(table: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that break a row rule, unchanged. The filter reaches the scan."""
    require_usable([rule], table.schema)
    return table.where(breaks(rule, table.schema))


def check_not_null(table: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null or NaN."""
    return get_violating_rows(table, make_rule("not_null", column))


def check_non_negative(table: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is below zero."""
    return get_violating_rows(table, make_rule("non_negative", column))


def check_range(
    table: DataFrame, column: str, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Return the rows where the column lies outside the inclusive bounds."""
    return get_violating_rows(table, make_rule("range", column, lo=lo, hi=hi))


def check_column_order(
    table: DataFrame, first: str, second: str, *, strict: bool = True
) -> DataFrame:
    """Return the rows where ``first`` is after ``second``; equal timestamps fail too if ``strict``."""
    disordered = get_violating_rows(table, make_rule("column_order", first, second))
    return (
        disordered if strict else disordered.where(f"{quote(first)} != {quote(second)}")
    )


def check_pattern(table: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows where the column does not match a Java regular expression in full."""
    return get_violating_rows(table, make_rule("pattern", column, pattern=pattern))


def check_expression(
    table: DataFrame, conditions: Sequence[Condition], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``condition_name`` once for each row and condition that it fails."""
    without_nan = {
        field.name: nan_to_null(field) for field in table.schema if is_floating(field)
    }
    tested = with_columns(
        table, without_nan | {"_kept": struct({name: quote(name) for name in keep})}
    )
    failures = (
        {"condition_name": f"IF({each.fails}, {literal(each.name)}, NULL)"}
        for each in conditions
    )
    failing = tested.where(any_of(each.fails for each in conditions))
    return failing.selectExpr("_kept.*", explode_records(failures)).where(
        "condition_name IS NOT NULL"
    )


def check_type(
    table: DataFrame, types: Mapping[str, DataType], row_key: str
) -> DataFrame:
    """Return ``row_key``, ``column_name``, ``expected_type`` and ``value`` for text that is not of its type."""
    cells = (
        {
            "column_name": literal(name),
            "expected_type": literal(data_type.simpleString()),
            "value": f"IF({spelled(quote(name), data_type)} IS NULL, {quote(name)}, NULL)",
        }
        for name, data_type in types.items()
    )
    return unpivot_records(table, cells, [row_key]).where("value IS NOT NULL")


def check_allowed_values(
    table: DataFrame,
    allowed: Mapping[str, Collection[object] | DataFrame],
    row_key: str,
) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``value`` (as text) for each value that is not allowed.

    A column's allowed values are a list, or a one-column table of any size.
    """
    findings = []
    for field in get_fields(table, allowed):
        cells = table.selectExpr(
            quote(row_key), f"{nan_to_null(field)} AS value"
        ).where("value IS NOT NULL")
        known = allowed[field.name]
        if isinstance(known, DataFrame):
            strays = lookup_join(
                cells, measure_size(known.toDF("value")), ["value"], "anti"
            )
        else:
            items = (
                typed_literal(item, field.dataType)
                for item in known
                if item is not None
            )
            strays = cells.where(f"NOT {is_in('value', items)}")
        findings.append(
            strays.selectExpr(
                quote(row_key),
                f"{literal(field.name)} AS column_name",
                "string(value) AS value",
            )
        )
    return stack(findings)


def check_unique(
    table: DataFrame, key: Sequence[str], row_key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_key``, the key, ``n_copies`` and ``n_versions`` for every row of a repeated key.

    Versions are the different contents among the copies, leaving out ``row_key`` and ``ignore``: one
    version means plain resends, more mean a conflict. Keys with a missing part never repeat.
    """
    keyed = table.where(none_missing(get_fields(table, key)))
    # Finding the repeated keys first keeps the wide rows of all other keys out of the comparison.
    repeated = materialize(
        select_columns(aggregate(keyed, key, "count(*) AS _n").where("_n > 1"), key)
    )
    content = [
        name for name in table.columns if name in key or name not in (row_key, *ignore)
    ]
    versions = aggregate(
        lookup_join(select_columns(keyed, content), repeated, key, "semi"),
        content,
        "count(*) AS _n",
    )
    counts = materialize(
        aggregate(versions, key, "sum(_n) AS n_copies", "count(*) AS n_versions")
    )
    return lookup_join(select_columns(keyed, [row_key, *key]), counts, key, "inner")


def check_monotonic(
    table: DataFrame,
    column: str,
    row_key: str,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    *,
    increasing: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Return the rows that step the wrong way from the row before, in order of ``order`` and ``row_key``.

    Rows that miss one of the columns are skipped and do not interrupt a sequence. Returns ``row_key``,
    ``by``, the column, ``previous_key`` and ``previous_value``.
    """
    used = list(dict.fromkeys([row_key, *by, column, *order]))
    rows = select_columns(table, used).where(none_missing(get_fields(table, used)))
    previous = {"previous_key": quote(row_key), "previous_value": quote(column)}
    paired = with_previous(
        rows, previous, by, [quote(name) for name in (*order, row_key)]
    )
    wrong_way = ("<" if increasing else ">") + ("=" if strict else "")
    backwards = paired.where(f"{quote(column)} {wrong_way} previous_value")
    return select_columns(backwards, dict.fromkeys([row_key, *by, column, *previous]))


def check_dependency(table: DataFrame, lhs: str, rhs: str, row_key: str) -> DataFrame:
    """Return the rows whose ``rhs`` is not the commonest one for their ``lhs``; ties go to the smallest.

    ``expected`` is that commonest value, the likely repair, and ``support`` its share of the group.
    """
    rows = select_columns(table, [row_key, lhs, rhs]).where(
        none_missing(get_fields(table, [lhs, rhs]))
    )
    disputed = materialize(get_group_modes(table, lhs, rhs).where("support < 1"))
    return lookup_join(rows, disputed, [lhs], "inner").where(
        f"{quote(rhs)} != expected"
    )


def split_by_rules(
    table: DataFrame, rules: Iterable[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows that pass all row rules and those that do not. No action runs.

    The second table adds ``broken_rules``, the comma-joined ids in code point order, and ``n_broken``.
    """
    ordered = sorted(rules, key=lambda rule: rule.rule_id)
    require_usable(ordered, table.schema)
    broken = {rule.rule_id: breaks(rule, table.schema) for rule in ordered}
    faulty = any_of(broken.values())
    failing = table.where(faulty).selectExpr(
        "*",
        f"{concat_matching_names(broken)} AS broken_rules",
        f"{count_true(broken.values())} AS n_broken",
    )
    return table.where(f"NOT {faulty}"), failing
