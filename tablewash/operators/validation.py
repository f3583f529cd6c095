"""Count applicable rows and violations for many rules at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain

from pyspark.sql import DataFrame

from tablewash.frames import (
    aggregate,
    collect_small,
    get_fields,
    create_local_dataframe,
    select_columns,
    stack,
)
from tablewash.functions.shares import exact_fraction_of
from tablewash.functions.sql import Sql, array, count_where, literal, quote
from tablewash.functions.values import none_missing, nan_to_null
from tablewash.operators.reshape import count_keys, summarize
from tablewash.operators.sequences import with_previous
from tablewash.plans.expressions import applies, breaks
from tablewash.plans.rules import Rule
from tablewash.plans.usability import require_usable, unusable_rules

# Maximum fraction of applicable rows that can violate a rule for it to still pass.
DEFAULT_TOLERANCE = 0.05

_RULES_PER_PLAN = 256
_COUNTS_SCHEMA = (
    "rule_id string, n_rows bigint, n_applicable bigint, n_violations bigint"
)


@dataclass(frozen=True)
class RuleStats:
    """Validation counts for one rule on one table."""

    n_rows: int
    n_applicable: int
    n_violations: int

    def holds(self, tolerance: float = DEFAULT_TOLERANCE) -> bool:
        """Return whether the rule applies to at least one row and its violation rate is at most ``tolerance``."""
        return self.n_applicable > 0 and self.n_violations <= exact_fraction_of(
            self.n_applicable, tolerance
        )

    def in_words(self) -> str:
        """Format the counts as the rationale for a proposed rule."""
        return f"Broken by {self.n_violations} of the {self.n_applicable} rows that it applies to."


def validate(
    df: DataFrame, rules: Sequence[Rule], row_key: str | None = None
) -> DataFrame:
    """Validate the unmodified table against every rule, regardless of rule status.

    Returns ``rule_id``, ``usable``, ``n_rows``, ``n_applicable``, ``n_violations`` and ``reason``. An
    unusable rule has a ``reason``, and null ``n_applicable`` and ``n_violations``.
    """
    rule_errors = unusable_rules(rules, df.schema)
    counts_df = _count_violations(
        df,
        [rule for rule in rules if rule.rule_id not in rule_errors],
        list(rule_errors),
        row_key,
    )
    when_clauses = " ".join(
        f"WHEN {literal(rule_id)} THEN {literal(reason)}"
        for rule_id, reason in rule_errors.items()
    )
    reason_expr = f"CASE rule_id {when_clauses} END" if rule_errors else "string(NULL)"
    return counts_df.selectExpr(
        "rule_id",
        f"{reason_expr} IS NULL AS usable",
        "n_rows",
        "n_applicable",
        "n_violations",
        f"{reason_expr} AS reason",
    )


def measure_rules(
    df: DataFrame, rules: Sequence[Rule], row_key: str | None = None
) -> DataFrame:
    """Return ``rule_id``, ``n_rows``, ``n_applicable`` and ``n_violations`` per rule. All rules must be usable.

    Row rules share one scan, unique rules with matching key types share one shuffle, and monotonic rules share one
    sort per distinct pair of group and time columns. ``row_key`` breaks timestamp ties for monotonic rules. Rule
    sets too large for a single query plan are evaluated in batches.
    """
    require_usable(rules, df.schema)
    if len(rules) <= _RULES_PER_PLAN:
        return _count_violations(df, rules, [], row_key)
    batch_dfs = (
        _count_violations(df, batch, [], row_key)
        for batch in batched(rules, _RULES_PER_PLAN)
    )
    return create_local_dataframe(
        df.sparkSession,
        chain.from_iterable(map(collect_small, batch_dfs)),
        _COUNTS_SCHEMA,
    )


def collect_rule_stats(
    df: DataFrame, rules: Sequence[Rule], row_key: str | None = None
) -> dict[str, RuleStats]:
    """Collect validation counts to the driver, keyed by rule id."""
    rows = collect_small(measure_rules(df, rules, row_key), len(rules))
    return {
        row.rule_id: RuleStats(row.n_rows, row.n_applicable, row.n_violations)
        for row in rows
    }


def count_duplicates(
    df: DataFrame, keys: Mapping[str, Sequence[str]], label_column: str
) -> DataFrame:
    """Return the row count of each duplicated value of each named key, as ``n_violations``."""
    duplicates_df = count_keys(df, list(keys.values())).where("n > 1")
    return duplicates_df.selectExpr(
        f"{array(map(literal, keys))}[key_no] AS {label_column}", "n AS n_violations"
    )


def merge_partial_counts(
    partial_dfs: Sequence[DataFrame], label_column: str
) -> DataFrame:
    """Sum partial counts per check. The first DataFrame must contain every check and all three count columns."""
    if len(partial_dfs) == 1:
        return partial_dfs[0]
    return aggregate(
        stack(partial_dfs),
        [label_column],
        *(
            f"sum({name}) AS {name}"
            for name in ("n_rows", "n_applicable", "n_violations")
        ),
    )


def with_lagged_values(
    df: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> tuple[DataFrame, dict[str, tuple[Sql, Sql]]]:
    """Add each column's previous non-missing value within its group, using a single sort.

    Rows missing a ``partition_by`` value or the first ``order_by`` value are excluded. Returns the DataFrame and,
    per column, the (previous, current) expressions; at least one is null when there is no pair to compare.
    """
    projected_df = select_columns(
        df, dict.fromkeys([*partition_by, *order_by, *columns])
    )
    filtered_df = projected_df.where(
        none_missing(get_fields(df, [*partition_by, order_by[0]]))
    )
    lag_pairs = {
        field.name: (f"_earlier{i}", nan_to_null(field))
        for i, field in enumerate(get_fields(df, columns))
    }
    # The total row count comes from the Parquet footers; counting the filtered rows would require a scan.
    return (
        with_previous(
            filtered_df,
            dict(lag_pairs.values()),
            partition_by,
            [quote(name) for name in order_by],
            df.count(),
        ),
        lag_pairs,
    )


def _count_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    unusable_ids: Sequence[str],
    row_key: str | None,
) -> DataFrame:
    agg_exprs = {
        rule.rule_id: {
            "n_rows": "count(*)",
            "n_applicable": count_where(applies(rule, df.schema)),
            "n_violations": (
                count_where(breaks(rule, df.schema)) if rule.is_row_rule else "0L"
            ),
        }
        for rule in rules
    }
    for rule_id in unusable_ids:
        agg_exprs[rule_id] = {
            "n_rows": "count(*)",
            "n_applicable": "bigint(NULL)",
            "n_violations": "bigint(NULL)",
        }
    if not agg_exprs:
        return create_local_dataframe(df.sparkSession, [], _COUNTS_SCHEMA)

    partial_dfs = [summarize(df, agg_exprs, "rule_id")]
    if unique_keys := {
        rule.rule_id: rule.column_names for rule in rules if rule.kind == "unique"
    }:
        partial_dfs.append(count_duplicates(df, unique_keys, "rule_id"))
    rules_by_window = defaultdict(list)
    for rule in rules:
        if rule.kind == "monotonic":
            rules_by_window[rule.column_names[1:]].append(rule)
    partial_dfs += [
        _count_monotonic_violations(df, window_rules, row_key)
        for window_rules in rules_by_window.values()
    ]
    return merge_partial_counts(partial_dfs, "rule_id")


def _count_monotonic_violations(
    df: DataFrame, rules: Sequence[Rule], row_key: str | None
) -> DataFrame:
    if row_key is None:
        raise ValueError(
            f"rule {rules[0].rule_id!r} needs a row key, to order rows that have the same time"
        )
    _, group_column, time_column = rules[0].column_names
    columns = list(dict.fromkeys(rule.column_names[0] for rule in rules))
    lagged_df, lag_pairs = with_lagged_values(
        df, columns, [group_column], [time_column, row_key]
    )
    decrease_counts = {
        name: count_where(f"{current} < {previous}")
        for name, (previous, current) in lag_pairs.items()
    }
    return summarize(
        lagged_df,
        {
            rule.rule_id: {"n_violations": decrease_counts[rule.column_names[0]]}
            for rule in rules
        },
        "rule_id",
    )
