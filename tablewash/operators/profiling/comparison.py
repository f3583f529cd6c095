"""Compare a table's profile and rule violations before and after cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, get_fields, select_columns, with_columns
from tablewash.functions.sql import array, count_where, literal, quote, struct
from tablewash.functions.values import finite_double, missing
from tablewash.operators.profiling.distributions import BinSpec, fit_bin_specs
from tablewash.operators.reshape import count_keys, pad_column_report, melt, summarize
from tablewash.operators.validation import measure_rules
from tablewash.overlap import run_concurrently
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import Rule

ALL_RULES = "(all)"


def compare_profiles(
    before_df: DataFrame, after_df: DataFrame, measures: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Return ``before_value`` and ``after_value`` per ``column_name`` and ``metric`` for tables with matching schemas.

    Every column gets ``n_rows``, ``n_missing`` and an exact ``n_distinct``. Columns in ``measures`` also get
    ``min``, ``max``, ``mean`` and bin counts (``bin_0`` onwards). Both sides use bins fitted on ``before_df``.
    """
    combined_df = before_df.selectExpr("*", "false AS _after").unionByName(
        after_df.selectExpr("*", "true AS _after")
    )
    return _compare_metrics(before_df, after_df, measures, n_bins).union(
        _compare_distinct(combined_df, before_df.columns)
    )


def compare_cleaning(
    plan: CleaningPlan, measures: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare a plan's input and output like ``compare_profiles``, with half the shuffle volume.

    A row and its cleaned version are produced by the same task, so an unchanged value is shuffled only once.
    """
    exploded_df = plan.trace.selectExpr(
        "*", f"explode(IF({plan.survives}, array(false, true), array(false))) AS _after"
    )
    combined_df = with_columns(
        exploded_df,
        {
            name: f"IF(_after, {plan.final[name]}, {quote(name)})"
            for name in plan.changes
        },
    )
    metrics_df = _compare_metrics(
        select_columns(plan.trace, plan.schema.names), plan.cleaned(), measures, n_bins
    )
    return metrics_df.union(_compare_distinct(combined_df, plan.schema.names))


def anomalies_removed(
    before_df: DataFrame,
    after_df: DataFrame,
    rules: Sequence[Rule],
    row_key: str | None = None,
) -> DataFrame:
    """Return ``n_before``, ``n_after`` and ``pct_removed`` per rule, with totals under ``ALL_RULES``.

    An anomaly is one row violating one rule. The percentage is negative if cleaning increased a rule's
    violations, and null if there were none before cleaning.
    """
    before_counts_df, after_counts_df = run_concurrently(
        before_df.sparkSession,
        lambda: measure_rules(before_df, rules, row_key).selectExpr(
            "rule_id", "n_violations", "0L"
        ),
        lambda: measure_rules(after_df, rules, row_key).selectExpr(
            "rule_id", "0L", "n_violations"
        ),
    )
    counts_df = before_counts_df.union(after_counts_df).toDF(
        "rule_id", "n_before", "n_after"
    )
    exploded_df = with_columns(
        counts_df, {"rule_id": f"explode(array(rule_id, {literal(ALL_RULES)}))"}
    )
    zero_total_df = before_df.sparkSession.sql(f"SELECT {literal(ALL_RULES)}, 0L, 0L")
    totals_df = aggregate(
        exploded_df.union(zero_total_df),
        ["rule_id"],
        "sum(n_before) AS n_before",
        "sum(n_after) AS n_after",
    )
    return totals_df.selectExpr(
        "*", "try_divide(100 * (n_before - n_after), n_before) AS pct_removed"
    )


def _compare_distinct(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_counts_df = count_keys(combined_df, [[name] for name in columns], ["_after"])
    counts_df = aggregate(
        value_counts_df,
        ["key_no"],
        "count_if(_after < n) AS earlier",
        "count_if(_after > 0) AS later",
    )
    named_df = with_columns(
        counts_df, {"column_name": f"{array(map(literal, columns))}[key_no]"}
    )
    report_df = pad_column_report(named_df, columns, ["earlier", "later"])
    return report_df.selectExpr(
        "column_name", "'n_distinct'", "double(earlier)", "double(later)"
    )


def _compare_metrics(
    before_df: DataFrame, after_df: DataFrame, measures: Sequence[str], n_bins: int
) -> DataFrame:
    fitted_specs = fit_bin_specs(before_df, measures, n_bins) if measures else {}
    bin_specs = {
        field.name: fitted_specs.get(
            field.name, BinSpec(finite_double(field), 0.0, 0.0, n_bins)
        )
        for field in get_fields(before_df, measures)
    }
    before_terms_df = _metric_terms(before_df, bin_specs).selectExpr(
        "*", "true AS is_before"
    )
    after_terms_df = _metric_terms(after_df, bin_specs).selectExpr(
        "*", "false AS is_before"
    )
    return aggregate(
        before_terms_df.union(after_terms_df),
        ["column_name", "metric"],
        "sum(term) FILTER (WHERE is_before) AS before_value",
        "sum(term) FILTER (WHERE NOT is_before) AS after_value",
    )


def _metric_terms(df: DataFrame, bin_specs: Mapping[str, BinSpec]) -> DataFrame:
    """Return ``column_name``, ``metric`` and ``term``; a metric's value is the sum of its terms."""
    agg_exprs = {}
    for field in df.schema:
        metrics = {"n_rows": "count(*)", "n_missing": count_where(missing(field))}
        if spec := bin_specs.get(field.name):
            metrics |= {
                "min": f"min({spec.value})",
                "max": f"max({spec.value})",
                "mean": f"avg({spec.value})",
            }
            metrics |= {f"bin_{index}": "0" for index in range(spec.n_bins)}
        terms = (
            struct({"metric": literal(name), "term": f"double({expr})"})
            for name, expr in metrics.items()
        )
        agg_exprs[field.name] = {"terms": array(terms)}
    summary_df = summarize(df, agg_exprs).selectExpr("column_name", "inline(terms)")
    if not bin_specs:
        return summary_df
    binned_df = melt(df, {name: spec.bin for name, spec in bin_specs.items()})
    bin_counts_df = aggregate(binned_df, ["column_name", "value"], "count(*) AS n")
    return summary_df.union(
        bin_counts_df.selectExpr(
            "column_name", "concat('bin_', string(value))", "double(n)"
        )
    )
