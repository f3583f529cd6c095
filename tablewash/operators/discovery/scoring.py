"""Score proposed rules before manual review."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewash.frames import (
    get_fields,
    create_local_dataframe,
    get_single_row,
    materialize_locally,
    with_columns,
)
from tablewash.functions.shares import ratio_at_most
from tablewash.functions.sql import array, count_where, literal, quote, struct
from tablewash.functions.values import finite_or_null, is_scalar
from tablewash.operators.discovery.proposals import build_rule_report
from tablewash.operators.reshape import summarize
from tablewash.operators.sampling import sample_rows
from tablewash.operators.validation import (
    DEFAULT_TOLERANCE,
    collect_rule_stats,
    measure_rules,
)
from tablewash.plans.expressions import alters, breaks, drops, repair_exprs
from tablewash.plans.rules import Rule, make_rule
from tablewash.plans.usability import usable_row_rules, usable_row_wise_rules


def confidence(
    df: DataFrame, rules: Sequence[Rule], n_sources: int, row_key: str | None = None
) -> DataFrame:
    """Score rules by the product of three ratios, each between 0 and 1, or null if undefined.

    ``coverage`` is the fraction of rows that a rule applies to, ``consistency`` the fraction of those that
    satisfy it, and ``agreement`` the fraction of the ``n_sources`` sources that proposed it.
    """
    scores_df = build_rule_report(df, rules, row_key).selectExpr(
        "kind",
        "column_names",
        "lo",
        "hi",
        "votes",
        "try_divide(n_applicable, n_rows) AS coverage",
        "1 - try_divide(n_violations, n_applicable) AS consistency",
        f"try_divide(votes, {literal(n_sources)}) AS agreement",
    )
    return scores_df.selectExpr("*", "coverage * consistency * agreement AS confidence")


def measure_agreement(
    df: DataFrame, rules: Sequence[Rule], row_key: str | None = None
) -> DataFrame:
    """Compare the rule variants that sources proposed for the same kind and columns.

    ``n_disputed`` counts the rows that violate some variants but not all, and ``n_unanimous`` those that
    violate all. ``top_votes`` is the highest number of sources for a single variant.
    """
    rule_groups = defaultdict(list)
    for rule in rules:
        rule_groups[rule.kind, rule.column_names].append(rule)
    single_variant_rules = [
        variants[0] for variants in rule_groups.values() if len(variants) == 1
    ]
    counts_df = measure_rules(df, single_variant_rules, row_key).selectExpr(
        "rule_id", "0L AS n_disputed", "n_violations AS n_unanimous"
    )

    conflict_metrics, group_rows = {}, []
    for (kind, columns), variants in rule_groups.items():
        group_id = variants[0].rule_id
        n_sources = len({source for rule in variants for source in rule.sources})
        top_votes = max(len(rule.sources) for rule in variants)
        group_rows.append(
            (group_id, kind, ",".join(columns), len(variants), n_sources, top_votes)
        )
        if len(variants) > 1:
            # An array keeps the expression tree flat; a long chain of ORs would overflow the planner's stack.
            violation_flags = array(breaks(rule, df.schema) for rule in variants)
            conflict_metrics[group_id] = {
                "n_disputed": count_where(
                    f"array_max({violation_flags}) AND NOT array_min({violation_flags})"
                ),
                "n_unanimous": count_where(f"array_min({violation_flags})"),
            }
    if conflict_metrics:
        counts_df = counts_df.unionByName(summarize(df, conflict_metrics, "rule_id"))
    schema = "rule_id string, kind string, column_names string, n_variants int, n_models int, top_votes int"
    return (
        create_local_dataframe(df.sparkSession, group_rows, schema)
        .join(counts_df, "rule_id")
        .drop("rule_id")
    )


def trial(
    sample_df: DataFrame, rules: Iterable[Rule], max_affected_ratio: float = 0.1
) -> DataFrame:
    """Dry-run each usable row-wise rule independently on a sample.

    A rule is marked ``passed`` if it drops or changes at most ``max_affected_ratio`` of the rows.
    """
    metrics = {
        rule.rule_id: {
            "n_sampled": "count(*)",
            "n_dropped": count_where(drops(rule, sample_df.schema)),
            "n_changed": count_where(alters(rule, sample_df.schema)),
        }
        for rule in usable_row_wise_rules(rules, sample_df.schema)
    }
    schema = "rule_id string, n_sampled bigint, n_dropped bigint, n_changed bigint"
    counts_df = (
        summarize(sample_df, metrics, "rule_id")
        if metrics
        else create_local_dataframe(sample_df.sparkSession, [], schema)
    )
    n_affected = "(n_dropped + n_changed)"
    return counts_df.selectExpr(
        "*",
        f"try_divide({n_affected}, n_sampled) AS share_affected",
        f"n_sampled > 0 AND {ratio_at_most(n_affected, 'n_sampled', max_affected_ratio)} AS passed",
    )


def measure_side_effects(
    df: DataFrame, proposed_rules: Iterable[Rule], accepted_rules: Iterable[Rule]
) -> DataFrame:
    """Measure how each proposed repair, in isolation, would affect accepted row-level rules on the same columns.

    Returns ``rule_id``, ``affected_rule_id``, ``n_cured`` (violations of the accepted rule it would fix)
    and ``n_caused`` (violations it would introduce).
    """
    original_fields = {field.name: field for field in df.schema}
    accepted_row_rules = usable_row_rules(accepted_rules, df.schema)
    repaired_columns, count_structs = {}, []
    for rule in usable_row_rules(
        (rule for rule in proposed_rules if rule.action != "convert"), df.schema
    ):
        repaired_fields = dict(original_fields)
        for name, expr in repair_exprs(rule, original_fields).items():
            repaired_fields[name] = StructField(
                f"_repaired{len(repaired_columns)}", original_fields[name].dataType
            )
            repaired_columns[repaired_fields[name].name] = (
                f"IF({breaks(rule, original_fields)}, {expr}, {quote(name)})"
            )
        for accepted_rule in accepted_row_rules:
            fails_before = breaks(accepted_rule, original_fields)
            fails_after = breaks(accepted_rule, repaired_fields)
            if fails_before != fails_after:
                ids = {
                    "rule_id": literal(rule.rule_id),
                    "affected_rule_id": literal(accepted_rule.rule_id),
                }
                n_fixed = count_where(f"{fails_before} AND NOT {fails_after}")
                n_introduced = count_where(f"{fails_after} AND NOT {fails_before}")
                count_structs.append(
                    struct(ids | {"n_cured": n_fixed, "n_caused": n_introduced})
                )
    if not count_structs:
        schema = (
            "rule_id string, affected_rule_id string, n_cured bigint, n_caused bigint"
        )
        return create_local_dataframe(df.sparkSession, [], schema)
    return (
        with_columns(df, repaired_columns)
        .selectExpr(f"{array(count_structs)} AS tallies")
        .selectExpr("inline(tallies)")
    )


def measure_generalization(
    df: DataFrame,
    row_key: str,
    measures: Sequence[str],
    sample_size: int = 200,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Find rules with no violations in a small sample, then evaluate them on the full DataFrame.

    The candidates are not-null for every column, unique for scalar columns, and the sample's min/max range
    for each measure. ``holds`` indicates whether the full violation rate is within ``tolerance``.
    """
    sample_df = materialize_locally(sample_rows(df, row_key, sample_size))
    candidates = [make_rule("not_null", name) for name in df.columns]
    candidates += [
        make_rule("unique", field.name) for field in df.schema if is_scalar(field)
    ]
    if measures:
        min_max_df = sample_df.selectExpr(
            *(
                f"array(min({finite_or_null(f)}), max({finite_or_null(f)}))"
                for f in get_fields(df, measures)
            )
        )
        bounds = zip(measures, get_single_row(min_max_df), strict=True)
        candidates += [
            make_rule("range", name, lo=lo, hi=hi)
            for name, (lo, hi) in bounds
            if lo is not None
        ]
    sample_stats = collect_rule_stats(sample_df, candidates)
    passing_rules = [
        rule for rule in candidates if sample_stats[rule.rule_id].holds(tolerance=0)
    ]
    within_tolerance = ratio_at_most("n_violations", "n_applicable", tolerance)
    return build_rule_report(df, passing_rules).selectExpr(
        "kind",
        "column_names AS column_name",
        "lo",
        "hi",
        "n_applicable",
        "n_violations",
        f"{within_tolerance} AS holds",
    )
