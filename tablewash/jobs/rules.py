"""Rule lifecycle jobs: discovery, model suggestions, review and validation."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import collect_small, create_local_dataframe
from tablewash.functions.values import is_text
from tablewash.jobs.loading import read_dataset
from tablewash.operators.checks import split_by_rules
from tablewash.operators.discovery.models import Model, query_models
from tablewash.operators.discovery.prompts import build_column_prompts
from tablewash.operators.discovery.proposals import (
    describe_rules,
    heuristic_candidates,
    evaluate_proposals,
)
from tablewash.operators.discovery.rare_cases import (
    build_rare_case_prompts,
    parse_rule_response,
)
from tablewash.operators.discovery.suggestions import Suggestions
from tablewash.operators.review import merge_decisions, find_unknown_rule_ids
from tablewash.operators.validation import collect_rule_stats, validate
from tablewash.overlap import run_concurrently
from tablewash.plans.rules import Rule, filter_by_status
from tablewash.plans.usability import unusable_rules, usable_row_rules
from tablewash.sources import files
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.parquet import export_parquet, scan_parquet
from tablewash.sources.rule_store import rules_from_table, save_rules

_log = logging.getLogger(__name__)


def discover_dataset(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    form: CsvFormat = CsvFormat(),
    replies_path: str | None = None,
    measures: Sequence[str] | None = None,
    texts: Sequence[str] = (),
    history: tuple[str, str] | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Propose rules for a dataset from heuristics and saved model responses, and return them with violation counts.

    Writes ``proposed_rules.yaml``, with every rule pending review, and ``set_aside/``, with unparseable
    responses and invalid suggestions. See ``heuristic_candidates`` for the other arguments.
    """
    files.require_empty_folder(spark, output)
    table = read_dataset(spark, path, form, quarantine=f"{output}/unreadable")

    def validate_responses() -> list[Rule]:
        if not replies_path:
            return []
        suggestions = Suggestions(scan_parquet(spark, replies_path), table.schema)
        export_parquet(
            suggestions.screened().where("status != 'proposed'").drop("rule_id"),
            f"{output}/set_aside",
        )
        return suggestions.rules

    candidates, suggested_rules = run_concurrently(
        spark,
        lambda: heuristic_candidates(table, measures, texts, history),
        validate_responses,
    )
    proposals = evaluate_proposals(table, candidates, suggested_rules, row_key)
    save_rules(spark, proposals, f"{output}/proposed_rules.yaml")

    counts = [
        (rule.rule_id, stats.n_applicable, stats.n_violations)
        for rule, stats in proposals.items()
    ]
    stats_df = create_local_dataframe(
        spark, counts, "rule_id string, n_applicable bigint, n_violations bigint"
    )
    output_columns = (
        "rule_id",
        "kind",
        "column_names",
        "lo",
        "hi",
        "sources",
        "n_applicable",
        "n_violations",
        "status",
    )
    return (
        describe_rules(spark, proposals)
        .join(stats_df, "rule_id")
        .select(*output_columns)
    )


def suggest_rules_with_models(
    table: DataFrame,
    models: Mapping[str, Model],
    output: str,
    row_key: str | None = None,
    *,
    show_values: bool = True,
) -> DataFrame:
    """Query every model for every column and return the suggestions with their validation status and metrics.

    Responses are saved to ``replies/`` before parsing, so each query runs only once and the run can be
    replayed from the saved responses. Valid suggestions are written to ``proposed_rules.yaml``.
    """
    spark = table.sparkSession
    files.require_empty_folder(spark, output)
    responses_df = export_parquet(
        query_models(build_column_prompts(table, show_values=show_values), models),
        f"{output}/replies",
    )
    suggestions = Suggestions(responses_df, table.schema)
    save_rules(spark, suggestions.rules, f"{output}/proposed_rules.yaml")
    return suggestions.measured(table, row_key).join(
        responses_df.select("reply_id", "column_name"), "reply_id"
    )


def suggest_rules_for_rare_cases(
    table: DataFrame, models: Mapping[str, Model], output: str
) -> DataFrame:
    """Prompt every model for one rule per string column, using rare cases as examples, and evaluate the rules.

    Returns the columns of ``build_rare_case_prompts`` plus ``model_name``, ``status`` (``proposed`` or ``invalid``),
    ``kind``, ``parameter`` (the pattern, or the allowed values as JSON) and ``n_violations``. Writes ``prompts/``,
    ``replies/`` and ``proposed_rules.yaml``.
    """
    spark = table.sparkSession
    files.require_empty_folder(spark, output)
    prompts_df = build_rare_case_prompts(
        table, [field.name for field in table.schema if is_text(field)]
    )
    responses_df = export_parquet(
        query_models(export_parquet(prompts_df, f"{output}/prompts"), models),
        f"{output}/replies",
    )
    parsed_rules = {
        (column, model): parse_rule_response(response, column, model, table.schema)
        for column, model, response in collect_small(
            responses_df.select("column_name", "model_name", "response")
        )
    }
    rules = [rule for rule in parsed_rules.values() if rule]
    save_rules(spark, rules, f"{output}/proposed_rules.yaml")
    rule_stats = collect_rule_stats(table, rules)

    def summarize_rule(rule: Rule | None) -> tuple:
        if rule is None:
            return "invalid", None, None, None
        parameter = (
            rule.pattern
            if rule.kind == "pattern"
            else json.dumps(rule.allowed_values, ensure_ascii=False)
        )
        return "proposed", rule.kind, parameter, rule_stats[rule.rule_id].n_violations

    schema = "column_name string, model_name string, status string, kind string, parameter string, n_violations bigint"
    results_df = create_local_dataframe(
        spark,
        [
            (*column_and_model, *summarize_rule(rule))
            for column_and_model, rule in parsed_rules.items()
        ],
        schema,
    )
    return prompts_df.join(results_df, "column_name").select(
        *results_df.columns[:2], *prompts_df.columns[1:], *results_df.columns[2:]
    )


def record_decisions(
    rule_table: DataFrame, decisions: DataFrame, output: str
) -> DataFrame:
    """Merge a decision log into a copy of a rule table and return the written copy.

    Writes ``rule_table/`` (with ``decision_id`` added), ``accepted_rules.yaml``, ``accepted_rules.json``
    and ``report.json``, which lists any unknown rule IDs referenced by the decisions.
    """
    spark = rule_table.sparkSession
    files.require_empty_folder(spark, output)
    reviewed_df, unknown_rule_ids = run_concurrently(
        spark,
        lambda: export_parquet(
            merge_decisions(rule_table, decisions), f"{output}/rule_table"
        ),
        lambda: sorted(
            row.rule_id
            for row in collect_small(find_unknown_rule_ids(rule_table, decisions))
        ),
    )
    if unknown_rule_ids:
        _log.warning("decisions name unknown rules: %s", unknown_rule_ids)
    files.write_json(
        spark, f"{output}/report.json", {"unknown_rule_ids": unknown_rule_ids}
    )
    accepted_rules = rules_from_table(reviewed_df.where("status = 'accepted'"))
    for extension in ("yaml", "json"):
        save_rules(spark, accepted_rules, f"{output}/accepted_rules.{extension}")
    return reviewed_df


def write_validation(
    table: DataFrame, rules: Sequence[Rule], output: str, row_key: str | None = None
) -> DataFrame:
    """Write the result of ``validate`` to ``report/`` and return the written report."""
    files.require_empty_folder(table.sparkSession, output)
    for rule_id, reason in unusable_rules(rules, table.schema).items():
        _log.warning("rule %s does not fit the table: %s", rule_id, reason)
    return export_parquet(validate(table, rules, row_key), f"{output}/report")


def quarantine_dataset(
    spark: SparkSession,
    path: str,
    rules: Sequence[Rule],
    output: str,
    form: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Split a dataset by the accepted row rules into ``passing/`` and ``quarantine/``, and return the latter.

    CSV records that cannot be fully parsed are written to ``unreadable/``.
    """
    files.require_empty_folder(spark, output)
    table = read_dataset(spark, path, form, quarantine=f"{output}/unreadable")
    valid_df, invalid_df = split_by_rules(
        table, usable_row_rules(filter_by_status(rules, "accepted"), table.schema)
    )
    quarantined_df, _ = run_concurrently(
        spark,
        lambda: export_parquet(invalid_df, f"{output}/quarantine"),
        lambda: export_parquet(valid_df, f"{output}/passing"),
    )
    return quarantined_df
