"""Three-stage repair pipeline: discover, review and clean. Each job passes a rule file to the next."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.cleaning import clean_table, dry_run_rules
from tablewash.jobs.loading import read_dataset
from tablewash.operators.discovery.repairs import propose_repairs
from tablewash.operators.profiling.comparison import anomalies_removed
from tablewash.operators.review import apply_decisions
from tablewash.plans.rules import filter_by_status
from tablewash.plans.usability import usable_rules
from tablewash.sources import files
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.parquet import export_parquet
from tablewash.sources.rule_store import load_rules, save_rules

_log = logging.getLogger(__name__)


def discover_repairs(
    spark: SparkSession,
    path: str,
    output: str,
    measures: Sequence[str] | None = None,
    form: CsvFormat = CsvFormat(),
) -> str:
    """Propose repair rules for review and return the rule file path; see ``propose_repairs``."""
    files.require_empty_folder(spark, output)
    table = read_dataset(spark, path, form, quarantine=f"{output}/unreadable")
    save_rules(spark, propose_repairs(table, measures), f"{output}/proposed_rules.yaml")
    return f"{output}/proposed_rules.yaml"


def review_rule_file(rule_file: str, decisions: DataFrame, output: str) -> str:
    """Apply a decision log to a rule file and return the path to ``reviewed_rules.yaml``.

    That file contains every rule after review; ``accepted_rules.yaml`` contains only the accepted rules.
    """
    spark = decisions.sparkSession
    files.require_empty_folder(spark, output)
    review = apply_decisions(load_rules(spark, rule_file), decisions)
    if review.unknown_rule_ids:
        _log.warning("decisions name unknown rules: %s", review.unknown_rule_ids)
    save_rules(
        spark,
        filter_by_status(review.rules, "accepted"),
        f"{output}/accepted_rules.yaml",
    )
    save_rules(spark, review.rules, f"{output}/reviewed_rules.yaml")
    return f"{output}/reviewed_rules.yaml"


def clean_and_verify(
    spark: SparkSession,
    path: str,
    rule_file: str,
    output: str,
    row_key: str | None = None,
    form: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Dry-run the accepted rules on a sample, clean the dataset and count the remaining violations per rule.

    Writes ``trial.json``, ``run/`` and ``anomalies_removed/``, and returns the written anomaly report.
    """
    files.require_empty_folder(spark, output)
    table = read_dataset(spark, path, form, quarantine=f"{output}/unreadable")
    rules = load_rules(spark, rule_file)
    dry_run_rules(table, filter_by_status(rules, "accepted"), f"{output}/trial.json")
    run = clean_table(table, rules, f"{output}/run", row_key=row_key)
    applicable_rules = usable_rules(usable_rules(rules, table.schema), run.clean.schema)
    return export_parquet(
        anomalies_removed(table, run.clean, applicable_rules, row_key),
        f"{output}/anomalies_removed",
    )
