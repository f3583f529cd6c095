"""Cleaning runs on the trip table, with audit logging, verification and rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import cleaning
from tablewash.jobs.trips import prepare_trips
from tablewash.operators import audit
from tablewash.operators.profiling.comparison import compare_cleaning
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import filter_by_status
from tablewash.queries.tables import (
    MEASURES,
    ROW_KEY,
    load_table,
    load_stored_rules,
    table_path,
)
from tablewash.sources.rule_store import save_rules
from tablewash.workspace import new_folder

AUDIT_TABLE_SETTING = "spark.tablewash.auditTable"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the accepted rules from a rule file, write the result to Parquet and read it back."""
    path = table_path(data_dir, "trips")
    rule_file = _write_rule_file(spark, data_dir)
    return cleaning.clean_dataset(
        spark, path, rule_file, new_folder(spark, "clean")
    ).clean


def clean_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips using only the rules approved by the latest review decisions, including any edits."""
    trips = load_table(spark, data_dir, "trips")
    decisions = load_table(spark, data_dir, "rule_decisions")
    return cleaning.clean_with_approved_rules(
        trips, load_stored_rules(spark, data_dir), decisions, new_folder(spark, "clean")
    ).clean


def clean_trips_thoroughly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis-ready trip table: deduplicate, normalize, repair, clean, cast and export by month."""
    trips = load_table(spark, data_dir, "trips")
    zones = load_table(spark, data_dir, "zones")
    return prepare_trips(
        trips, zones, load_stored_rules(spark, data_dir), new_folder(spark, "trips")
    )


def preview_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for the first 20 trips that cleaning would affect, without writing anything."""
    return audit.preview(
        _build_cleaning_plan(spark, data_dir),
        ROW_KEY,
        ["passenger_count", "fare", "payment_type"],
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each proposed rule would change or drop if applied in isolation."""
    proposed_rules = filter_by_status(load_stored_rules(spark, data_dir), "proposed")
    return audit.get_rule_impact(
        load_table(spark, data_dir, "trips"), proposed_rules, [ROW_KEY, "trip_id"]
    )


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each accepted rule's input, changed and dropped row counts to the audit table, in execution order.

    The audit table persists across scratch data cleanup. ``AUDIT_TABLE_SETTING`` sets its path, which by default
    is under the Spark warehouse directory.
    """
    step_counts = audit.count_steps(_build_cleaning_plan(spark, data_dir), ROW_KEY)
    audit_table = spark.conf.get(
        AUDIT_TABLE_SETTING,
        f"{spark.conf.get('spark.sql.warehouse.dir')}/cleaning_audit",
    )
    return cleaning.append_audit(spark, audit_table, cleaning.new_run_id(), step_counts)


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell change and dropped row from a reversible cleaning run."""
    return cleaning.write_change_log(_run_reversible_cleaning(spark, data_dir), ROW_KEY)


def cell_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that modified each cleaned cell, in execution order, with their rationales."""
    return audit.build_lineage(_build_cleaning_plan(spark, data_dir), ROW_KEY)


def anomalies_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of anomalies removed, per rule and overall, measured on a cleaning run's output."""
    trips = load_table(spark, data_dir, "trips")
    run = cleaning.clean_table(
        trips, load_stored_rules(spark, data_dir), new_folder(spark, "clean")
    )
    return cleaning.verify_run(run, trips, ROW_KEY)


def reprofile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip column's profile metrics before and after cleaning."""
    return compare_cleaning(_build_cleaning_plan(spark, data_dir), MEASURES)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark processing time against file size by cleaning both trip feeds with the same rule file."""
    datasets = {name: table_path(data_dir, name) for name in ("trips", "trips_v2")}
    return cleaning.benchmark_cleaning(
        spark, datasets, _write_rule_file(spark, data_dir), new_folder(spark, "timing")
    )


def rollback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips, then restore the exact original data using only the cleaned table and the undo log."""
    return cleaning.roll_back(
        spark,
        _run_reversible_cleaning(spark, data_dir).folder,
        new_folder(spark, "restored"),
    )


def rollback_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the ``time_order`` and ``fare_sign`` rules from a completed run, keeping all other rules applied."""
    run = _run_reversible_cleaning(spark, data_dir)
    return cleaning.roll_back_rules(
        spark, run.folder, ["time_order", "fare_sign"], new_folder(spark, "revised")
    )


def _build_cleaning_plan(spark: SparkSession, data_dir: str) -> CleaningPlan:
    return CleaningPlan(
        load_table(spark, data_dir, "trips"), load_stored_rules(spark, data_dir)
    )


def _write_rule_file(spark: SparkSession, data_dir: str) -> str:
    path = f"{new_folder(spark, 'rules')}/rules.yaml"
    save_rules(spark, load_stored_rules(spark, data_dir), path)
    return path


def _run_reversible_cleaning(
    spark: SparkSession, data_dir: str
) -> cleaning.CleaningRun:
    path = table_path(data_dir, "trips")
    rule_file = _write_rule_file(spark, data_dir)
    return cleaning.clean_dataset(
        spark, path, rule_file, new_folder(spark, "runs"), ROW_KEY
    )
