"""Cleaning jobs, including run output, logging and rollback.

Outputs are written in the following order, so a cleaned table never exists without its undo data:

* ``rules.yaml``: the applied rules;
* ``undo/``: the original versions of changed and dropped rows, if the run has a row key;
* ``clean/``: the cleaned table, partitioned by a row-changed flag if the run has a row key;
* ``log.json``: counts per rule, skipped rules and elapsed time. Also serves as the run's completion marker.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructType

from tablewash.frames import collect_small, create_local_dataframe, observe_metrics
from tablewash.functions.sql import literal
from tablewash.jobs.loading import read_dataset
from tablewash.operators import audit, undo
from tablewash.operators.discovery.scoring import trial
from tablewash.operators.profiling.comparison import anomalies_removed
from tablewash.operators.review import apply_decisions
from tablewash.operators.sampling import sample_by_content
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import Rule, filter_by_status
from tablewash.plans.usability import usable_rules
from tablewash.sources import files
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.parquet import PartitionedTable, export_parquet
from tablewash.sources.rule_store import load_rules, save_rules

_log = logging.getLogger(__name__)

TRIAL_SAMPLE_FRACTION = 0.1


@dataclass(frozen=True)
class CleaningRun:
    """The result of a completed run. ``clean`` is the cleaned table, read back from storage."""

    run_id: str
    folder: str
    plan: CleaningPlan
    clean: DataFrame
    counts: audit.RunCounts
    seconds: float


def new_run_id() -> str:
    """Generate a run ID that sorts chronologically and is safe to use as a directory name."""
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def clean_table(
    table: DataFrame,
    rules: Sequence[Rule],
    output: str,
    *,
    row_key: str | None = None,
    run_id: str | None = None,
    on_preview: Callable[[DataFrame], None] | None = None,
) -> CleaningRun:
    """Apply the accepted rules and write the run directory. Passing a ``row_key`` enables rollback.

    Run metrics are observed during the write to avoid an extra scan. If a row key is given, ``on_preview``
    is called with the first affected rows before anything is written, and can abort the run by raising.
    """
    spark = table.sparkSession
    start_time = time.perf_counter()
    files.require_empty_folder(spark, output)
    plan = CleaningPlan(table, rules, row_key)
    for rule_id, reason in plan.skipped.items():
        _log.warning("skipping rule %s: %s", rule_id, reason)
    undo_log = undo.build_undo_log(plan, row_key) if row_key else None
    if row_key and on_preview:
        on_preview(audit.preview(plan, row_key, list(plan.changes)))

    save_rules(spark, plan.rules, f"{output}/rules.yaml")
    if undo_log is not None:
        undo.require_unique_row_keys(
            table, export_parquet(undo_log, f"{output}/undo"), row_key
        )
    trace_df, observation = observe_metrics(plan.trace, *audit.build_run_metrics(plan))
    if undo_log is None:
        clean_df = export_parquet(plan.cleaned(trace_df), f"{output}/clean")
    else:
        clean_df = export_parquet(
            undo.clean_with_change_flag(plan, trace_df),
            f"{output}/clean",
            [undo.CHANGED_COLUMN],
        ).drop(undo.CHANGED_COLUMN)
    counts = audit.parse_run_metrics(plan, observation.get)
    run = CleaningRun(
        run_id or new_run_id(),
        output,
        plan,
        clean_df,
        counts,
        time.perf_counter() - start_time,
    )
    files.write_json(spark, f"{output}/log.json", _build_run_log(run, row_key))
    _log.info(
        "run %s kept %d of %d rows in %.1f s",
        run.run_id,
        counts.rows_out,
        counts.rows_in,
        run.seconds,
    )
    return run


def clean_dataset(
    spark: SparkSession,
    path: str,
    rule_file: str,
    output: str,
    row_key: str | None = None,
    form: CsvFormat = CsvFormat(),
    on_preview: Callable[[DataFrame], None] | None = None,
) -> CleaningRun:
    """Clean a CSV or Parquet dataset using a YAML or JSON rule file, writing to ``<output>/<run id>``.

    CSV records that cannot be fully parsed are written to ``<output>/quarantine``; see ``read_dataset``.
    """
    files.require_empty_folder(spark, output)
    rules = load_rules(spark, rule_file)
    table = read_dataset(spark, path, form, quarantine=f"{output}/quarantine")
    run_id = new_run_id()
    return clean_table(
        table,
        rules,
        f"{output}/{run_id}",
        row_key=row_key,
        run_id=run_id,
        on_preview=on_preview,
    )


def preview_dataset(
    spark: SparkSession,
    path: str,
    rules: Sequence[Rule],
    row_key: str,
    form: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Return a before/after preview of the first rows the accepted rules would affect, without writing run output."""
    plan = CleaningPlan(read_dataset(spark, path, form), rules, row_key)
    return audit.preview(plan, row_key, list(plan.changes))


def dry_run_rules(
    table: DataFrame,
    rules: Sequence[Rule],
    report_path: str,
    fraction: float = TRIAL_SAMPLE_FRACTION,
) -> list[str]:
    """Dry-run rules on a hash-based sample, write a JSON report and return the IDs of the rules that failed."""
    results = collect_small(trial(sample_by_content(table, fraction), rules))
    files.write_json(table.sparkSession, report_path, [row.asDict() for row in results])
    failed_rule_ids = [row.rule_id for row in results if not row.passed]
    if failed_rule_ids:
        _log.warning(
            "rules %s did not pass the trial; see %s", failed_rule_ids, report_path
        )
    return failed_rule_ids


def clean_with_approved_rules(
    table: DataFrame, rules: Sequence[Rule], decisions: DataFrame, output: str
) -> CleaningRun:
    """Save the rules approved by the latest decisions, with any edits, then apply that file and write ``run/``."""
    spark = table.sparkSession
    files.require_empty_folder(spark, output)
    rule_file = f"{output}/approved_rules.yaml"
    save_rules(
        spark,
        filter_by_status(apply_decisions(rules, decisions).rules, "accepted"),
        rule_file,
    )
    return clean_table(table, load_rules(spark, rule_file), f"{output}/run")


def write_change_log(run: CleaningRun, row_key: str) -> DataFrame:
    """Write a run's changed cells and dropped rows to its ``changes/`` directory and return the written log."""
    return export_parquet(
        audit.build_change_log(run.plan, row_key), f"{run.folder}/changes"
    )


def verify_run(
    run: CleaningRun, original_df: DataFrame, row_key: str | None = None
) -> DataFrame:
    """Compare rule violations in a run's input and written output, saving the report to ``anomalies_removed/``."""
    applicable_rules = usable_rules(
        usable_rules(run.plan.rules, original_df.schema), run.clean.schema
    )
    report_df = anomalies_removed(original_df, run.clean, applicable_rules, row_key)
    return export_parquet(report_df, f"{run.folder}/anomalies_removed")


def append_audit(
    spark: SparkSession,
    audit_table: str,
    run_id: str,
    steps: Sequence[audit.StepCounts],
) -> DataFrame:
    """Append a run's step counts to the audit table and return the stored entries for that run.

    Idempotent per run ID: earlier runs are preserved, and an existing run ID is not written again.
    """
    runs = PartitionedTable(spark, audit_table, "run_id", StringType())
    entries_df = create_local_dataframe(spark, steps, audit.STEP_COUNTS_SCHEMA)
    runs.add(run_id, entries_df.coalesce(1))
    return runs.read_part(run_id, entries_df.schema).selectExpr(
        f"{literal(run_id)} AS run_id", "*"
    )


def roll_back(spark: SparkSession, run_folder: str, output: str) -> DataFrame:
    """Restore a run's input to a new directory using only the run directory; see ``undo.restore``."""
    clean_df, undo_log, _ = _load_run(spark, run_folder)
    return export_parquet(undo.restore(clean_df, undo_log), output)


def roll_back_rules(
    spark: SparkSession, run_folder: str, rule_ids: Collection[str], output: str
) -> DataFrame:
    """Roll back individual rules using only the run directory; see ``undo.withdraw``.

    Writes ``revised/`` and ``withdrawal.json``. IDs of rules that were not applied in the run are ignored.
    """
    files.require_empty_folder(spark, output)
    clean_df, undo_log, run_log = _load_run(spark, run_folder)
    rules = load_rules(spark, f"{run_folder}/rules.yaml")
    revised_df = export_parquet(
        undo.withdraw(clean_df, undo_log, rules, rule_ids, run_log["row_key"]),
        f"{output}/revised",
    )
    applied_rule_ids = [rule.rule_id for rule in rules]
    rollback_report = {
        "run_id": run_log["run_id"],
        "withdrawn": [rule_id for rule_id in applied_rule_ids if rule_id in rule_ids],
        "remaining": [
            rule_id for rule_id in applied_rule_ids if rule_id not in rule_ids
        ],
        "ignored": sorted(set(rule_ids) - set(applied_rule_ids)),
    }
    files.write_json(spark, f"{output}/withdrawal.json", rollback_report)
    return revised_df


def benchmark_cleaning(
    spark: SparkSession, datasets: Mapping[str, str], rule_file: str, output: str
) -> DataFrame:
    """Clean each named dataset in full with the same rule file, and write run times and sizes to ``metrics/``."""
    files.require_empty_folder(spark, output)
    rows = []
    for name, path in datasets.items():
        start_time = time.perf_counter()
        run = clean_dataset(spark, path, rule_file, f"{output}/runs/{name}")
        elapsed_seconds = time.perf_counter() - start_time
        counts = (run.counts.rows_in, run.counts.rows_out, run.counts.rows_changed)
        rows.append(
            (
                name,
                len(run.plan.rules),
                *counts,
                files.total_bytes(spark, path),
                elapsed_seconds,
            )
        )
    schema = (
        "table_name string, n_rules int, rows_in bigint, rows_out bigint, rows_changed bigint, "
        "input_bytes bigint, seconds double"
    )
    return export_parquet(
        create_local_dataframe(spark, rows, schema).coalesce(1), f"{output}/metrics"
    )


def _build_run_log(run: CleaningRun, row_key: str | None) -> dict[str, object]:
    steps = [
        step._asdict()
        | {
            "values_unconverted": step.rows_broken if rule.action == "convert" else 0,
            "decision_id": rule.decision_id,
        }
        for step, rule in zip(run.counts.steps, run.plan.rules, strict=True)
    ]
    return {
        "run_id": run.run_id,
        "seconds": run.seconds,
        "rows_in": run.counts.rows_in,
        "rows_out": run.counts.rows_out,
        "rows_changed": run.counts.rows_changed,
        "steps": steps,
        "skipped": run.plan.skipped,
        "row_key": row_key,
        "schema": run.plan.schema.jsonValue(),
        "clean_schema": run.plan.clean_schema.jsonValue(),
    }


def _load_run(
    spark: SparkSession, run_folder: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Load the cleaned table, undo log and ``log.json`` of a completed run that supports rollback."""
    run_log = json.loads(files.read_text(spark, f"{run_folder}/log.json"))
    if run_log["row_key"] is None:
        raise ValueError(
            f"run {run_log['run_id']} was made without a row key and cannot be reversed"
        )
    clean_schema = StructType.fromJson(run_log["clean_schema"]).add(
        undo.CHANGED_COLUMN, BooleanType()
    )
    undo_schema = StructType.fromJson(run_log["schema"]).add(
        undo.OPERATION_COLUMN, StringType()
    )
    clean_df = spark.read.schema(clean_schema).parquet(f"{run_folder}/clean")
    return (
        clean_df,
        spark.read.schema(undo_schema).parquet(f"{run_folder}/undo"),
        run_log,
    )
