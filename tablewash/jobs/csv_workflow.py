"""End-to-end pipeline for messy CSV files: load, profile, confirm rules, dry-run, clean and compare."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import collect_small, create_local_dataframe
from tablewash.jobs.cleaning import (
    TRIAL_SAMPLE_FRACTION,
    CleaningRun,
    clean_table,
    dry_run_rules,
)
from tablewash.jobs.profiling import write_profile
from tablewash.operators.profiling.comparison import anomalies_removed
from tablewash.operators.review import apply_decisions
from tablewash.overlap import run_concurrently
from tablewash.plans.rules import Rule, filter_by_status
from tablewash.plans.usability import unusable_rules, usable_row_rules
from tablewash.sources import files
from tablewash.sources.csv import scan_csv
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.rule_store import save_rules


def clean_csv_folder(
    spark: SparkSession,
    path: str,
    form: CsvFormat,
    rules: Sequence[Rule],
    decisions: DataFrame,
    output: str,
    *,
    trial_fraction: float = TRIAL_SAMPLE_FRACTION,
    stop_on_failed_trial: bool = False,
) -> DataFrame:
    """Clean CSV files with the row rules approved in ``decisions`` and return a before/after comparison per column.

    A field that does not match its declared type is loaded as null, and the raw record is preserved. The rules
    are first dry-run on ``trial_fraction`` of the rows. A rule that affects too many of them is reported and,
    with ``stop_on_failed_trial``, aborts the job before cleaning starts. Writes ``records/`` (with malformed
    records quarantined in a separate directory), ``profile_before/``, ``confirmed_rules.yaml``, ``trial.json``,
    ``run/``, ``profile_after/`` and ``report.json``.
    """
    start_time = time.perf_counter()
    files.require_empty_folder(spark, output)
    # Write the parsed records once so later steps read only the columns they need instead of reparsing the CSV.
    records, review = run_concurrently(
        spark,
        lambda: scan_csv(spark, path, form).write(f"{output}/records"),
        lambda: apply_decisions(rules, decisions),
    )
    input_df = records.well_formed()
    accepted_rules = filter_by_status(review.rules, "accepted")
    confirmed_rules = usable_row_rules(accepted_rules, input_df.schema)
    save_rules(spark, confirmed_rules, f"{output}/confirmed_rules.yaml")

    profile_before, failed_rule_ids = run_concurrently(
        spark,
        lambda: write_profile(input_df, f"{output}/profile_before"),
        lambda: dry_run_rules(
            input_df, confirmed_rules, f"{output}/trial.json", trial_fraction
        ),
    )
    if failed_rule_ids and stop_on_failed_trial:
        raise ValueError(
            f"rules {failed_rule_ids} affect too much of the trial sample; nothing was cleaned"
        )

    run = clean_table(input_df, confirmed_rules, f"{output}/run")
    profile_after, anomalies = run_concurrently(
        spark,
        lambda: write_profile(run.clean, f"{output}/profile_after"),
        lambda: sorted(
            collect_small(anomalies_removed(input_df, run.clean, confirmed_rules))
        ),
    )
    report = {
        "input_bytes": files.total_bytes(spark, path),
        "seconds": time.perf_counter() - start_time,
        "n_malformed": records.n_malformed,
        "n_loaded": records.n_good + records.n_mistyped,
        "n_mistyped": records.n_mistyped,
        "n_clean": run.counts.rows_out,
        "skipped_rules": unusable_rules(accepted_rules, input_df.schema),
        "anomalies_removed": [row.asDict() for row in anomalies],
    }
    files.write_json(spark, f"{output}/report.json", report)
    return _compare_profiles(profile_before, profile_after, run)


def _compare_profiles(
    profile_before: DataFrame, profile_after: DataFrame, run: CleaningRun
) -> DataFrame:
    after_by_column = {
        row.column_name: row
        for row in collect_small(profile_after.drop("min_time", "max_time"))
    }
    rows = []
    for before in collect_small(profile_before.drop("min_time", "max_time")):
        after = after_by_column[before.column_name]
        n_changed = run.counts.changed_by_column.get(before.column_name, 0)
        counts = (
            before.n_rows,
            after.n_rows,
            before.n_missing,
            after.n_missing,
            n_changed,
        )
        rows.append(
            (
                before.column_name,
                *counts,
                before.min_number,
                before.max_number,
                after.min_number,
                after.max_number,
            )
        )
    schema = (
        "column_name string, rows_before bigint, rows_after bigint, missing_before bigint, missing_after bigint, "
        "n_changed bigint, min_before double, max_before double, min_after double, max_after double"
    )
    return create_local_dataframe(profile_before.sparkSession, rows, schema)
