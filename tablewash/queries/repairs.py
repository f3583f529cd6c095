"""End-to-end repair workflows for the trips table."""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import collect_small, create_local_dataframe
from tablewash.jobs import cleaning, locations, masking, repairs
from tablewash.operators.fixes.locations import LocationColumns
from tablewash.queries.tables import MEASURES, ROW_KEY, load_table, table_path
from tablewash.sources import files
from tablewash.sources.rule_store import load_rules
from tablewash.workspace import new_folder

_log = logging.getLogger(__name__)

# Preset review decisions. Coordinate rules are rejected because coordinates are repaired against the zone map,
# and odometer rules stay pending until the resets are investigated. All other proposed rules are accepted.
_REJECTED_COLUMNS = {"pickup_lat", "pickup_lon"}
_UNDECIDED_COLUMNS = {"odometer_km"}
_RULE_EDITS = {
    ("range", "passenger_count"): (1, 6, None),
    ("not_null", "distance_km"): (None, None, "drop"),
}


def discover_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed repair rule for trips after review, with violation counts before and after cleaning."""
    trips_path = table_path(data_dir, "trips")
    work_dir = new_folder(spark, "repairs")
    proposed_path = repairs.discover_repairs(
        spark, trips_path, f"{work_dir}/discovery", MEASURES
    )
    reviewed_path = repairs.review_rule_file(
        proposed_path,
        _build_preset_decisions(spark, proposed_path),
        f"{work_dir}/review",
    )
    violation_counts = repairs.clean_and_verify(
        spark, trips_path, reviewed_path, f"{work_dir}/cleaning"
    )

    rows = []
    for rule in load_rules(spark, reviewed_path):
        numeric_params = [
            None if value is None else float(value)
            for value in (rule.lo, rule.hi, rule.fill_value)
        ]
        rows.append(
            (
                rule.rule_id,
                rule.kind,
                ",".join(rule.column_names),
                rule.action,
                *numeric_params,
                rule.status,
            )
        )
    schema = (
        "rule_id string, kind string, column_names string, action string, "
        "lo double, hi double, fill_value double, status string"
    )
    return (
        create_local_dataframe(spark, rows, schema)
        .join(violation_counts, "rule_id")
        .drop("rule_id")
    )


def clean_formats_reversibly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, normalize, cast and impute trips using saved rules, then roll the changes back.

    Returns the restored rows alongside their cleaned values.
    """
    trips_path = table_path(data_dir, "trips")
    work_dir = new_folder(spark, "formats")
    rules_yaml = (
        resources.files(__package__)
        .joinpath("trip_formats.yaml")
        .read_text(encoding="utf-8")
    )
    files.write_text(spark, f"{work_dir}/rules.yaml", rules_yaml)
    run = cleaning.clean_dataset(
        spark,
        trips_path,
        f"{work_dir}/rules.yaml",
        f"{work_dir}/runs",
        ROW_KEY,
        on_preview=_log_rows,
    )
    cleaning.write_change_log(run, ROW_KEY)
    restored_df = cleaning.roll_back(spark, run.folder, f"{work_dir}/restored")

    edited_columns = [
        edit.column.name for step in run.plan.steps for edit in step.edits
    ]
    clean_df = run.clean.selectExpr(
        ROW_KEY, *(f"{name} AS clean_{name}" for name in edited_columns)
    )
    original_df = restored_df.selectExpr(
        "*", "restored = 'reinserted' AS dropped"
    ).drop("restored")
    return original_df.join(clean_df, ROW_KEY, "left")


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each trip's pickup coordinates and zone against the zone map, and report the fix applied to each."""
    columns = LocationColumns("pickup_lat", "pickup_lon", "zone_id", "zone_name")
    trips = load_table(spark, data_dir, "trips")
    zones = load_table(spark, data_dir, "zones")
    repaired_df = locations.repair_and_log(
        trips, zones, columns, ROW_KEY, new_folder(spark, "locations")
    )
    return repaired_df.select(ROW_KEY, *columns, "point_fix", "zone_fix")


def mask_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses and phone numbers in free-text trip columns, then export and verify the result."""
    return masking.mask_and_export(
        load_table(spark, data_dir, "trips"),
        ["note", "zone_name"],
        new_folder(spark, "masked"),
    )


def _log_rows(preview: DataFrame) -> None:
    for row in collect_small(preview):
        _log.info("preview: %s", row.asDict())


def _build_preset_decisions(spark: SparkSession, rules_path: str) -> DataFrame:
    decisions = []
    for decision_id, rule in enumerate(load_rules(spark, rules_path)):
        column = rule.column_names[0]
        if edit := _RULE_EDITS.get((rule.kind, column)):
            decisions.append((decision_id, rule.rule_id, "edit", *edit))
        elif column not in _UNDECIDED_COLUMNS:
            decisions.append(
                (
                    decision_id,
                    rule.rule_id,
                    "reject" if column in _REJECTED_COLUMNS else "accept",
                    None,
                    None,
                    None,
                )
            )
    schema = "decision_id bigint, rule_id string, decision string, lo int, hi int, action string"
    return create_local_dataframe(spark, decisions, schema).selectExpr(
        "*", "localtimestamp() AS decided_at"
    )
