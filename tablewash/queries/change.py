"""Queries for trip data quality trends and for schema evolution between the old and new trip feeds."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.times import truncate_to_day
from tablewash.jobs.feeds import MergeTarget
from tablewash.operators.evolution import compare_schemas, revalidate
from tablewash.operators.monitoring import (
    daily_violations,
    forecast_rates,
    find_hotspots,
)
from tablewash.operators.profiling.drift import distribution_drift
from tablewash.operators.reconciliation import reconcile
from tablewash.operators.upsert import MergePolicy
from tablewash.plans.rules import filter_by_status
from tablewash.plans.usability import usable_row_rules
from tablewash.queries.tables import (
    TRIP_VALIDITY_RULES,
    MEASURES,
    ROW_KEY,
    load_table,
    load_stored_rules,
)
from tablewash.sources import files
from tablewash.workspace import new_folder

TRIP_MERGE = MergePolicy(
    key="trip_id", time="received_at", row_key=ROW_KEY, sources=("trips", "trips_v2")
)


def quality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each accepted row rule's next-day violation rate from the last seven ingestion days."""
    trips_df = load_table(spark, data_dir, "trips")
    rules = usable_row_rules(
        filter_by_status(load_stored_rules(spark, data_dir), "accepted"),
        trips_df.schema,
    )
    return forecast_rates(daily_violations(trips_df, rules, "received_at"))


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicles, zones and ingestion days where invalid trips are concentrated."""
    segments = {
        "vehicle": "vehicle_id",
        "zone": "zone_id",
        "day": truncate_to_day("received_at"),
    }
    return find_hotspots(
        load_table(spark, data_dir, "trips"), TRIP_VALIDITY_RULES, segments
    )


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both trip feeds against the accepted rules, and write the schema changes to a JSON report."""
    old_df = load_table(spark, data_dir, "trips")
    new_df = load_table(spark, data_dir, "trips_v2")
    schema_changes = compare_schemas(old_df.schema, new_df.schema)
    files.write_json(
        spark, f"{new_folder(spark, 'schema')}/changes.json", asdict(schema_changes)
    )
    return revalidate(
        old_df,
        new_df,
        filter_by_status(load_stored_rules(spark, data_dir), "accepted"),
        ROW_KEY,
    )


def profile_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift between the old and new trip feeds."""
    old_df = load_table(spark, data_dir, "trips")
    new_df = load_table(spark, data_dir, "trips_v2")
    return distribution_drift(
        old_df, new_df, ordered=[*MEASURES, "start_time", "end_time", "received_at"]
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, changed, filled and cleared values per column for the trips that the new feed corrects."""
    old_df = load_table(spark, data_dir, "trips")
    new_df = load_table(spark, data_dir, "trips_v2")
    return reconcile(
        old_df, new_df, [TRIP_MERGE.key], [TRIP_MERGE.time, TRIP_MERGE.row_key]
    )


def merge_new_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new feed's corrections and new trips into the stored trip table, and return the result."""
    target = MergeTarget(spark, new_folder(spark, "trips"), TRIP_MERGE)
    for source in TRIP_MERGE.sources:
        target.merge(load_table(spark, data_dir, source), source, delivery=source)
    return target.read().drop(ROW_KEY)
