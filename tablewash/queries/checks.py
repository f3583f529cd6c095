"""Data quality checks on the trip tables. None of them modifies the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType

from tablewash.functions.times import seconds_between
from tablewash.jobs.rules import quarantine_dataset, write_validation
from tablewash.operators import checks
from tablewash.operators.checks import Condition
from tablewash.operators.duplicates.exact import keep_latest
from tablewash.operators.overlaps import check_overlaps
from tablewash.queries.tables import (
    PAYMENT_TYPES,
    ROW_KEY,
    load_table,
    load_stored_rules,
    table_path,
)
from tablewash.workspace import new_folder

TRIP_CONDITIONS = (
    Condition("total_adds_up", "total = fare + tip"),
    Condition("received_after_end", "received_at >= end_time"),
    # A kilometre in 20 seconds is 180 km/h.
    Condition(
        "plausible_speed",
        f"distance_km <= {seconds_between('start_time', 'end_time')} / 20",
        where="end_time > start_time",
    ),
)


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored rule's violations in the raw trips. The saved report explains any unusable rules."""
    trips = load_table(spark, data_dir, "trips")
    rules = load_stored_rules(spark, data_dir)
    return write_validation(
        trips, rules, new_folder(spark, "validation"), ROW_KEY
    ).drop("reason")


def quarantine_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into valid and quarantined rows using the accepted rules, and return the quarantined rows."""
    path = table_path(data_dir, "trips")
    rules = load_stored_rules(spark, data_dir)
    return quarantine_dataset(spark, path, rules, new_folder(spark, "split"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose distance is null or NaN."""
    return checks.check_not_null(load_table(spark, data_dir, "trips"), "distance_km")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a negative fare."""
    return checks.check_non_negative(load_table(spark, data_dir, "trips"), "fare")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a passenger count below 1 or above 6."""
    return checks.check_range(
        load_table(spark, data_dir, "trips"), "passenger_count", 1, 6
    )


def check_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose start time is at or after their end time."""
    return checks.check_column_order(
        load_table(spark, data_dir, "trips"), "start_time", "end_time"
    )


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose rating is not a single digit from 1 to 5."""
    return checks.check_pattern(load_table(spark, data_dir, "trips"), "rating", "[1-5]")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate trip ID, distinguishing exact duplicates from conflicting versions."""
    return checks.check_unique(
        load_table(spark, data_dir, "trips"),
        ["trip_id"],
        ROW_KEY,
        ignore=["received_at"],
    )


def check_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where a vehicle's odometer reading decreases."""
    trips = load_table(spark, data_dir, "trips")
    violations = checks.check_monotonic(
        trips, "odometer_km", ROW_KEY, ["vehicle_id"], ["start_time"]
    )
    return violations.withColumnsRenamed(
        {"previous_key": "previous_row_id", "previous_value": "previous_km"}
    )


def check_monotonic_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose end time is earlier than the previous row's, in load order across the whole table."""
    violations = checks.check_monotonic(
        load_table(spark, data_dir, "trips"), "end_time", ROW_KEY
    )
    return violations.withColumnsRenamed(
        {"previous_key": "previous_row_id", "previous_value": "previous_time"}
    )


def check_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that overlap in time for the same vehicle, after deduplicating to the latest record per trip."""
    trips = load_table(spark, data_dir, "trips")
    latest_trips = keep_latest(trips, ["trip_id"], ["received_at", ROW_KEY])
    overlapping = check_overlaps(
        latest_trips,
        "start_time",
        "end_time",
        ["vehicle_id"],
        ROW_KEY,
        keep=["trip_id"],
    )
    return overlapping.withColumnRenamed("other_key", "other_row_id")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing trips for each condition in ``TRIP_CONDITIONS``."""
    violations = checks.check_expression(
        load_table(spark, data_dir, "trips"), TRIP_CONDITIONS, [ROW_KEY, "trip_id"]
    )
    return violations.select(ROW_KEY, "condition_name", "trip_id")


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown zone IDs, rider IDs and payment types found in trips."""
    allowed_values = {
        "zone_id": load_table(spark, data_dir, "zones").select("zone_id"),
        "rider_id": load_table(spark, data_dir, "riders").select("rider_id"),
        "payment_type": PAYMENT_TYPES,
    }
    return checks.check_allowed_values(
        load_table(spark, data_dir, "trips"), allowed_values, ROW_KEY
    )


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose zone name is not the most frequent one for their zone ID, with the expected name."""
    violations = checks.check_dependency(
        load_table(spark, data_dir, "trips"), "zone_id", "zone_name", ROW_KEY
    )
    return violations.withColumnRenamed("expected", "expected_name")


def check_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values in ``trips_v2`` that cannot be cast to their column's expected type."""
    expected_types = {
        "passenger_count": IntegerType(),
        "rating": IntegerType(),
        "trip_date": DateType(),
    }
    return checks.check_type(
        load_table(spark, data_dir, "trips_v2"), expected_types, ROW_KEY
    )
