"""Sampling and chunking queries for the trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.draws import hash_to_unit_interval
from tablewash.operators import sampling
from tablewash.queries.tables import ROW_KEY, load_table


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 500 trips for testing the profiler and rules."""
    return sampling.sample_rows(load_table(spark, data_dir, "trips"), ROW_KEY, 500)


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 2% stratified sample with at least three trips per zone."""
    return sampling.sample_stratified(
        load_table(spark, data_dir, "trips"), ROW_KEY, ["zone_id"], 0.02, min_rows=3
    )


def sample_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% sample extended to cover all zones, fare outliers, rare date formats and missing-value patterns."""
    trips = load_table(spark, data_dir, "trips")
    return sampling.sample_rare(
        trips, ROW_KEY, strata=["zone_id"], numbers=["fare"], texts=["trip_date"]
    )


def sample_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the column distributions of a 5% test sample and the full trips table."""
    return sampling.sample_fidelity(
        load_table(spark, data_dir, "trips"),
        in_sample=f"{hash_to_unit_interval(ROW_KEY)} < 0.05",
        categories=["payment_type", "zone_id", "passenger_count"],
        numbers=["fare", "distance_km"],
    )


def chunk_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rider's trips, ordered by start time, into chunks of about 8,000 characters for model input."""
    size_expr = "200 + coalesce(length(note), 0)"
    return sampling.chunk_by_group(
        load_table(spark, data_dir, "trips"),
        ROW_KEY,
        ["rider_id"],
        ["start_time"],
        size_expr,
        8000,
    )
