"""Ingestion and export queries for trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import with_columns
from tablewash.functions.times import format_year_month
from tablewash.queries.tables import load_fleet_records, load_table, table_path
from tablewash.sources import parquet
from tablewash.workspace import new_folder


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed records from the fleet CSV files as strings, without casting."""
    return load_fleet_records(spark, data_dir).as_text()


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing columns of all trips, pruning the other columns from the scan."""
    return parquet.scan_parquet(
        spark,
        table_path(data_dir, "trips"),
        ["row_id", "trip_id", "fare", "tip", "total"],
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV records that do not conform to the trip schema, with their source file and rejection reason."""
    return parquet.export_parquet(
        load_fleet_records(spark, data_dir).rejects(), new_folder(spark, "quarantine")
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips to a new directory, partitioned by month received, and read them back."""
    trips = with_columns(
        load_table(spark, data_dir, "trips"),
        {"received_month": format_year_month("received_at")},
    )
    return parquet.export_parquet(
        trips, new_folder(spark, "export"), ["received_month"]
    )
