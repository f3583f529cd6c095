"""Loaders and shared metadata for the ride service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.frames import stack
from tablewash.functions.sql import literal
from tablewash.plans.rules import Rule, make_rule
from tablewash.sources.csv import CsvRecords
from tablewash.sources.parquet import scan_parquet
from tablewash.sources.rule_store import rules_from_table

ROW_KEY = "row_id"
MEASURES = (
    "passenger_count",
    "distance_km",
    "odometer_km",
    "fare",
    "tip",
    "total",
    "pickup_lat",
    "pickup_lon",
)
PAYMENT_TYPES = ("card", "cash", "wallet", "voucher", "invoice")

# A trip that violates any of these rules cannot be billed without correction.
TRIP_VALIDITY_RULES = (
    make_rule("not_null", "fare"),
    make_rule("non_negative", "fare"),
    make_rule("range", "passenger_count", lo=1, hi=6),
    make_rule("column_order", "start_time", "end_time"),
)

# Schema of the CSV files received from external fleets.
FLEET_CSV_COLUMNS = {
    "trip_id": "bigint",
    "rider_id": "bigint",
    "vehicle_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "passenger_count": "int",
    "distance_km": "double",
    "odometer_km": "double",
    "fare": "decimal(12,2)",
    "tip": "decimal(12,2)",
    "total": "decimal(12,2)",
    "payment_type": "string",
    "zone_id": "bigint",
    "zone_name": "string",
    "pickup_lat": "double",
    "pickup_lon": "double",
    "note": "string",
    "trip_date": "string",
    "rating": "string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from Parquet."""
    return scan_parquet(spark, table_path(data_dir, table_name))


def load_stored_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Read the stored quality rules for trip data, regardless of status."""
    return rules_from_table(load_table(spark, data_dir, "quality_rules"))


def fleet_csv_schema() -> StructType:
    """Return the declared schema of the fleet CSV files."""
    return StructType.fromDDL(
        ", ".join(
            f"{name} {data_type}" for name, data_type in FLEET_CSV_COLUMNS.items()
        )
    )


def load_fleet_records(spark: SparkSession, data_dir: str) -> CsvRecords:
    """Parse records from the archived raw lines of the fleet CSV files."""
    return CsvRecords(
        load_table(spark, data_dir, "trip_csv").select("file_id", "line"),
        fleet_csv_schema(),
    )


def union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union per-table reports that share a schema, adding ``table_name`` as the first column."""
    return stack(
        report.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, report in reports.items()
    )
