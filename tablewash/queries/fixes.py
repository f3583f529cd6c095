"""Individual cleaning operations on the ride service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType

from tablewash.functions.sql import differs
from tablewash.jobs.customers import standardize
from tablewash.operators.fixes import derived, fills, formats, majority, units, values
from tablewash.queries.tables import ROW_KEY, union_table_reports, load_table
from tablewash.workspace import new_folder

_RIDE_HOURS = "timestampdiff(SECOND, start_time, end_time) / 3600"
# Allow 200 km for any trip, or the distance covered at 150 km/h if that is greater and the duration is plausible.
_MAX_RIDE_KM = f"greatest(200, IF({_RIDE_HOURS} <= 24, 150 * {_RIDE_HOURS}, 0))"


def fix_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip trip distances to [0, 200] km, leaving missing values unchanged."""
    return values.fix_clip(load_table(spark, data_dir, "trips"), "distance_km", 0, 200)


def fix_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing tips with zero."""
    return values.fix_fill(load_table(spark, data_dir, "trips"), "tip", 0)


def fix_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative fares with their absolute values."""
    return values.fix_abs(load_table(spark, data_dir, "trips"), "fare")


def fix_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap trip start and end times where they are reversed."""
    return values.fix_column_order(
        load_table(spark, data_dir, "trips"), "start_time", "end_time", "swap"
    )


def fix_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep admissions that have a patient ID, birth date, admission date and at least one vital sign."""
    return values.drop_incomplete(
        load_table(spark, data_dir, "admissions"),
        required=["patient_id", "birth_date", "admit_date"],
        one_of=["heart_rate", "temperature_c"],
    )


def fix_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ledger entry's formatted amount as an exact decimal and flag parse failures."""
    raw_df = (
        load_table(spark, data_dir, "ledger_entries")
        .selectExpr("entry_id", "paid_text AS paid")
        .distinct()
    )
    parsed_df = formats.fix_amounts(raw_df, "paid", count_lost="n_lost")
    return parsed_df.selectExpr("entry_id", "paid", "n_lost > 0 AS unparsed")


def fix_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format trip dates and flag parse failures."""
    parsed_df = formats.fix_dates(
        load_table(spark, data_dir, "trips"), "trip_date", count_lost="n_lost"
    )
    return parsed_df.selectExpr(
        ROW_KEY, "trip_date AS parsed_date", "n_lost > 0 AS unparsed"
    )


def fix_text_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace, case, placeholders and synonyms in payment types."""
    raw_df = load_table(spark, data_dir, "trips").selectExpr(
        ROW_KEY, "payment_type", "payment_type AS as_typed"
    )
    normalized_df = formats.fix_labels(
        raw_df,
        "payment_type",
        placeholders=["", "n/a", "null", "-"],
        variants={"credit card": "card", "cc": "card", "e-wallet": "wallet"},
    )
    return normalized_df.selectExpr(
        ROW_KEY, "payment_type", f"{differs('payment_type', 'as_typed')} AS changed"
    )


def fix_label_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled payment types to the closest frequent value, without a reference list."""
    raw_df = load_table(spark, data_dir, "trips").selectExpr(
        ROW_KEY, "payment_type", "payment_type AS as_typed"
    )
    corrected_df = majority.fix_typos(raw_df, "payment_type")
    return corrected_df.selectExpr(
        ROW_KEY, "payment_type", f"{differs('payment_type', 'as_typed')} AS changed"
    )


def fix_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each zone name to the zone's majority value if it has at least 80% support, without a lookup table."""
    raw_df = load_table(spark, data_dir, "trips").selectExpr(
        ROW_KEY, "zone_id", "zone_name", "zone_name AS as_sent"
    )
    corrected_df = majority.fix_dependency(raw_df, "zone_id", "zone_name")
    return corrected_df.selectExpr(
        ROW_KEY, "zone_id", "zone_name", f"{differs('zone_name', 'as_sent')} AS changed"
    )


def fix_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast passenger counts and ratings in ``trips_v2`` to numeric types and count failed casts per row."""
    raw_df = load_table(spark, data_dir, "trips_v2").select(
        ROW_KEY, "passenger_count", "rating"
    )
    target_types = {"passenger_count": IntegerType(), "rating": DoubleType()}
    return formats.fix_types(raw_df, target_types, trim=True, count_lost="n_lost")


def standardize_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize rider names, addresses, contact details and birth dates."""
    column_formats = {
        "full_name": "text",
        "email": "email",
        "phone": "phone",
        "birth_date": "date",
        "street": "text",
        "postcode": "code",
    }
    return standardize(
        load_table(spark, data_dir, "riders"),
        column_formats,
        new_folder(spark, "riders"),
    )


def fix_fill_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the zone median and missing distances with the zone mean."""
    trips = load_table(spark, data_dir, "trips").select(
        ROW_KEY, "zone_id", "fare", "distance_km"
    )
    return fills.fill_from_group(
        trips, {"fare": "median", "distance_km": "mean"}, ["zone_id"]
    ).selectExpr(
        *trips.columns,
        "fare_origin IN ('group', 'table') AS fare_filled",
        "distance_km_origin IN ('group', 'table') AS distance_filled",
    )


def fix_fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment types with the per-rider mode, falling back to the global mode."""
    trips = load_table(spark, data_dir, "trips").select(
        ROW_KEY, "rider_id", "payment_type"
    )
    return fills.fill_from_group(
        trips, {"payment_type": "mode"}, ["rider_id"]
    ).selectExpr(
        *trips.columns,
        "IF(payment_type_origin = 'group', 'rider', payment_type_origin) AS origin",
    )


def fix_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing pickup coordinates from the same rider's last known pickup."""
    coord_cols = ["pickup_lat", "pickup_lon"]
    filled_df = fills.fill_forward(
        load_table(spark, data_dir, "trips"),
        coord_cols,
        ROW_KEY,
        ["rider_id"],
        ["start_time"],
    )
    return filled_df.selectExpr(
        ROW_KEY, "rider_id", *coord_cols, "source_key AS source_row_id"
    )


def fix_from_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a trip's missing fare, tip or total exactly from the other two amounts."""
    amounts = load_table(spark, data_dir, "trips").select(
        ROW_KEY, "fare", "tip", "total"
    )
    return derived.fill_from_sum(amounts, "total", "fare", "tip")


def fix_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each vehicle's missing odometer readings by linear interpolation over time."""
    readings = load_table(spark, data_dir, "trips").select(
        ROW_KEY, "vehicle_id", "start_time", "odometer_km"
    )
    return derived.interpolate(
        readings, "odometer_km", ROW_KEY, ["vehicle_id"], "start_time"
    )


def fix_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert distances recorded in metres to km and Fahrenheit temperatures to Celsius, keeping the originals."""
    distances = load_table(spark, data_dir, "trips").selectExpr(
        f"{ROW_KEY} AS record_id",
        "distance_km AS given",
        "distance_km AS value",
        f"{_MAX_RIDE_KM} AS longest",
    )
    temperatures = load_table(spark, data_dir, "admissions").selectExpr(
        "admission_id AS record_id", "temperature_c AS given", "temperature_c AS value"
    )
    distances_km = units.fix_units(
        distances, "value", "0", "longest", [units.METRES_FOR_KILOMETRES]
    )
    temperatures_c = units.fix_units(
        temperatures, "value", "30", "45", [units.FAHRENHEIT_FOR_CELSIUS]
    )
    return union_table_reports(
        {"trips": distances_km.drop("longest"), "admissions": temperatures_c}
    )
