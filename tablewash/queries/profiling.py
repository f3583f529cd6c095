"""Data profiling queries for the ride service's tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.profiling import profile_dataset
from tablewash.operators.profiling import (
    distributions,
    estimates,
    frequencies,
    outliers,
    relations,
    summary,
    types,
)
from tablewash.overlap import run_concurrently
from tablewash.queries.tables import (
    MEASURES,
    ROW_KEY,
    union_table_reports,
    load_fleet_records,
    load_table,
    table_path,
)
from tablewash.workspace import new_folder


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trip column's type, missing rate, min/max and histogram, and also write the results as JSON."""
    return profile_dataset(
        spark, table_path(data_dir, "trips"), new_folder(spark, "profile")
    )


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the trips table."""
    return summary.row_count(load_table(spark, data_dir, "trips"))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values in each trip column."""
    return summary.missing_values(load_table(spark, data_dir, "trips"))


def profile_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max of each admissions column, comparing values in the column's native type."""
    return summary.min_max_values(load_table(spark, data_dir, "admissions"))


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the declared type of each ``trips_v2`` column and the inferred type of each string column."""
    return types.column_types(load_table(spark, data_dir, "trips_v2"))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each measure, including empty bins."""
    return distributions.histogram(load_table(spark, data_dir, "trips"), MEASURES)


def profile_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar day for each timestamp column to reveal gaps and outliers."""
    return distributions.time_histogram(
        load_table(spark, data_dir, "trips"), ["start_time", "end_time", "received_at"]
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical or ID column."""
    columns = [
        "payment_type",
        "zone_name",
        "rating",
        "passenger_count",
        "rider_id",
        "vehicle_id",
    ]
    return frequencies.top_values(load_table(spark, data_dir, "trips"), columns)


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, standard deviation and quartiles of each measure and each string column's lengths."""
    string_cols = ["payment_type", "zone_name", "note", "trip_date", "rating"]
    return distributions.statistics(
        load_table(spark, data_dir, "trips"), [*MEASURES, *string_cols]
    )


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of each trip column, as evidence for uniqueness rules."""
    return frequencies.distinct_counts(load_table(spark, data_dir, "trips"))


def profile_column_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of six tables as temporal, categorical, numerical, textual or other."""
    tables = [
        "trips",
        "riders",
        "admissions",
        "ledger_entries",
        "lineitem",
        "embeddings",
    ]
    reports = run_concurrently(
        spark,
        *(
            partial(types.column_kinds, load_table(spark, data_dir, table))
            for table in tables
        ),
    )
    return union_table_reports(dict(zip(tables, reports, strict=True)))


def profile_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of inferred types in each fleet CSV column, with an example of each type."""
    records = load_fleet_records(spark, data_dir).as_text()
    return types.type_conflicts(records, records.columns)


def profile_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of manually entered trip and rider fields and flag rare patterns."""
    columns = {
        "trips": ["trip_date", "rating", "payment_type"],
        "riders": ["phone", "postcode", "birth_date"],
    }
    return union_table_reports(
        {
            table: frequencies.patterns(
                load_table(spark, data_dir, table), columns[table]
            )
            for table in columns
        }
    )


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of trip dates and birth dates, including unparseable and ambiguous values."""
    columns = {"trips": ["trip_date"], "riders": ["birth_date"]}
    return union_table_reports(
        {
            table: types.date_formats(
                load_table(spark, data_dir, table), columns[table]
            )
            for table in columns
        }
    )


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trip columns are missing together, and how often."""
    return frequencies.missing_patterns(load_table(spark, data_dir, "trips"))


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures."""
    return relations.correlations(load_table(spark, data_dir, "trips"), MEASURES)


def profile_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between pairs of categorical or ID columns."""
    columns = [
        "zone_id",
        "zone_name",
        "rider_id",
        "vehicle_id",
        "payment_type",
        "passenger_count",
    ]
    return relations.functional_dependencies(
        load_table(spark, data_dir, "trips"), columns
    )


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in each measure using the 1.5 * IQR rule."""
    return outliers.count_iqr_outliers(load_table(spark, data_dir, "trips"), MEASURES)


def profile_outliers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares and distances more than three standard deviations from their zone's mean."""
    return outliers.find_group_outliers(
        load_table(spark, data_dir, "trips"),
        ["fare", "distance_km"],
        ["zone_id"],
        ROW_KEY,
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each trip column, per month received and overall."""
    return estimates.approximate_distinct(
        load_table(spark, data_dir, "trips"), "received_at"
    )


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure, including the tails, with a rank error of at most 0.1%."""
    return estimates.approximate_quantiles(
        load_table(spark, data_dir, "trips"), MEASURES, [1, 5, 25, 50, 75, 95, 99]
    )


def profile_frequent_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs that appear in at least 1% of trips, such as placeholder accounts."""
    return estimates.frequent_values(
        load_table(spark, data_dir, "trips"),
        ["trip_id", "rider_id", "vehicle_id", "zone_id"],
    )


def profile_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's missing rate and median from a sample stratified by zone."""
    return estimates.profile_from_sample(
        load_table(spark, data_dir, "trips"), MEASURES, ROW_KEY, ["zone_id"]
    )
