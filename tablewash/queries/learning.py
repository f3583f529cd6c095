"""Queries that train models on trips and labelled pairs of rider accounts."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import with_columns
from tablewash.functions.times import seconds_between
from tablewash.operators.duplicates.records import find_matching_pairs
from tablewash.operators.learning import matcher
from tablewash.operators.learning.anomalies import find_multivariate_outliers
from tablewash.operators.learning.regression import fit_robust_regression
from tablewash.operators.learning.risk import fit_risk
from tablewash.operators.monitoring import violates_any
from tablewash.queries.duplicates import RIDER_MATCH
from tablewash.queries.tables import TRIP_VALIDITY_RULES, ROW_KEY, load_table
from tablewash.sources import files
from tablewash.workspace import new_folder

# Models are trained on January and February data and evaluated on rows received later.
_IS_HOLDOUT = "received_at >= TIMESTAMP_NTZ'2024-03-01 00:00:00'"
_DURATION = seconds_between("start_time", "end_time")
# Chi-squared critical value: 0.1% of rows from a three-dimensional normal distribution score higher.
_OUTLIER_THRESHOLD = 16.27


def learned_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each fuzzy-matched or labelled pair of accounts."""
    riders = load_table(spark, data_dir, "riders")
    labels = load_table(spark, data_dir, "rider_labels")
    latest_labels = matcher.get_latest_labels(
        labels, ("rider_a", "rider_b"), "is_same", ["labelled_at", "label_id"]
    )
    comparisons = {
        "full_name": matcher.NAME,
        "email": matcher.EMAIL,
        "phone": matcher.PHONE,
        "birth_date": matcher.DATE,
        "street": matcher.TEXT,
        "postcode": matcher.TEXT,
    }
    return matcher.score_pairs(
        riders,
        "rider_id",
        comparisons,
        find_matching_pairs(riders, RIDER_MATCH),
        latest_labels,
    )


def learned_fare_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares for plausible trips using a robust regression on distance and duration.

    The model is saved as JSON for inspection and can be reloaded with ``LinearModel(**document)``.
    """
    trips = with_columns(
        load_table(spark, data_dir, "trips"),
        {"minutes": f"{_DURATION} / 60", "held_out": _IS_HOLDOUT},
    )
    valid_trips = trips.where(
        "distance_km > 0 AND distance_km <= 200 AND minutes > 0 AND minutes <= 360"
    )
    model = fit_robust_regression(
        valid_trips.where("NOT held_out AND fare > 0"),
        "fare",
        ["distance_km", "minutes"],
    )
    files.write_json(spark, f"{new_folder(spark, 'tariff')}/tariff.json", asdict(model))
    predictions = valid_trips.selectExpr(
        ROW_KEY,
        "held_out",
        "fare",
        f"greatest({model.prediction}, 0) AS predicted_fare",
    )
    return predictions.selectExpr(
        "*", "coalesce(fare, try_cast(predicted_fare AS DECIMAL(12, 2))) AS filled_fare"
    )


def learned_row_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multivariate outliers in trip distance, duration and fare, even if each value alone is plausible."""
    valid_trips = load_table(spark, data_dir, "trips").where(
        "distance_km > 0 AND distance_km < double('inf') AND fare > 0 AND end_time > start_time"
    )
    return find_multivariate_outliers(
        valid_trips,
        ["ln(distance_km)", f"ln({_DURATION})", "ln(fare)"],
        [ROW_KEY, "trip_id"],
        _OUTLIER_THRESHOLD,
    )


def learned_violation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rule violation probability for trips received from March onward, training on earlier trips."""
    trips = load_table(spark, data_dir, "trips")
    has_violation = violates_any(TRIP_VALIDITY_RULES, trips.schema)
    features = {
        "vehicle": "vehicle_id",
        "rider": "rider_id",
        "zone": "zone_id",
        "hour": "hour(received_at)",
    }
    model = fit_risk(trips.where(f"NOT {_IS_HOLDOUT}"), has_violation, features)
    return model.score(trips.where(_IS_HOLDOUT)).selectExpr(
        ROW_KEY, f"{has_violation} AS faulty", "risk"
    )
