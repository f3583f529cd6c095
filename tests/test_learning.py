"""Tests for the ML models, covering holdout performance and data leakage."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from statistics import median

import pandas as pd
import pytest

from tablewash.frames import create_local_dataframe
from tablewash.operators.learning import matcher, regression
from tablewash.operators.learning.anomalies import find_multivariate_outliers
from tablewash.operators.learning.regression import fit_robust_regression
from tablewash.operators.learning.risk import fit_risk
from tablewash.queries import duplicates_sql, learning
from tablewash.queries.tables import load_table
from tests.helpers import collect_by_key, collect_records, run_sql

HOLDOUT_START = datetime(2024, 3, 1)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_fare_imputation_outperforms_median_baseline(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    predictions = collect_by_key(learning.learned_fare_fill(spark, input_dir), "row_id")
    assert set(predictions) == {
        trip["row_id"]
        for trip in collect_records(
            load_table(spark, input_dir, "trips").dropna(
                subset=["distance_km", "start_time", "end_time"]
            )
        )
        if 0 < trip["distance_km"] <= 200
        and timedelta() < trip["end_time"] - trip["start_time"] <= timedelta(hours=6)
    }
    for row in predictions.values():
        assert 0 <= row["predicted_fare"] < math.inf
        assert (
            row["filled_fare"] == row["fare"]
            or abs(float(row["filled_fare"]) - row["predicted_fare"]) <= 0.005
        )
    paid_trips = [
        row
        for row in predictions.values()
        if row["fare"] is not None and row["fare"] > 0
    ]
    median_fare = median(
        float(row["fare"]) for row in paid_trips if not row["held_out"]
    )
    holdout = [
        (float(row["fare"]), row["predicted_fare"])
        for row in paid_trips
        if row["held_out"]
    ]
    assert 3 * median(abs(fare - predicted) for fare, predicted in holdout) <= median(
        abs(fare - median_fare) for fare, _ in holdout
    )


def test_robust_regression_recovers_coefficients_despite_outliers(spark):
    trips_df = spark.range(5000).selectExpr(
        "IF(id % 23 = 0, 1000, 1) * (id % 47) AS km",
        "IF(id % 11 = 0, 100, 1) * (3 + 2 * (id % 47)) AS fare",
    )
    model = fit_robust_regression(trips_df, "fare", ["km"])
    assert (model.intercept, model.coefficients["km"]) == pytest.approx(
        (3, 2), abs=1e-3
    )
    assert fit_robust_regression(trips_df.where("false"), "fare", ["km"]).intercept == 0


@pytest.mark.parametrize("n_copies", [2500, 45_000])
def test_heavily_duplicated_row_does_not_bias_regression_slope(spark, n_copies):
    trips_df = spark.range(5000).selectExpr(
        "id % 47 AS km", "3 + 2 * (id % 47) + sin(id) AS fare"
    )
    model = fit_robust_regression(
        trips_df.union(spark.range(n_copies).selectExpr("10", "23.5")), "fare", ["km"]
    )
    assert model.coefficients["km"] == pytest.approx(2, abs=0.1)


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regression, "_MAX_PASSES", 1)
    monkeypatch.setattr(matcher, "_MAX_NEWTON_STEPS", 1)
    trips_df = spark.range(500).selectExpr(
        "id", "id % 47 AS km", "IF(id % 4 = 0, 60, 2 * (id % 47)) AS fare"
    )
    with pytest.raises(ArithmeticError):
        fit_robust_regression(trips_df, "fare", ["km"])
    pairs_df = trips_df.selectExpr("id AS id_a", "id + 1 AS id_b")
    with pytest.raises(ArithmeticError):
        matcher.score_pairs(
            trips_df,
            "id",
            {"km": matcher.TEXT},
            pairs_df,
            pairs_df.selectExpr("*", "true AS label"),
        )


def test_risk_model_meets_auc_threshold_on_holdout(spark, data_dir):
    scores = pd.DataFrame(
        collect_records(learning.learned_violation_risk(spark, data_dir))
    )
    holdout = [
        trip
        for trip in collect_records(load_table(spark, data_dir, "trips"))
        if trip["received_at"] >= HOLDOUT_START
    ]
    assert sorted(scores.row_id) == sorted(trip["row_id"] for trip in holdout)
    violation_filter = "fare IS NULL OR fare < 0 OR passenger_count NOT BETWEEN 1 AND 6 OR start_time >= end_time"
    expected = run_sql(
        f"SELECT row_id FROM trips WHERE received_at >= '{HOLDOUT_START}' AND ({violation_filter})",
        data_dir,
    ).fetchall()
    assert sorted(zip(scores.row_id[scores.faulty])) == sorted(expected)
    assert scores.risk.between(0, 1).all()
    n_positive = scores.faulty.sum()
    n_negative = (~scores.faulty).sum()
    auc = (
        scores.risk.rank()[scores.faulty].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= 0.65


def test_risk_model_drops_noise_features_and_handles_unseen_categories(spark, any_size):
    train_df = spark.range(4000).selectExpr(
        "id % 20 AS car", "abs(hash(id)) % 50 AS noise", "id % 40 = 0 AS bad"
    )
    model = fit_risk(train_df, "bad", {"car": "car", "noise": "noise"})
    assert list(model.factors) == ["car"]
    test_df = create_local_dataframe(
        spark, [(0, 1), (1, 1), (99, 1), (None, 1)], "car bigint, noise int"
    )
    risk = {
        car: row["risk"]
        for car, row in collect_by_key(model.score(test_df), "car").items()
    }
    assert risk[1] < risk[99] == risk[None] < risk[0]


def test_matcher_is_accurate_on_holdout_labels(spark, data_dir):
    scores = collect_by_key(
        learning.learned_duplicate_matcher(spark, data_dir), "id_a", "id_b"
    )
    rider_ids = set(collect_by_key(load_table(spark, data_dir, "riders"), "rider_id"))
    expected = {
        (a, b): None
        for a, b, _ in run_sql(duplicates_sql.NEAR_MATCHES, data_dir).fetchall()
    }
    for label in sorted(
        collect_records(load_table(spark, data_dir, "rider_labels")),
        key=lambda r: (r["labelled_at"], r["label_id"]),
    ):
        pair = tuple(sorted({label["rider_a"], label["rider_b"]} & rider_ids))
        if len(pair) == 2:
            expected[pair] = (
                expected.get(pair) if label["is_same"] is None else label["is_same"]
            )
    assert {pair: row["label"] for pair, row in scores.items()} == expected
    assert all(
        0 <= row["probability"] <= 1 and row["predicted"] == (row["probability"] >= 0.5)
        for row in scores.values()
    )
    labelled_rows = [row for row in scores.values() if row["label"] is not None]
    assert sum(row["predicted"] == row["label"] for row in labelled_rows) >= 0.85 * len(
        labelled_rows
    )


def test_pair_label_does_not_leak_into_its_score(spark):
    people_df = spark.range(200).selectExpr("id", "string(id DIV 2) AS name")
    pairs_df = spark.range(199).selectExpr("id AS id_a", "id + 1 AS id_b")

    def score(label_expr: str) -> dict:
        labels_df = pairs_df.selectExpr("*", f"{label_expr} AS label")
        return collect_by_key(
            matcher.score_pairs(
                people_df, "id", {"name": matcher.TEXT}, pairs_df, labels_df
            ),
            "id_a",
        )[0]

    assert score("id_a % 2 = 0")["probability"] == pytest.approx(
        score("id_a % 2 = 0 AND id_a > 0")["probability"]
    )
    assert score("boolean(NULL)")["probability"] == 0.5


@pytest.mark.parametrize("third", ["2 * a - b", "0.1D"])
def test_singular_covariance_yields_no_outliers(spark, third):
    df = spark.range(500).selectExpr(
        "id", "sin(id) AS a", "IF(id = 0, 99, cos(id)) AS b"
    )
    assert (
        collect_records(find_multivariate_outliers(df, ["a", "b", third], ["id"], 0))
        == []
    )
    assert [
        row["id"]
        for row in collect_records(
            find_multivariate_outliers(df, ["a", "b"], ["id"], 16)
        )
    ] == [0]
