"""Test open-ended and approximate profiles against exact statistics computed in Python."""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tablewash.frames import create_local_dataframe
from tablewash.operators.profiling import (
    distributions,
    estimates,
    frequencies,
    relations,
    summary,
    types,
)
from tablewash.queries import discovery, profiling
from tablewash.queries.tables import MEASURES, load_table
from tests.helpers import NAN, assert_rows_equal, collect_by_key, collect_records
from tests.plain_rules import is_missing


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips(spark, folder) -> list[dict]:
    return collect_records(load_table(spark, folder, "trips"))


def get_non_missing_values(trips: list[dict], column: str) -> list:
    return [trip[column] for trip in trips if not is_missing(trip[column])]


def get_finite_values(trips: list[dict], column: str) -> list[float]:
    return sorted(
        float(value)
        for value in get_non_missing_values(trips, column)
        if math.isfinite(value)
    )


def test_table_profile_matches_exact_statistics(spark, folder, trips):
    actual = collect_by_key(profiling.profile_table(spark, folder), "column_name")
    for column, data_type in load_table(spark, folder, "trips").dtypes:
        type_family = {"string": "text", "timestamp_ntz": "time"}.get(
            data_type, "number"
        )
        values = (
            get_finite_values(trips, column)
            if type_family == "number"
            else get_non_missing_values(trips, column)
        )
        n_missing = len(trips) - len(get_non_missing_values(trips, column))
        parsed_summary = json.loads(actual[column].pop("summary"))
        assert actual[column] == dict.fromkeys(actual[column]) | {
            "column_name": column,
            "data_type": data_type,
            "n_rows": len(trips),
            "n_missing": n_missing,
            "pct_missing": 100 * n_missing / len(trips) if trips else None,
            f"min_{type_family}": min(values, default=None),
            f"max_{type_family}": max(values, default=None),
        }
        assert all(
            parsed_summary[metric] == value
            for metric, value in actual[column].items()
            if "time" not in metric
        )
        assert sum(entry["n"] for entry in parsed_summary["histogram"]) == len(values)


def test_approximate_distinct_counts_are_within_tolerance(spark, folder, trips):
    trips_by_period = {"all": trips}
    for trip in trips:
        trips_by_period.setdefault(f"{trip['received_at']:%Y-%m}", []).append(trip)
    actual = collect_by_key(
        profiling.profile_distinct_approx(spark, folder), "column_name", "period"
    )
    assert len(actual) == 21 * len(trips_by_period)
    for (column, period), row in actual.items():
        values = get_non_missing_values(trips_by_period[period], column)
        assert row["n_present"] == len(values) >= row["n_distinct"]
        assert abs(row["n_distinct"] - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def test_approximate_quantiles_are_within_tolerance(spark, folder, trips):
    actual = collect_by_key(
        profiling.profile_quantiles_approx(spark, folder), "column_name", "pct"
    )
    assert len(actual) == 7 * len(MEASURES)
    for (column, pct), row in actual.items():
        values = get_finite_values(trips, column)
        assert row["n"] == len(values)
        assert row["value"] in (values or [None])
        if values:
            tolerance = 0.001 * len(values) + 1
            rank = len(values) * pct / 100
            assert (
                bisect_left(values, row["value"]) + 1 - tolerance
                <= rank
                <= bisect_right(values, row["value"]) + tolerance
            )


def test_frequent_value_counts_are_within_tolerance(spark, folder, trips):
    actual = collect_by_key(
        profiling.profile_frequent_approx(spark, folder), "column_name", "value"
    )
    for column in ("trip_id", "rider_id", "vehicle_id", "zone_id"):
        counts = Counter(get_non_missing_values(trips, column))
        total = counts.total()
        reported = {
            value: row for (name, value), row in actual.items() if name == column
        }
        assert {value for value, n in counts.items() if n >= 0.01 * total} <= set(
            reported
        )
        for value, row in reported.items():
            assert (
                counts[value] >= 0.005 * total
                and abs(row["n"] - counts[value]) <= 0.005 * total
            )
            assert row["n_present"] == total


def test_sketch_error_bounds_hold_across_many_partitions(spark):
    n = 2_000_000
    skewed_key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS k"
    )
    df = spark.range(0, n, 1, 64).selectExpr(
        "id", skewed_key_expr, "date_add(DATE'2024-01-01', int(id % 60)) AS day"
    )
    for row in collect_records(
        estimates.approximate_quantiles(df, ["id"], [1, 50, 99])
    ):
        assert abs(row["value"] + 1 - n * row["pct"] / 100) <= 0.001 * n + 1
    (heavy_hitter,) = collect_records(estimates.frequent_values(df, ["k"]))
    assert heavy_hitter["value"] == -1 and abs(heavy_hitter["n"] - n / 100) <= 0.005 * n
    distinct_counts = collect_by_key(
        estimates.approximate_distinct(df, "day"), "column_name", "period"
    )
    assert distinct_counts["id", "all"]["n_distinct"] == pytest.approx(n, rel=0.05)


def test_small_table_is_sampled_in_full(spark, folder, trips):
    def build_expected_row(column: str) -> tuple:
        values = get_finite_values(trips, column)
        n = len(trips)
        stats = (
            (
                100 * (n - len(get_non_missing_values(trips, column))) / n,
                values[(len(values) - 1) // 2],
            )
            if n
            else (None, None)
        )
        return column, n, n, *stats

    assert_rows_equal(
        profiling.profile_from_sample(spark, folder), map(build_expected_row, MEASURES)
    )


def test_sample_weights_correct_for_oversampled_small_strata(spark):
    df = spark.range(400_000).selectExpr(
        "id", "least(id, 40000) AS zone", "IF(id < 40000, NULL, id) AS x"
    )
    (row,) = collect_records(estimates.profile_from_sample(df, ["x"], "id", ["zone"]))
    assert row["n_rows"] == 400_000 and row["n_sampled"] <= 50_000 + 40_001
    assert (
        abs(row["pct_missing"] - 10) < 1
        and abs(row["median"] - 220_000) < 0.02 * 360_000
    )
    assert collect_records(
        estimates.profile_from_sample(df.repartition(5), ["x"], "id", ["zone"])
    ) == [row]


def test_prompts_are_bounded_accurate_and_deterministic(spark, folder, trips):
    actual = collect_by_key(discovery.rule_context(spark, folder), "column_name")
    kinds = collect_by_key(
        types.column_kinds(load_table(spark, folder, "trips")), "column_name"
    )
    for column, row in actual.items():
        values = get_non_missing_values(trips, column)
        assert (row["n_missing"], row["n_distinct"]) == (
            len(trips) - len(values),
            len(set(values)),
        )
        assert row["kind"] == kinds[column]["kind"] and len(row["prompt"]) <= 4000
        assert all(
            str(fact) in row["prompt"]
            for fact in (
                column,
                row["kind"],
                len(trips),
                row["n_distinct"],
                "monotonicity",
            )
        )
    assert ('"card"' in actual["payment_type"]["prompt"]) == bool(trips)
    assert (
        collect_by_key(discovery.rule_context(spark, folder), "column_name") == actual
    )


def test_text_rule_violation_counts_match_rule_definitions(spark, data_dir):
    trips = collect_records(load_table(spark, data_dir, "trips"))
    actual = collect_by_key(
        discovery.discover_text_rules(spark, data_dir), "column_name"
    )
    assert (
        actual["payment_type"]["allowed_values"] == "card,cash,invoice,voucher,wallet"
    )
    assert actual["trip_date"]["kind"] == "pattern" and actual["trip_date"]["proposed"]
    for column, row in actual.items():
        pattern = row["pattern"] or row["allowed_values"].replace(",", "|")
        assert row["n_violations"] == sum(
            not re.fullmatch(pattern, value)
            for value in get_non_missing_values(trips, column)
        )


def test_any_column_name_and_type_can_be_profiled(spark):
    schema = "`a.b` boolean, `c d` array<int>, value date, `e``f` double, column_name struct<x: int>, n binary"
    df = create_local_dataframe(
        spark, [(True, [1], date(2024, 1, 1), NAN, {"x": 1}, b"a"), (None,) * 6], schema
    )
    profile = collect_by_key(summary.profile(df), "column_name")
    kinds = collect_records(types.column_kinds(df))
    assert [profile[column]["n_missing"] for column in df.columns] == [1, 1, 1, 2, 1, 1]
    assert [row["kind"] for row in kinds] == [
        "categorical",
        "other",
        "temporal",
        "numerical",
        "other",
        "other",
    ]
    assert sorted(
        row["n_distinct"] for row in collect_records(frequencies.distinct_counts(df))
    ) == [0, 1, 1, 1, 1, 1]


def test_categorical_cardinality_threshold_is_fifty(spark):
    df = spark.range(1000).selectExpr("id % 50 AS few", "id % 51 AS many")
    assert_rows_equal(
        types.column_kinds(df), [("few", "categorical", 0), ("many", "numerical", 0)]
    )


def test_constant_columns_have_one_bin_and_no_correlation(spark):
    df = spark.range(0, 999, 1, 7).selectExpr("id", "0.1D AS flat")
    assert_rows_equal(
        distributions.histogram(df, ["flat"]), [("flat", 0, 0.1, 0.1, 999)]
    )
    assert_rows_equal(
        relations.correlations(df, ["id", "flat"]), [("flat", "id", 999, None)]
    )


@pytest.mark.parametrize(
    ("unit", "counts"), [("month", [1, 0, 1]), ("week", [1, 0, 0, 0, 1]), ("year", [2])]
)
def test_time_histogram_includes_empty_bins(spark, unit, counts):
    df = create_local_dataframe(
        spark, [(date(2024, 1, 31),), (date(2024, 3, 1),), (None,)], "day date"
    )
    assert [
        row["n"]
        for row in collect_records(
            distributions.time_histogram(df, ["day"], unit).sort("bin_date")
        )
    ] == counts
