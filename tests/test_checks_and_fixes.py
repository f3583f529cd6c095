"""Tests for options and edge cases of individual checks and fixes that the ride queries do not cover."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tablewash.frames import create_local_dataframe
from tablewash.operators import checks, sampling
from tablewash.operators.discovery.structure import discover_keys
from tablewash.operators.discovery.trimming import discover_trimmed_ranges
from tablewash.operators.fixes.fills import fill_from_group
from tablewash.operators.fixes.majority import fix_typos
from tablewash.operators.profiling.outliers import count_zscore_outliers
from tablewash.queries.tables import load_table
from tests.helpers import INF, NAN, assert_rows_equal, collect_records


@pytest.mark.parametrize(
    ("increasing", "strict", "expected"),
    [
        (True, False, [5]),
        (True, True, [4, 5]),
        (False, False, [2]),
        (False, True, [2, 4]),
    ],
)
def test_monotonic_direction_and_strictness(spark, increasing, strict, expected):
    df = create_local_dataframe(
        spark, enumerate([1.0, 2.0, NAN, 2.0, 0.0], start=1), "id int, x double"
    )
    violations_df = checks.check_monotonic(
        df, "x", "id", increasing=increasing, strict=strict
    )
    assert sorted(row["id"] for row in collect_records(violations_df)) == expected


def test_check_unique_counts_versions_per_composite_key(spark, any_size):
    rows = [
        ("a", 1, NAN, None),
        ("a", 1, NAN, None),
        ("a", 1, NAN, ""),
        ("a", None, 0.0, ""),
        ("a", None, 0.0, ""),
    ]
    df = create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id int, k string, j int, x double, s string",
    )
    assert_rows_equal(
        checks.check_unique(df, ["k", "j"], "id"), [(i, "a", 1, 3, 2) for i in range(3)]
    )


@pytest.mark.parametrize(
    ("statistic", "of_group", "of_table"),
    [("mean", 3, 5), ("median", 1, 4), ("mode", 1, 8)],
)
def test_imputation_falls_back_to_global_statistic(
    spark, any_size, statistic, of_group, of_table
):
    observed_rows = [("a", 1), ("a", 4), ("b", 8), (None, 8)]
    df = create_local_dataframe(
        spark,
        [*observed_rows, ("a", None), ("c", None), (None, None)],
        "n string, value int",
    )

    def get_imputed_rows(group_by):
        return fill_from_group(df, {"value": statistic}, group_by).where(
            "value_origin != 'given'"
        )

    assert_rows_equal(
        get_imputed_rows(["n"]),
        [("a", of_group, "group"), ("c", of_table, "table"), (None, of_table, "table")],
    )
    assert_rows_equal(
        get_imputed_rows([]), [(group, of_table, "table") for group in ("a", "c", None)]
    )


def test_imputation_leaves_null_without_finite_values(spark):
    df = create_local_dataframe(spark, [(1, NAN), (1, INF)], "value int, x double")
    assert_rows_equal(
        fill_from_group(df, {"x": "mean"}, ["value"]),
        [(1, None, "none"), (1, INF, "given")],
    )


def test_only_unambiguous_typos_are_corrected(spark):
    # Synthetic labels with deliberate misspellings.
    expected_by_label = {
        "cardd": "card",
        "casd": "casd",
        "cheque": "cheque",
        "c": "c",
        None: None,
    }
    labels = ["card", "cash"] * 100 + list(expected_by_label)
    df = create_local_dataframe(
        spark, zip(labels, labels, strict=True), "typed string, label string"
    )
    assert_rows_equal(
        fix_typos(df, "label").distinct(),
        [("card", "card"), ("cash", "cash"), *expected_by_label.items()],
    )


def test_valid_categories_are_not_treated_as_typos(spark, data_dir):
    zone_names = [
        zone["zone_name"]
        for zone in collect_records(load_table(spark, data_dir, "zones"))
    ]
    trips_df = load_table(spark, data_dir, "trips").selectExpr(
        "zone_name", "zone_name AS typed"
    )
    assert (
        fix_typos(trips_df, "zone_name")
        .where("zone_name != typed")
        .where(col("typed").isin(zone_names))
        .isEmpty()
    )
    df = create_local_dataframe(
        spark, zip(["card"] * 900 + ["cart"] * 5 + ["carts"] * 3), "label string"
    )
    assert_rows_equal(fix_typos(df, "label").distinct(), [("card",), ("carts",)])
    assert_rows_equal(fix_typos(df, "label", known=["cart"]), df)


def test_zscore_outliers_are_counted_per_tail(spark):
    df = create_local_dataframe(
        spark, [(x, None) for x in (-1.0, 0.0, 1.0, INF, NAN)], "x double, blank double"
    )
    assert_rows_equal(
        count_zscore_outliers(df, df.columns),
        [("x", 3, -3.0, 3.0, 0, 1), ("blank", 0, None, None, 0, 0)],
    )


def test_discovers_composite_key_when_single_column_is_below_min_support(spark):
    df = spark.range(1000).selectExpr(
        "least(id, 949) AS enough", "least(id, 948) AS short", "id % 2 AS side"
    )
    expected = [("enough", 1000, 950, 0.95), ("short,side", 1000, 950, 0.95)]
    assert_rows_equal(discover_keys(df, df.columns), expected)


def test_trimming_removes_outliers_iteratively(spark):
    df = spark.range(100).selectExpr(
        "CASE id WHEN 0 THEN 1e9 WHEN 1 THEN 1e4 ELSE 0.1 END AS x"
    )
    assert_rows_equal(discover_trimmed_ranges(df, ["x"]), [("x", 0.1, 0.1, 2, 98, 2)])


def test_every_composite_stratum_is_sampled(spark, any_size):
    df = spark.range(600).selectExpr(
        "id", "IF(id < 2, NULL, id % 3) AS a", "IF(id = 0, NULL, 'x') AS b"
    )
    weighted_sample_df = sampling.sample_stratified(
        df, "id", ["a", "b"], 0.05, min_rows=2
    )
    stratum_sizes_df = (
        df.groupBy("a", "b").count().selectExpr("a", "b", "double(count)")
    )
    assert_rows_equal(
        weighted_sample_df.groupBy("a", "b").sum("weight"), stratum_sizes_df
    )
    rare_sample_df = sampling.sample_rare(df, "id", strata=["a", "b"], fraction=0)
    assert_rows_equal(
        rare_sample_df.where("reasons LIKE '%stratum'").select("a", "b"),
        stratum_sizes_df.select("a", "b"),
    )
