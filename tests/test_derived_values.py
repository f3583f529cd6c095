"""Tests for sum-based imputation and interpolation, using hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tablewash.frames import create_local_dataframe
from tablewash.operators.discovery.proposals import discover_sums
from tablewash.operators.fixes.derived import fill_from_sum, interpolate
from tests.helpers import INF, NAN, assert_rows_equal, get_executed_plan, collect_rows


def test_discover_sums_proposes_only_sums_with_few_violations(spark):
    df = spark.range(1, 41).selectExpr(
        "decimal(id) AS net",
        "decimal(nullif(id, 7) * 2) AS tax",
        "decimal(IF(id = 9, 0, 3 * id)) AS gross",
        "id",
    )
    expected = [
        ("gross,net,tax", 39, 1, True),
        ("net,tax,gross", 39, 39, False),
        ("tax,net,gross", 39, 39, False),
    ]
    assert_rows_equal(discover_sums(df).drop("kind"), expected)
    assert collect_rows(discover_sums(df.drop("tax"))) == []


def test_fill_from_sum_imputes_single_null_only_if_exact_and_in_range(spark):
    one, half = Decimal(1), Decimal("0.5")
    imputed = {
        (None, 2, half): (Decimal("2.5"), 2, half, "total"),
        (3 * one, None, one): (3, 2, 1, "first"),
        (2 * one, 2, None): (2, 2, 0, "second"),
    }
    negative = (one, 2, None)
    fractional = (one, None, half)
    overflow = (None, 99, one)
    unchanged = [
        negative,
        fractional,
        overflow,
        (None, -1, 3 * one),
        (one, None, None),
        (one, 1, one),
    ]
    df = create_local_dataframe(
        spark,
        [*imputed, *unchanged],
        "total decimal(3, 1), first int, second decimal(3, 1)",
    )
    filled_df = fill_from_sum(df, *df.columns)
    assert filled_df.dtypes[:3] == df.dtypes and "Exchange" not in get_executed_plan(
        filled_df
    )
    assert_rows_equal(
        filled_df, [*imputed.values(), *((*row, None) for row in unchanged)]
    )
    assert (1, 2, -1, "second") in collect_rows(
        fill_from_sum(df, *df.columns, signed=True)
    )


def test_interpolate_fills_only_between_finite_values_in_same_group(spark, any_size):
    # Daylight saving time starts on this date in the session time zone.
    midnight = datetime(2024, 3, 10)
    cases = [
        ("a", 0, None, None),
        ("a", 1, 10.0, None),
        ("a", 1, 20.0, None),
        ("a", 1, None, 20.0),
        ("a", 2, NAN, 30.0),
        ("a", 3, INF, None),
        ("a", 4, None, 50.0),
        ("a", 5, 60.0, None),
        ("a", 5, 90.0, None),
        ("a", 6, NAN, None),
        ("a", None, None, None),
        ("b", 3, None, None),
        (None, 1, 1.0, None),
        (None, 1, None, None),
    ]
    rows = [
        (key, group, None if hour is None else midnight + timedelta(hours=hour), value)
        for key, (group, hour, value, _) in enumerate(cases)
    ]
    df = create_local_dataframe(
        spark, rows, "key int, way string, moment timestamp_ntz, value double"
    )
    expected = [
        (key, fill or value, fill is not None)
        for key, (_, _, value, fill) in enumerate(cases)
    ]
    assert_rows_equal(
        interpolate(df, "value", "key", ["way"], "moment").drop("way", "moment"),
        expected,
    )


def test_interpolate_fills_long_gaps_across_partitions(spark, any_size):
    rows = [
        (day, date(2024, 1, 1) + timedelta(day), None if day % 100 else 2.0 * day)
        for day in range(201)
    ]
    filled_df = interpolate(
        create_local_dataframe(spark, rows, "id int, day date, x double"),
        "x",
        "id",
        [],
        "day",
    )
    assert_rows_equal(
        filled_df.select("id", "x"), [(day, 2.0 * day) for day in range(201)]
    )


def test_rejects_column_types_that_lose_precision(spark):
    df = create_local_dataframe(spark, [], "id int, day date, x double, y int")
    with pytest.raises(ValueError, match="rounded"):
        interpolate(df, "y", "id", [], "day")
    with pytest.raises(ValueError, match="integers or decimals"):
        fill_from_sum(df, "id", "x", "y")
