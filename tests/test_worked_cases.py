"""Small test cases with expected results calculated by hand from each operator's intended behavior."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tablewash.frames import create_local_dataframe
from tablewash.jobs.templates import split_with_template
from tablewash.operators.discovery.scoring import (
    measure_generalization,
    measure_side_effects,
)
from tablewash.operators.evolution import revalidate
from tablewash.operators.fixes.majority import fix_dependency
from tablewash.operators.fixes.units import Unit, fix_units
from tablewash.operators.monitoring import forecast_rates, find_hotspots
from tablewash.operators.overlaps import check_overlaps
from tablewash.operators.profiling.drift import distribution_drift
from tablewash.operators.profiling.relations import functional_dependencies
from tablewash.operators.reconciliation import reconcile
from tablewash.operators.sampling import sample_fidelity, sample_rows
from tablewash.plans.rules import Rule, make_rule
from tablewash.templates.engine import Binding, load_built_in_template
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    collect_by_key,
    get_executed_plan,
    collect_rows,
)

DAY = [date(2024, 1, day) for day in range(1, 11)]


def test_forecast_extrapolates_linear_trend(spark):
    daily_counts = [("r", datetime(2024, 1, day), 100, day) for day in range(1, 8)] + [
        ("r", datetime(2024, 1, 9), 100, 0)
    ]
    df = create_local_dataframe(
        spark,
        daily_counts,
        "rule_id string, window_start timestamp_ntz, n_rows int, n_violations int",
    )
    assert_rows_equal(forecast_rates(df), [("r", DAY[7], 0.08, None, True)])


def test_revalidate_handles_added_removed_and_retyped_columns(spark):
    old_df = create_local_dataframe(
        spark, [(-1, -1, 1), (1, -1, 1)], "same int, gone int, retyped int"
    )
    new_df = create_local_dataframe(
        spark,
        [(1, "-2", None), (1, "two", None)],
        "same int, retyped string, fresh int",
    )
    rules = [
        Rule(name, "non_negative", [name])
        for name in ("same", "gone", "retyped", "nowhere")
    ]
    expected = [
        ("same", "unchanged", 1, 0, 0),
        ("gone", "removed", 2, None, 0),
        ("retyped", "retyped", 0, 1, 1),
    ]
    result_df = revalidate(
        old_df, new_df, [*rules, Rule("fresh", "not_null", ["fresh"])]
    )
    assert_rows_equal(result_df, [*expected, ("fresh", "added", None, 2, 0)])


def test_sample_fidelity_reports_distance_for_single_class_sample(spark):
    df = create_local_dataframe(
        spark, enumerate(["a", "a", "b", None]), "id int, c string"
    )
    assert_rows_equal(sample_fidelity(df, "id < 2", ["c"]), [("c", 4, 2, 0.5)])


def test_functional_dependencies_are_scored_in_both_directions_and_repaired_by_majority_vote(
    spark,
):
    rows = [(1, "a")] * 4 + [(1, "b"), (1, None), (2, "b"), (2, "c"), (2, "d")]
    df = create_local_dataframe(spark, rows, "zone int, name string")
    assert_rows_equal(
        functional_dependencies(df, df.columns),
        [("zone", "name", 8, 2, 5 / 8), ("name", "zone", 8, 4, 7 / 8)],
    )
    assert_rows_equal(fix_dependency(df, "zone", "name"), [(1, "a")] * 6 + rows[6:])


def test_generalization_detects_rules_overfit_to_single_row_sample(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS x")
    ((_, sampled_value),) = collect_rows(sample_rows(df, "id", 1))
    results = collect_by_key(
        measure_generalization(df, "id", ["x"], sample_size=1), "kind", "column_name"
    )
    assert {
        rule: (row["n_violations"], row["holds"]) for rule, row in results.items()
    } == {
        **dict.fromkeys(
            [("not_null", "id"), ("not_null", "x"), ("unique", "id")], (0, True)
        ),
        ("unique", "x"): (100, False),
        ("range", "x"): (50, False),
    }
    assert results["range", "x"]["lo"] == results["range", "x"]["hi"] == sampled_value


def test_null_fill_resolves_and_introduces_violations(spark):
    df = create_local_dataframe(
        spark, [(None, 1), (None, 1), (0, 1), (3, 1)], "x int, y int"
    )
    accepted_rules = [
        Rule("given", "not_null", ["x"]),
        Rule("positive", "range", ["x"], lo=1),
        make_rule("not_null", "y"),
    ]
    result_df = measure_side_effects(
        df,
        [Rule("zero", "not_null", ["x"], action="fill", fill_value="0")],
        accepted_rules,
    )
    assert_rows_equal(result_df, [("zero", "given", 2, 0), ("zero", "positive", 0, 2)])


def test_find_hotspots_flags_group_with_high_violation_rate(spark):
    df = spark.range(125).selectExpr("id % 5 AS car", "nullif(id % 5, 0) AS fare")
    assert_rows_equal(
        find_hotspots(df, [make_rule("not_null", "fare")], {"car": "car"}),
        [("car", "0", 25, 25, 10.0)],
    )


def test_drift_uses_max_cdf_gap_for_continuous_columns_and_pools_rare_categories(
    spark, any_size
):
    old_df = create_local_dataframe(
        spark,
        [(1.0, "a", 1), (2.0, "a", 1), (3.0, "x", 1), (4.0, "y", 1)],
        "x double, c string, n int",
    )
    new_df = create_local_dataframe(
        spark,
        [(3.0, "a", "?"), (INF, "p", "?"), (NAN, "q", "?")],
        "x double, c string, n string",
    )
    expected = [("x", 4, 2, 0.0, 1 / 3, 0.5, True), ("c", 4, 3, 0.0, 0.0, 1 / 6, False)]
    expected.append(("n", 4, 0, 0.0, 1.0, None, True))
    assert_rows_equal(
        distribution_drift(old_df, new_df, ["x"], threshold=0.2, rare_share=0.4),
        expected,
    )


def test_overlaps_include_nested_and_identical_intervals_but_not_adjacent_ones(
    spark, any_size
):
    intervals = [(1, 0, 6), (2, 1, 2), (3, 3, 5), (4, 3, 5), (5, 6, 7), (6, 4, 4)]
    rows = [(key, 1, DAY[start], DAY[end]) for key, start, end in intervals] + [
        (7, 2, DAY[0], DAY[9])
    ]
    result_df = check_overlaps(
        create_local_dataframe(spark, rows, "id int, car int, a date, b date"),
        "a",
        "b",
        ["car"],
        "id",
    )
    assert_rows_equal(
        result_df.select("id", "n_overlaps", "other_key"),
        [(1, 3, 2), (2, 1, 1), (3, 2, 1), (4, 2, 1)],
    )


@pytest.mark.parametrize(
    ("name", "types", "cases", "lookup_types", "entry"),
    [
        (
            "healthcare",
            "int date date date int double string",
            {
                (1, DAY[0], DAY[0], DAY[0], 20, NAN, "D07.11"): "",
                (
                    2,
                    DAY[3],
                    DAY[2],
                    DAY[1],
                    None,
                    None,
                    None,
                ): "admitted_before_discharge,born_before_admission",
                (
                    3,
                    None,
                    None,
                    None,
                    251,
                    98.6,
                    "K91\n",
                ): "code_shape,heart_rate,temperature,unique_admission",
                (3, None, None, None, None, None, None): "unique_admission",
            },
            "",
            None,
        ),
        (
            "geographic",
            "double double int",
            {
                (1.0, 4.0, 1): "",
                (None, NAN, None): "",
                (91.0, None, 9): "known_zone,latitude,whole_point",
                (1.5, 181.0, 1): "inside_zone,longitude",
            },
            "int double double double double",
            (1, 1.0, 2.0, 3.0, 4.0),
        ),
        (
            "ecommerce",
            "int int double double date",
            {
                (1, 1, 0.5, 1.0, DAY[1]): "",
                (
                    1,
                    2,
                    0.0,
                    1.1,
                    DAY[0],
                ): "discount_range,positive_quantity,shipped_after_order",
                (2, 1, None, None, DAY[0]): "known_order,unique_line",
                (2, 1, 1.0, 0.0, None): "known_order,unique_line",
            },
            "int date",
            (1, DAY[1]),
        ),
    ],
)
def test_templates_report_failed_checks_per_row(
    spark, tmp_path, name, types, cases, lookup_types, entry
):
    def create_role_df(rows, roles, role_types):
        return create_local_dataframe(
            spark,
            rows,
            ", ".join(map(" ".join, zip(roles, role_types.split(), strict=True))),
        )

    template = load_built_in_template(name)
    binding = Binding(
        {role: role for role in template.roles},
        {},
        {role: role for role in template.lookup_roles},
    )
    lookup_df = (
        create_role_df([entry], template.lookup_roles, lookup_types) if entry else None
    )
    failing_df = split_with_template(
        create_role_df(cases, template.roles, types),
        template,
        binding,
        str(tmp_path),
        lookup_df,
    )
    assert_rows_equal(
        failing_df,
        [
            (*row, failed, failed.count(",") + 1)
            for row, failed in cases.items()
            if failed
        ],
    )
    passing_df = spark.read.parquet(str(tmp_path / "rows/checked=passing")).select(
        *template.roles
    )
    assert_rows_equal(passing_df, [row for row, failed in cases.items() if not failed])


def test_fix_units_converts_only_when_exactly_one_unit_brings_value_in_range(spark):
    heights = [
        (1.8, 2.5, 1.8, "kept"),
        (180.0, 2.5, 1.8, "centimetres"),
        (40.0, 2.5, 1.016, "inches"),
        (70.0, 2.5, 70.0, "ambiguous"),
        (70.0, 1.0, 0.7, "centimetres"),
        (180.0, None, 180.0, "unexplained"),
        (INF, 2.5, INF, "unexplained"),
        (NAN, 2.5, NAN, "missing"),
        (None, 2.5, None, "missing"),
    ]
    df = create_local_dataframe(
        spark, [row[:2] for row in heights], "`height.m` double, tallest double"
    )
    fixed_df = fix_units(
        df,
        "height.m",
        "0.5",
        "tallest",
        [Unit("centimetres", 100), Unit("inches", 100 / 2.54)],
    )
    assert_rows_equal(fixed_df.drop("tallest"), [row[2:] for row in heights])
    assert "Exchange" not in get_executed_plan(fixed_df)
    with pytest.raises(ValueError, match="rounded"):
        fix_units(spark.range(1), "id", "0", "1", [])


def test_reconcile_compares_latest_version_of_each_shared_key(spark, any_size):
    long_text = "x" * 100
    old_rows = [
        (1, 1, 9, "outdated"),
        (1, 2, 2, long_text),
        (2, 1, None, long_text),
        (3, 1, 2, None),
        (4, 1, 1, "only stored"),
    ]
    new_rows = [
        (1, 5, "2", long_text),
        (2, 5, "3", f"{long_text}!"),
        (3, 5, "two", None),
        (3, 4, "2", ""),
        (5, 5, "1", ""),
    ]
    old_df = create_local_dataframe(
        spark, [*old_rows, (None, 1, 1, "")], "id int, at int, seats int, key string"
    )
    new_df = create_local_dataframe(
        spark,
        [*new_rows, (None, 1, "1", "")],
        "id int, at int, seats string, key string",
    )
    assert_rows_equal(
        reconcile(old_df, new_df, ["id"], ["at"]),
        [("seats", 3, 1, 0, 1, 1), ("key", 3, 2, 1, 0, 0)],
    )
