"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from tablewash.frames import with_columns
from tablewash.operators.discovery.proposals import (
    heuristic_candidates,
    evaluate_proposals,
)
from tablewash.operators.discovery.trimming import discover_trimmed_ranges
from tablewash.plans.cleaning import apply_rules
from tablewash.queries import (
    checks,
    cleaning,
    duplicates,
    fixes,
    loading,
    profiling,
    templates,
)
from tablewash.queries.tables import load_table, load_stored_rules
from tests.helpers import get_executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "query",
    [
        checks.check_expression,
        checks.check_type,
        cleaning.cell_lineage,
        cleaning.rule_impact,
        fixes.fix_dates,
        loading.scan_csv,
    ],
)
def test_row_wise_queries_scan_once_and_never_shuffle(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_rule_set_compiles_to_single_codegen_stage(spark, small_dir):
    plan = get_executed_plan(
        apply_rules(
            load_table(spark, small_dir, "trips"), load_stored_rules(spark, small_dir)
        )
    )
    assert set(re.findall(r"\*\((\d+)\)", plan)) == {"1"} and "Exchange" not in plan


def test_range_check_filters_are_pushed_down(spark, small_dir):
    assert (
        "Or(LessThan(passenger_count,1),GreaterThan(passenger_count,6))"
        in get_executed_plan(checks.check_range(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        checks.check_monotonic,
        cleaning.cell_lineage,
        fixes.fix_fill_forward,
        profiling.profile_top_values,
        templates.template_geographic,
    ],
)
def test_unused_text_column_is_pruned(spark, small_dir, query):
    assert "note:string" not in get_executed_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query", [duplicates.fix_dedupe_latest, profiling.profile_top_values]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, small_dir))
    )


def test_pattern_profile_shuffles_by_pattern_instead_of_value(spark, small_dir):
    keys = " ".join(
        re.findall(
            r"hashpartitioning\((.*?)\)",
            get_executed_plan(profiling.profile_patterns(spark, small_dir)),
        )
    )
    assert "pattern" in keys and "value" not in keys


@pytest.mark.parametrize(
    "query",
    [
        profiling.profile_distinct_approx,
        profiling.profile_frequent_approx,
        profiling.profile_quantiles_approx,
    ],
)
def test_sketches_are_merged_in_two_levels(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert "_lot" in plan and "SinglePartition" not in plan


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_trimming_scans_input_once_across_iterations(spark):
    df, rows_read = with_read_counter(
        spark.range(2000).selectExpr("1e6 / pow(id + 1, 0.7) AS x")
    )
    assert discover_trimmed_ranges(df, ["x"]).first().n_rounds > 3
    assert rows_read.value == 2000


def test_discovery_scan_count_is_independent_of_rule_count(spark):
    def count_scans(n_measures: int) -> float:
        measures = {f"x{i}": f"double(id % {50 + i})" for i in range(n_measures)}
        history_df = spark.range(2000, numPartitions=2).selectExpr(
            "id", "id % 40 AS car", "timestamp_seconds(id) AS time"
        )
        df, rows_read = with_read_counter(with_columns(history_df, measures))
        evaluate_proposals(
            df,
            heuristic_candidates(df, list(measures), history=("car", "time")),
            row_key="id",
        )
        return rows_read.value / 2000

    assert count_scans(1) == count_scans(8) <= 8
