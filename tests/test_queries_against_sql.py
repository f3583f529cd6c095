"""Compare each query with its independent DuckDB reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tablewash.operators.profiling.comparison import compare_profiles
from tablewash.queries import cleaning, cleaning_sql
from tablewash.queries.tables import MEASURES, load_table
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_executed_plan,
    collect_records,
)
from tests.stated_queries import REFERENCE_SQL_BY_QUERY


@pytest.fixture(scope="module")
def as_if_huge(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_TABLE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def on_all_tables(spark, as_if_huge, data_dir, odd_dir, empty_dir) -> Callable:
    """Run a check on all three datasets concurrently, using the large-table code paths for the edge-case data."""

    def run_check(check: Callable[[SparkSession, str], None]) -> None:
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    check, [spark, as_if_huge, spark], [data_dir, odd_dir, empty_dir]
                )
            )

    return run_check


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_sql(on_all_tables, query):
    def check(spark, input_dir):
        result_df = query(spark, input_dir)
        assert not any(
            slow_op in get_executed_plan(result_df)
            for slow_op in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        )
        assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], input_dir)

    on_all_tables(check)


def test_profile_comparison_of_two_tables_matches_sql(spark, odd_dir):
    comparison_df = compare_profiles(
        load_table(spark, odd_dir, "trips"),
        cleaning.clean_trips(spark, odd_dir),
        MEASURES,
    )
    assert_matches_sql(comparison_df, cleaning_sql.PROFILE_DIFFERENCES, odd_dir)


def test_audit_log_matches_sql(on_all_tables):
    def check(spark, input_dir):
        log_df = cleaning.audit_log(spark, input_dir)
        assert len({entry["run_id"] for entry in collect_records(log_df)}) == 1
        assert_matches_sql(log_df.drop("run_id"), cleaning_sql.STEP_COUNTS, input_dir)

    on_all_tables(check)


def test_run_metrics_match_sql(on_all_tables):
    def check(spark, input_dir):
        metrics_df = cleaning.run_metrics(spark, input_dir)
        assert all(
            run["input_bytes"] > 0 and run["seconds"] > 0
            for run in collect_records(metrics_df)
        )
        assert_matches_sql(
            metrics_df.drop("input_bytes", "seconds"),
            cleaning_sql.RUN_COUNTS,
            input_dir,
        )

    on_all_tables(check)
