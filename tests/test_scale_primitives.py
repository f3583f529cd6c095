"""Test salted joins, chunked windows and exact ranks for correctness and skew handling."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from itertools import accumulate
from unittest.mock import MagicMock

import pytest

from tablewash import workspace
from tablewash.frames import collect_small, create_local_dataframe
from tablewash.operators.ranks import rank_at, values_at_ranks
from tablewash.operators.sequences import with_preceding_sum, with_previous
from tablewash.operators.skew import lookup_join, measure_size
from tablewash.overlap import run_concurrently
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_executed_plan,
    settings,
)

# Use a fixed partition count so each task's fraction of the rows can be measured from the result.
MANY_PARTITIONS_CONF = LARGE_TABLE_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df, column: str) -> float:
    sizes_df = (
        df.selectExpr("spark_partition_id() AS task", column)
        .groupBy("task")
        .agg({"*": "count", column: "max"})
    )
    counts = [row["count(1)"] for row in sizes_df.collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS k"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, any_size, skewed, how):
    lookup_df = spark.range(1, 9000, 2).selectExpr("id AS k", "id * 2 AS v")
    joined_df = lookup_join(skewed, measure_size(lookup_df), ["k"], how)
    assert_rows_equal(
        joined_df, skewed.join(lookup_df, "k", how).select(*joined_df.columns)
    )


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, skewed):
    wide_df = spark.range(40).selectExpr("id AS k", "repeat('x', 1000000) AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(skewed, measure_size(wide_df), ["k"])
        )
        assert "SortMergeJoin" not in get_executed_plan(
            lookup_join(skewed, measure_size(wide_df.limit(2)), ["k"])
        )


def test_hot_and_null_keys_are_distributed_across_partitions(spark, skewed):
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = lookup_join(
            skewed,
            measure_size(spark.range(9000).selectExpr("id AS k", "id AS v")),
            ["k"],
        )
        assert max_partition_fraction(joined_df, "v") < 0.1
        assert (
            max_partition_fraction(
                with_previous(skewed, {"before": "id"}, ["k"], ["id"]), "before"
            )
            < 0.1
        )
        assert (
            max_partition_fraction(
                with_previous(skewed, {"before": "id"}, [], ["id"]), "before"
            )
            < 0.1
        )


@pytest.mark.parametrize("by", [["g"], []])
def test_previous_value_and_preceding_sum_cross_chunk_boundaries(spark, any_size, by):
    rng = random.Random(1)
    input_rows = [
        (
            i,
            rng.choice([1, 1, 1, None, i]),
            rng.choice([None, 1, 2, 3]),
            i if rng.random() < 0.02 else None,
        )
        for i in range(1500)
    ]
    expected, last_values, running_totals = [], {}, {}
    for row in sorted(input_rows, key=lambda row: (row[2] or 0, row[0])):
        group, value = row[1] if by else None, row[3]
        expected.append((*row, last_values.get(group), running_totals.get(group, 0)))
        if value is not None:
            last_values[group], running_totals[group] = (
                value,
                running_totals.get(group, 0) + value,
            )
    df = create_local_dataframe(
        spark, input_rows, "id bigint, g bigint, t int, v bigint"
    ).repartition(4)
    lagged_df = with_previous(df, {"previous": "v"}, by, ["t", "id"])
    assert_rows_equal(
        with_preceding_sum(lagged_df, {"total": "v"}, by, ["t", "id"]), expected
    )


def test_with_previous_handles_thousands_of_chunks(spark):
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "2000"}):
        lagged_df = with_previous(
            spark.range(0, 50_000, 1, 2).selectExpr("id", "id DIV 45000 AS g"),
            {"p": "id"},
            ["g"],
            ["id"],
        )
        assert lagged_df.where("p = id - 1").count() == 49_998


@pytest.mark.parametrize(
    ("data_type", "pool"),
    [
        (
            "double",
            [1 + k * 2.0**-50 for k in range(300)]
            + [1.0001, 0.0, -0.0, 5e-324, -1.7e308, 1.7e308],
        ),
        ("bigint", [2**63 - 1 - k for k in range(200)] + [-(2**63), 0]),
        ("decimal(12,2)", [Decimal(k) / 100 + 10**9 for k in range(-150, 150)]),
    ],
    ids=["double", "bigint", "decimal"],
)
def test_ranks_are_exact_for_closely_spaced_values(spark, any_size, data_type, pool):
    rng = random.Random(2)
    groups = {
        "a": sorted(pool + rng.choices(pool, k=200)),
        None: sorted(rng.choices(pool, k=7)),
        "one": pool[:1],
    }
    df = create_local_dataframe(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        f"g string, value {data_type}",
    )
    ranks = {"least": "1", "third": rank_at(1, 3), "most": "n"}
    actual = {
        row.g: tuple(row)[1:]
        for row in values_at_ranks(df, ["g"], ranks, resolvable_rows=3).collect()
    }
    assert actual == {
        g: (len(v), v[0], v[math.ceil(len(v) / 3) - 1], v[-1])
        for g, v in groups.items()
    }


def test_ranks_treat_weights_as_frequencies(spark):
    weights = [5, 1, 1, 20, 2]
    df = create_local_dataframe(
        spark,
        [("g", float(v), w) for v, w in enumerate(weights)],
        "g string, value double, w bigint",
    )
    ranks = {f"r{rank}": str(rank) for rank in accumulate(weights)}
    assert_rows_equal(
        values_at_ranks(df, ["g"], ranks, weight="w"),
        [("g", 29, 0.0, 1.0, 2.0, 3.0, 4.0)],
    )


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_small(spark.range(11), limit=10)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert workspace.new_folder(mock_spark, "run").startswith("hdfs:///shared/run-")


def test_concurrent_actions_inherit_job_group_and_finish_before_error_is_raised(spark):
    sc, job_groups = spark.sparkContext, []
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                lambda: 1 / 0,
                lambda: job_groups.append(sc.getLocalProperty("spark.jobGroup.id")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
