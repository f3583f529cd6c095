"""Tests for validation templates and their bindings."""

from __future__ import annotations

import re

import pytest

from tablewash.frames import create_local_dataframe
from tablewash.operators.skew import MIN_PARTITION_ROWS_CONF
from tablewash.templates.engine import (
    Binding,
    load_built_in_template,
    parse_template,
    run_template,
    with_failed_checks,
)
from tests.helpers import (
    LARGE_TABLE_CONF,
    INF,
    NAN,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    settings,
)

TEMPLATE = """
name: readings
roles: [sensor, reading]
parameters: {limit: null}
checks:
  - {name: bounded, holds: reading <= limit}
  - {name: once, unique: [sensor]}
"""
ROLES = {"sensor": "a.b", "reading": "x"}
ORDER_LINE_BINDING = Binding(
    {
        "order_id": "k",
        "line_number": "n",
        "quantity": "q",
        "discount": "d",
        "shipped": "s",
    },
    lookup_roles={"order_id": "id", "ordered": "day"},
)


@pytest.fixture
def table(spark):
    return create_local_dataframe(
        spark, [(1, 1.0), (1, NAN), (None, INF), (None, None)], "`a.b` int, x double"
    )


def test_checks_skip_missing_values(table):
    report_df = run_template(
        parse_template(TEMPLATE), Binding(ROLES, {"limit": 1.5}), table
    )
    assert_rows_equal(report_df, [("bounded", 4, 2, 1), ("once", 4, 2, 2)])


@pytest.mark.parametrize(
    ("binding", "message"),
    [
        (Binding({"sensor": "a.b"}, {"limit": 1}), "misses the roles"),
        (Binding(ROLES | {"other": "x"}, {"limit": 1}), "unknown roles"),
        (Binding(ROLES | {"reading": "X"}, {"limit": 1}), "unknown columns"),
        (Binding(ROLES), "misses the parameters"),
        (Binding(ROLES, {"limit": 1, "limt": 2}), "unknown parameters"),
    ],
)
def test_rejects_invalid_bindings(table, binding, message):
    with pytest.raises(ValueError, match=message):
        run_template(parse_template(TEMPLATE), binding, table)


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("roles: [sensor, reading]", ""),
        ("holds", "hold"),
        ("[sensor]", "[nobody]"),
        ("once", "bounded"),
    ],
)
def test_rejects_invalid_templates(old, new):
    with pytest.raises(ValueError):
        parse_template(TEMPLATE.replace(old, new))


def test_raises_when_required_lookup_table_is_missing(table):
    with pytest.raises(ValueError, match="needs a lookup"):
        run_template(
            load_built_in_template("geographic"),
            Binding({"latitude": "x", "longitude": "x", "zone": "a.b"}),
            table,
        )


def test_large_lookup_join_and_uniqueness_check_share_shuffle_without_struct_packing(
    spark,
):
    lines_df = spark.range(300).selectExpr(
        "id DIV 3 AS k", "id % 2 AS n", "id + 1 AS q", "id / 300 AS d", "id + 2 AS s"
    )
    orders_df = spark.range(100).selectExpr("id", "id AS day")
    with settings(spark, LARGE_TABLE_CONF | {MIN_PARTITION_ROWS_CONF: "1000"}):
        checked_df = with_failed_checks(
            load_built_in_template("ecommerce"), ORDER_LINE_BINDING, lines_df, orders_df
        )
        plan = get_executed_plan(checked_df)
        assert_rows_equal(
            checked_df.groupBy("failed_checks").count(),
            [("", 100), ("unique_line", 200)],
        )
    assert (
        len(re.findall(r"\bExchange\b", plan))
        == len(re.findall(r"\bSort\b", plan))
        == 2
    )
    assert "struct" not in plan


def test_skewed_order_key_is_spread_across_partitions(spark):
    ids_df = spark.range(0, 4000, numPartitions=8)
    lines_df = ids_df.selectExpr(
        "IF(id % 10 = 0, id, 1) AS k", "id % 2 AS n", "1 AS q", "0 AS d", "id AS s"
    )
    orders_df = spark.range(4000).selectExpr("id", "0 AS day")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, LARGE_TABLE_CONF | shuffle_conf):
        checked_df = with_failed_checks(
            load_built_in_template("ecommerce"), ORDER_LINE_BINDING, lines_df, orders_df
        )
        failure_counts = collect_rows(
            checked_df.selectExpr("spark_partition_id() AS task", "n_failed")
            .groupBy("task")
            .sum("n_failed")
        )
    assert (
        sum(n for _, n in failure_counts) == 3600
        and max(n for _, n in failure_counts) < 1600
    )


@pytest.mark.parametrize(
    "tuning",
    [{}, LARGE_TABLE_CONF, LARGE_TABLE_CONF | {MIN_PARTITION_ROWS_CONF: "1000"}],
)
def test_skewed_missing_and_duplicate_keys_fail_same_checks_across_configs(
    spark, tuning
):
    template = parse_template("""
        name: readings
        roles: [sensor, minute, serial]
        lookup: {key: sensor}
        checks:
          - {name: known, holds: found}
          - {name: minute, unique: [minute, sensor]}
          - {name: serial, unique: [serial]}
    """)
    cases = [
        *((1.0, float(n), n, "") for n in range(10)),
        *[(1.0, 10.0, None, "minute")] * 6,
        *[(None, 1.0, None, "known"), (NAN, 1.0, None, "known")] * 5,
        *[(2.0, NAN, None, ""), (5.0, None, None, "known")] * 2,
        (1.0, None, 77, "serial"),
        (3.0, 0.0, 77, "known,minute,serial"),
        (3.0, -0.0, 78, "known,minute"),
        (4.0, 1.0, 79, ""),
    ]
    expected = [(n, *case) for n, case in enumerate(cases)]
    df = create_local_dataframe(
        spark,
        [row[:-1] for row in expected],
        "n int, `a.b` double, x double, found int",
    )
    sensors_df = create_local_dataframe(
        spark, [(1.0,), (2.0,), (4.0,), (4.0,), (NAN,), (None,)], "id double"
    )
    binding = Binding(
        {"sensor": "a.b", "minute": "x", "serial": "found"},
        lookup_roles={"sensor": "id"},
    )
    with settings(spark, tuning):
        assert_rows_equal(
            with_failed_checks(template, binding, df, sensors_df).drop("n_failed"),
            [*expected, expected[-1]],
        )
