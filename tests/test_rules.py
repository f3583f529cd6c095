"""Test rule usability and compare random rule sets with a pure Python reference implementation."""

from __future__ import annotations

import random
import time
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tablewash.frames import create_local_dataframe
from tablewash.operators import audit, undo
from tablewash.operators.fixes.values import fix_abs, fix_clip, fix_fill
from tablewash.operators.validation import RuleStats, collect_rule_stats, validate
from tablewash.plans.cleaning import CleaningPlan, apply_rules
from tablewash.plans.rules import Rule, make_rule
from tablewash.plans.usability import get_unusable_reason
from tests import plain_rules
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    get_executed_plan,
    collect_records,
    collect_rows,
)

SCHEMA = (
    "row_id bigint, n int, x double, a decimal(6,2), b decimal(6,2), `c.d` decimal(6,2), "
    "s string, t timestamp_ntz, u timestamp_ntz"
)
_AMOUNTS = [None, *map(Decimal, ["-2.00", "0.00", "1.00", "2.00", "3.50"])]
_TIMES = [None, datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)]
VALUES_BY_COLUMN = {
    "n": [None, -3, 0, 1, 2, 9],
    "x": [None, NAN, INF, -INF, -0.5, 0.1, 2.0],
    **dict.fromkeys(["a", "b", "c.d"], _AMOUNTS),
    "s": [None, "", "ok", "OK", "ok\n", "it's"],
    **dict.fromkeys("tu", _TIMES),
}
TYPES = (
    {"n": int, "x": float, "s": str}
    | dict.fromkeys(["a", "b", "c.d"], Decimal)
    | dict.fromkeys("tu", datetime.fromisoformat)
)


def random_rules(rng: random.Random, schema: StructType, n_rules: int) -> list[Rule]:
    templates = [
        *(make_rule("not_null", column) for column in VALUES_BY_COLUMN),
        *(
            make_rule(kind, column)
            for kind in ("non_negative", "range", "range")
            for column in ("n", "x", "a", "c.d")
        ),
        *(make_rule("column_order", *pair) for pair in ("tu", "tu", "ut")),
        make_rule("sum", "a", "b", "c.d"),
        make_rule("pattern", "s", pattern="o.|"),
        make_rule("allowed_values", "s", allowed_values=["it's", "ok"]),
        make_rule("unique", "n", "s", "x"),
        make_rule("monotonic", "x", "s", "t"),
    ]
    rules = []
    for i, template in enumerate(rng.choices(templates, k=n_rules)):
        while len(rules) == i:
            rule = replace(
                template,
                rule_id=f"r{i}",
                lo=rng.choice([None, -1, 0.1, 1]),
                hi=rng.choice([None, 1.005, 2, 10**12]),
                action=rng.choices(
                    ["flag", "drop", "set_null", "fill", "abs", "clip", "swap"],
                    [1, 1, 2, 12, 5, 9, 5],
                )[0],
                fill_value=rng.choice(["1", "-2.5", "2024-01-02 00:00:00"]),
                priority=rng.randrange(4),
                status="accepted",
            )
            if get_unusable_reason(rule, schema) is None:
                rules.append(rule)
    return rules


@pytest.fixture(params=range(4))
def case(request, spark):
    rng = random.Random(request.param)
    input_rows = [
        {"row_id": i}
        | {column: rng.choice(values) for column, values in VALUES_BY_COLUMN.items()}
        for i in range(300)
    ]
    df = create_local_dataframe(
        spark, [row.values() for row in input_rows], SCHEMA
    ).repartition(3)
    return df, input_rows, random_rules(rng, df.schema, 16)


def as_tuples(records):
    return [tuple(row.values()) for row in records]


def test_validation_matches_python_reference(case):
    df, input_rows, rules = case
    assert collect_rule_stats(df, rules, "row_id") == {
        rule.rule_id: RuleStats(
            300,
            len(plain_rules.get_applicable_rows(rule, input_rows)),
            len(plain_rules.get_violating_row_ids(rule, input_rows)),
        )
        for rule in rules
    }


def test_cleaned_rows_and_step_counts_match_python_reference(case):
    df, input_rows, rules = case
    plan = CleaningPlan(df, rules)
    expected, rows_before = [], input_rows
    for step, rule in enumerate(plan.rules, start=1):
        rows_after = plain_rules.clean([rule], rows_before, TYPES)
        n_changed = len(set(as_tuples(rows_after)) - set(as_tuples(rows_before)))
        n_violations = len(plain_rules.get_violating_row_ids(rule, rows_before))
        expected.append(
            (
                step,
                rule.rule_id,
                rule.action,
                len(rows_before),
                n_violations,
                n_changed,
                len(rows_before) - len(rows_after),
            )
        )
        rows_before = rows_after
    assert_rows_equal(
        plan.cleaned(), as_tuples(plain_rules.clean(rules, input_rows, TYPES))
    )
    assert audit.count_steps(plan, "row_id") == expected
    logged_changes = {
        (entry["step"], entry["row_id"])
        for entry in collect_records(audit.build_change_log(plan, "row_id"))
    }
    assert len(logged_changes) == sum(
        n_changed + n_dropped for *_, n_changed, n_dropped in expected
    )


def test_undo_restores_input_and_rolls_back_individual_rules(case):
    df, input_rows, rules = case
    plan = CleaningPlan(df, rules)
    log_df = undo.build_undo_log(plan, "row_id")
    restored_df = undo.restore(undo.clean_with_change_flag(plan), log_df).drop(
        "restored"
    )
    assert_rows_equal(restored_df, df)
    revised_df = undo.withdraw(
        undo.clean_with_change_flag(plan),
        log_df,
        rules,
        [rule.rule_id for rule in rules[::2]],
        "row_id",
    )
    assert_rows_equal(
        revised_df.drop("effect"),
        as_tuples(plain_rules.clean(rules[1::2], input_rows, TYPES)),
    )


@pytest.mark.parametrize(
    ("rule", "reason"),
    [
        (make_rule("sentiment", "s"), "unknown kind"),
        (make_rule("not_null", "N"), "unknown column"),
        (make_rule("not_null", "n", "x"), "needs one column"),
        (make_rule("unique"), "at least one column"),
        (make_rule("non_negative", "s"), "needs one number"),
        (make_rule("sum", "a", "b", "x"), "three decimals"),
        (make_rule("unique", "n", action="drop"), "does not allow"),
        (make_rule("range", "n"), "finite bounds"),
        (make_rule("range", "n", lo=2, hi=1), "lo exceeds hi"),
        (make_rule("range", "n", lo=0.5, action="clip"), "not a value of type int"),
        (
            make_rule("range", "a", hi=10_000, action="clip"),
            "not a value of type decimal",
        ),
        (
            make_rule("not_null", "n", action="fill", fill_value="1.8"),
            "not a value of type int",
        ),
        (make_rule("not_null", "s", action="fill"), "fill value None"),
        (make_rule("pattern", "s", pattern="a)(b"), "valid regular expression"),
        (
            make_rule("pattern", "s", pattern="(?P<python>only)"),
            "valid regular expression",
        ),
        (make_rule("allowed_values", "s", allowed_values=[]), "list of values"),
    ],
)
def test_unusable_rules_report_reason(spark, rule, reason):
    assert reason in get_unusable_reason(rule, StructType.fromDDL(SCHEMA))


def test_nested_columns_can_be_checked_but_not_filled(spark):
    schema = StructType.fromDDL("tags array<string>")
    assert (
        get_unusable_reason(make_rule("not_null", "tags", action="drop"), schema)
        is None
    )
    assert "not a value" in get_unusable_reason(
        make_rule("not_null", "tags", action="fill", fill_value="x"), schema
    )


def test_only_accepted_rules_run(spark):
    df = create_local_dataframe(spark, [(1, -1)], "row_id bigint, n int")
    inactive_rules = [
        make_rule("non_negative", "n", action="drop", status=status)
        for status in ("proposed", "rejected")
    ]
    plan = CleaningPlan(df, inactive_rules)
    assert_rows_equal(plan.cleaned(), df)
    assert (
        collect_rows(audit.build_change_log(plan, "row_id"))
        == collect_rows(audit.build_lineage(plan, "row_id"))
        == []
    )
    assert (
        collect_rows(audit.preview(plan, "row_id", ["n"]))
        == collect_rows(validate(df, []))
        == []
    )


def test_fixes_preserve_missing_values_and_never_overflow(spark):
    df = create_local_dataframe(
        spark, [(NAN, -(2**31)), (None, -4), (INF, None)], "x double, n int"
    )
    assert_rows_equal(
        fix_abs(fix_clip(df, "x", 1, 6), "n"), [(NAN, None), (None, 4), (6.0, None)]
    )
    with pytest.raises(ValueError, match="not a value of type int"):
        fix_fill(df, "n", 2.7)


def test_undo_log_rejects_plan_that_modifies_row_key(spark):
    plan = CleaningPlan(
        spark.range(3),
        [make_rule("range", "id", hi=1, action="clip", status="accepted")],
    )
    with pytest.raises(ValueError, match="no rule edits"):
        undo.build_undo_log(plan, "id")


def test_long_rule_chain_on_one_column_plans_quickly_without_shuffle(spark):
    clip_rules = [
        Rule(
            f"r{i}",
            "range",
            ["id"],
            hi=100 - i,
            action="clip",
            priority=i,
            status="accepted",
        )
        for i in range(40)
    ]
    drop_rule = Rule(
        "last", "range", ["id"], lo=60, action="drop", priority=99, status="accepted"
    )
    start_time = time.perf_counter()
    cleaned_df = apply_rules(spark.range(200), [*clip_rules, drop_rule])
    assert_rows_equal(cleaned_df, [(60,)] + [(61,)] * 139)
    assert "Exchange" not in get_executed_plan(cleaned_df)
    assert time.perf_counter() - start_time < 60
