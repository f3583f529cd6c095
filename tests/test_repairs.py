"""Test repair workflows against hand-computed results. All addresses and phone numbers are synthetic."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from datetime import date
from itertools import permutations

import pytest

from tablewash.frames import create_local_dataframe
from tablewash.jobs import cleaning, masking
from tablewash.jobs.locations import repair_and_log
from tablewash.jobs.rules import suggest_rules_for_rare_cases
from tablewash.operators.fixes.locations import LocationColumns
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import Rule, make_rule
from tablewash.queries import repairs
from tablewash.queries.tables import MEASURES, load_table
from tablewash.sources.rule_store import load_rules, save_rules
from tests import plain_rules
from tests.helpers import NAN, assert_rows_equal, collect_by_key, collect_records


def test_discovered_repairs_are_reviewed_and_applied(spark, data_dir):
    df = load_table(spark, data_dir, "trips")
    trips = collect_records(df)
    time_columns = ["start_time", "end_time", "received_at"]
    candidates = [
        make_rule("column_order", *pair, action="drop")
        for pair in permutations(time_columns, 2)
    ]
    column_types = {}
    for measure in MEASURES:
        values = sorted(
            trip[measure]
            for trip in trips
            if trip[measure] is not None and math.isfinite(trip[measure])
        )
        q1, q2, q3 = (values[math.ceil(k * len(values) / 4) - 1] for k in (1, 2, 3))
        lo = math.floor(q1 - 3 * (q3 - q1))
        hi = math.ceil(q3 + 3 * (q3 - q1))
        column_types[measure] = type(q2)
        candidates += [
            make_rule("non_negative", measure, action="abs"),
            make_rule("range", measure, lo=lo, hi=hi, action="clip"),
            make_rule("not_null", measure, action="fill", fill_value=str(q2)),
        ]

    statuses = {
        "pickup_lat": "rejected",
        "pickup_lon": "rejected",
        "odometer_km": "proposed",
    }
    edits = {
        ("range", "passenger_count"): {"lo": 1, "hi": 6},
        ("not_null", "distance_km"): {"action": "drop", "fill_value": None},
    }
    reviewed_rules = []
    for priority, rule in enumerate(candidates):
        if 20 * len(plain_rules.get_violating_row_ids(rule, trips)) <= len(
            plain_rules.get_applicable_rows(rule, trips)
        ):
            column = rule.column_names[0]
            edit = edits.get((rule.kind, column), {})
            reviewed_rules.append(
                replace(
                    rule,
                    priority=priority,
                    status=statuses.get(column, "accepted"),
                    **edit,
                )
            )
    cleaned_rows = plain_rules.clean(
        [rule for rule in reviewed_rules if rule.status == "accepted"],
        trips,
        column_types,
    )

    expected = []
    for rule in reviewed_rules:
        n_before, n_after = (
            len(plain_rules.get_violating_row_ids(rule, rows))
            for rows in (trips, cleaned_rows)
        )
        numeric_params = (
            None if value is None else float(value)
            for value in (rule.lo, rule.hi, rule.fill_value)
        )
        rule_fields = (
            rule.kind,
            ",".join(rule.column_names),
            rule.action,
            *numeric_params,
            rule.status,
        )
        expected.append(
            (
                *rule_fields,
                n_before,
                n_after,
                100 * (n_before - n_after) / n_before if n_before else None,
            )
        )
    assert_rows_equal(repairs.discover_and_clean(spark, data_dir), expected)


def test_format_rules_support_preview_logging_and_rollback(spark, any_size, tmp_path):
    input_rows = [
        (1, 7, " CASH", "3", "2024-01-02", 100.0),
        (2, 7, "cash", "4", "2024-01-02", 2.0),
        (3, 8, "Ünï\t", "09", "01/03/2024", NAN),
        (4, None, None, "five", None, 6.0),
    ]
    schema = "id int, trip int, pay string, stars string, day string, x double"
    create_local_dataframe(spark, input_rows, schema).write.parquet(
        path := str(tmp_path / "in")
    )
    base_rules = [
        Rule("dedupe", "unique", ["trip"], action="keep_latest"),
        Rule("tidy", "label", ["pay"], action="tidy"),
        Rule("typed", "type", ["stars"], data_type="int", action="convert"),
        Rule("capped", "range", ["stars"], hi=5, action="clip"),
        Rule("dated", "type", ["day"], data_type="date", action="convert"),
        Rule("median", "not_null", ["x"], action="fill_median"),
    ]
    rules = [
        replace(rule, priority=priority, status="accepted")
        for priority, rule in enumerate(base_rules)
    ]
    save_rules(
        spark,
        [*rules, Rule("unseen", "not_null", ["pay"], action="drop")],
        str(tmp_path / "rules.yaml"),
    )
    assert set(CleaningPlan(spark.read.parquet(path), rules).skipped) == {
        "dedupe",
        "median",
    }
    preview_df = cleaning.preview_dataset(spark, path, rules, "id").select(
        "id", "dropped", "stars_before", "stars_after"
    )
    assert_rows_equal(
        preview_df,
        [(1, True, "3", None), (3, False, "09", 5), (4, False, "five", None)],
    )

    run = cleaning.clean_dataset(
        spark, path, str(tmp_path / "rules.yaml"), str(tmp_path / "out"), "id"
    )
    expected = [
        (2, 7, "cash", 4, date(2024, 1, 2), 2.0),
        (3, 8, "ünï", 5, date(2024, 1, 3), 2.0),
        (4, *[None] * 4, 6.0),
    ]
    assert_rows_equal(run.clean, expected)
    steps = json.loads((tmp_path / "out" / run.run_id / "log.json").read_text())[
        "steps"
    ]
    counts = [
        (step["rows_changed"], step["rows_dropped"], step["values_unconverted"])
        for step in steps
    ]
    assert counts == [(0, 1, 0), (1, 0, 0), (2, 0, 1), (1, 0, 0), (1, 0, 0), (1, 0, 0)]
    changes_df = (
        cleaning.write_change_log(run, "id")
        .where("step IN (1, 3)")
        .select("id", "op", "old_text", "new_text")
    )
    assert_rows_equal(
        changes_df,
        [
            (1, "delete", None, None),
            (3, "update", "09", "9"),
            (4, "update", "five", None),
        ],
    )

    assert_rows_equal(
        cleaning.roll_back(spark, run.folder, str(tmp_path / "back")).drop("restored"),
        input_rows,
    )
    revised_df = cleaning.roll_back_rules(
        spark, run.folder, ["dedupe"], str(tmp_path / "revised")
    )
    expected_effects = [
        (1, 100.0, "returned"),
        (2, 2.0, "same"),
        (3, 6.0, "revised"),
        (4, 6.0, "same"),
    ]
    assert_rows_equal(revised_df.select("id", "x", "effect"), expected_effects)


def test_location_repair_is_idempotent_and_logs_every_change(spark, tmp_path):
    bounding_boxes = [
        (2, "inner", 10.0, 11.0, 20.0, 21.0),
        (5, "outer", 5.0, 15.0, 15.0, 25.0),
    ]
    bounds_ddl = "min_lat double, max_lat double, min_lon double, max_lon double"
    zones_df = create_local_dataframe(
        spark, bounding_boxes, f"zone_id bigint, zone_name string, {bounds_ddl}"
    )
    cases = {
        (1, 11.0, 20.0, 5, "outer"): (1, 11.0, 20.0, 5, "outer", "kept", "kept"),
        (2, 21.0, 10.0, 99, "?"): (2, 10.0, 21.0, 2, "inner", "swapped", "located"),
        (3, 0.0, 180.0, None, "?"): (3, 0.0, 180.0, None, None, "off_map", "unknown"),
        (4, 0.0, 0.0, 2, "inner"): (4, None, None, 2, "inner", "cleared", "kept"),
        (5, NAN, None, None, None): (5, None, None, None, None, "cleared", "unknown"),
    }
    df = create_local_dataframe(
        spark, cases, "id int, lat double, lon double, zone bigint, name string"
    )
    columns = LocationColumns(*df.columns[1:])
    repaired_df = repair_and_log(df, zones_df, columns, "id", str(tmp_path / "once"))
    assert_rows_equal(repaired_df, cases.values())
    changes_df = spark.read.parquet(str(tmp_path / "once/changes"))
    assert changes_df.count() == 8
    assert_rows_equal(
        changes_df.where("id IN (3, 5)"),
        [(3, "name", "?", None), (5, "lat", "NaN", None)],
    )
    repair_and_log(
        repaired_df.select(*df.columns),
        zones_df,
        columns,
        "id",
        str(tmp_path / "twice"),
    )
    assert spark.read.parquet(str(tmp_path / "twice/changes")).isEmpty()


def test_masking_reports_counts_and_fails_without_leaking_pii(
    spark, tmp_path, monkeypatch
):
    cases = {
        "a@b.example or 9990001234@c.example": ("[EMAIL] or [EMAIL]", 2, 0),
        "+(999) 000-1234, 999000123 and 9990001234567890": (
            "+[PHONE], 999000123 and 9990001234567890",
            0,
            1,
        ),
        None: (None, 0, 0),
    }
    df = create_local_dataframe(spark, zip(cases), "note string")
    assert_rows_equal(
        masking.mask_and_export(df, ["note"], str(tmp_path / "ok")), cases.values()
    )
    assert json.loads((tmp_path / "ok/report.json").read_text()) == {
        "note": {"n_emails": 2, "n_phones": 1}
    }
    monkeypatch.setitem(
        masking._MASKING_PASSES, "n_phones", (masking.count_phones, str)
    )
    with pytest.raises(
        ValueError, match=r"^identifiers are left in \['note'\] of [^ ]+$"
    ):
        masking.mask_and_export(df, ["note"], str(tmp_path / "faulty"))


def test_prompts_include_rare_cases_and_only_safe_responses_are_evaluated(
    spark, tmp_path
):
    df = spark.range(1000).selectExpr(
        "IF(id = 0, 'crad', 'card') AS pay",
        "IF(id < 60, repeat('x', 200 - id), 'k1') AS code",
        "string(NULL) AS blank",
    )
    responses = {
        "values": '{"kind": "allowed_values", "values": ["card", "k1"]}',
        "pattern": '{"kind": "pattern", "pattern": "[a-z]+"}',
        "recursing": '{"kind": "pattern", "pattern": "(x|xx)*y"}',
        "unbalanced": '{"kind": "pattern", "pattern": "a)(b"}',
        "prose": "Happy to help!",
    }
    models = {
        name: lambda _, response=response: response
        for name, response in responses.items()
    }
    actual = collect_by_key(
        suggest_rules_for_rare_cases(df, models, str(tmp_path)),
        "column_name",
        "model_name",
    )
    assert [actual["code", name]["n_violations"] for name in responses] == [
        60,
        940,
        None,
        None,
        None,
    ]
    pay, code, blank = (actual[column, "values"] for column in df.columns)
    counts = [
        (row["n_present"], row["n_classes"], row["n_rare"])
        for row in (pay, code, blank)
    ]
    assert counts == [(1000, 2, 1), (1000, 61, 60), (0, 0, 0)]
    assert '1x "crad"' in pay["prompt"] and json.loads(pay["parameter"]) == [
        "card",
        "k1",
    ]
    assert (
        '940x "k1"' in code["prompt"]
        and code["prompt"].count(f'1x "{"x" * 100}..."') == 49
    )
    saved_rules = load_rules(spark, str(tmp_path / "proposed_rules.yaml"))
    assert [(rule.status, rule.action) for rule in saved_rules] == [
        ("proposed", "flag")
    ] * 6
