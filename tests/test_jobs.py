"""Tests for job outputs, failure recovery and idempotency."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from tablewash.frames import create_local_dataframe
from tablewash.jobs import cleaning, customers, profiling
from tablewash.jobs.csv_workflow import clean_csv_folder
from tablewash.jobs.feeds import MergeTarget
from tablewash.jobs.rules import quarantine_dataset, record_decisions
from tablewash.jobs.trips import prepare_trips
from tablewash.operators.audit import StepCounts
from tablewash.operators.evolution import SchemaChanges, compare_schemas
from tablewash.plans.rules import Rule
from tablewash.queries import change, change_sql
from tablewash.queries.tables import load_table, load_stored_rules
from tablewash.sources import files
from tablewash.sources.csv_text import CsvFormat
from tablewash.sources.rule_store import load_rules
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    settings,
)

RULES = [
    Rule("sign", "non_negative", ["n"], action="abs", priority=1, status="accepted"),
    Rule("given", "not_null", ["n"], action="drop", priority=2, status="accepted"),
    Rule("cap", "range", ["n"], hi=5, action="clip", priority=3),
    Rule("stale", "not_null", ["gone"], status="accepted"),
]


@pytest.fixture
def table(spark):
    return create_local_dataframe(
        spark, [(1, 1), (2, -9), (3, None)], "id bigint, n int"
    )


@pytest.fixture
def decisions(spark):
    schema = (
        "decision_id bigint, rule_id string, decision string, "
        "lo decimal, hi decimal, fill_value string, decided_at timestamp_ntz"
    )
    return create_local_dataframe(
        spark,
        [(7, "cap", "edit", None, Decimal(4), None, datetime(2024, 1, 1))],
        schema,
    )


def read_json(path: Path):
    return json.loads(path.read_text())


def test_run_logs_steps_decisions_and_skipped_rules(table, decisions, tmp_path):
    run = cleaning.clean_with_approved_rules(table, RULES, decisions, str(tmp_path))
    assert_rows_equal(run.clean, [(1, 1), (2, 4)])
    log = read_json(tmp_path / "run/log.json")
    steps = [
        (
            step["rule_id"],
            step["rows_changed"],
            step["rows_dropped"],
            step["decision_id"],
        )
        for step in log["steps"]
    ]
    assert steps == [("sign", 1, 0, None), ("given", 0, 1, None), ("cap", 1, 0, 7)]
    assert log["skipped"] == {"stale": "unknown column 'gone'"} and log["seconds"] > 0
    with pytest.raises(FileExistsError):
        cleaning.clean_table(table, RULES, run.folder)
    with pytest.raises(ValueError, match="cannot be reversed"):
        cleaning.roll_back(table.sparkSession, run.folder, str(tmp_path / "back"))


def test_task_retries_do_not_duplicate_rows_or_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            yield batch

    source_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN 1 END AS n"
    )
    run = cleaning.clean_table(
        source_df.mapInArrow(fail_on_first_attempt, source_df.schema),
        RULES,
        str(tmp_path / "run"),
        row_key="id",
    )
    assert run.counts[:3] == (100_000, 50_000, 25_000)
    assert_rows_equal(
        cleaning.roll_back(spark, run.folder, str(tmp_path / "back")).drop("restored"),
        source_df,
    )


def test_undo_log_contains_only_affected_rows_and_is_written_first(
    spark, table, tmp_path, monkeypatch
):
    original_export = cleaning.export_parquet

    def fail_on_second_write(*args):
        if (tmp_path / "undo").exists() or (tmp_path / "clean").exists():
            raise InterruptedError
        return original_export(*args)

    monkeypatch.setattr(cleaning, "export_parquet", fail_on_second_write)
    with pytest.raises(InterruptedError):
        cleaning.clean_table(table, RULES, str(tmp_path), row_key="id")
    assert not (tmp_path / "clean").exists()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "undo")),
        [(2, -9, "update"), (3, None, "delete")],
    )


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_reversible_run_rejects_duplicate_or_null_row_keys(spark, tmp_path, keys):
    df = create_local_dataframe(
        spark, zip(keys, (1, -1), strict=True), "id bigint, n int"
    )
    with pytest.raises(ValueError, match="does not identify"):
        cleaning.clean_table(df, RULES, str(tmp_path), row_key="id")
    assert not (tmp_path / "clean").exists()


def test_rollback_does_not_shuffle_unchanged_rows(spark, table, tmp_path, monkeypatch):
    run = cleaning.clean_table(table, RULES, str(tmp_path / "run"), row_key="id")
    monkeypatch.setattr(cleaning, "export_parquet", lambda df, path: df)
    with settings(spark, LARGE_TABLE_CONF):
        for _ in range(2):
            restored_df = cleaning.roll_back(spark, run.folder, "unused")
            assert "Exchange" not in get_executed_plan(
                restored_df
            ) and "Join" not in get_executed_plan(restored_df)
            assert_rows_equal(restored_df.drop("restored"), table)
        plan = get_executed_plan(
            cleaning.roll_back_rules(spark, run.folder, ["sign"], str(tmp_path / "out"))
        )
    unshuffled_plan, shuffled_plan = plan.split("Exchange", 1)
    assert (
        "NOT changed_by_run" in unshuffled_plan
        and "NOT changed_by_run" not in shuffled_plan
    )


def test_dry_run_sample_is_independent_of_partitioning(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "int(id % 50 - 1) AS n")
    for name, input_df in (("as_read", df), ("shuffled", df.repartition(7))):
        assert (
            cleaning.dry_run_rules(
                input_df, RULES[:1], str(tmp_path / name), fraction=0.05
            )
            == []
        )
    assert read_json(tmp_path / "as_read") == read_json(tmp_path / "shuffled")
    assert read_json(tmp_path / "as_read")[0]["n_sampled"] == pytest.approx(
        1000, rel=0.1
    )


def test_rule_rollback_is_logged(spark, table, tmp_path):
    run = cleaning.clean_table(table, RULES, str(tmp_path / "run"), row_key="id")
    revised_df = cleaning.roll_back_rules(
        spark, run.folder, ["given", "never_ran"], str(tmp_path / "out")
    )
    assert_rows_equal(
        revised_df, [(1, 1, "same"), (2, 9, "same"), (3, None, "returned")]
    )
    expected = {
        "run_id": run.run_id,
        "withdrawn": ["given"],
        "remaining": ["sign"],
        "ignored": ["never_ran"],
    }
    assert read_json(tmp_path / "out/withdrawal.json") == expected


def test_append_audit_preserves_history_and_is_idempotent(spark, tmp_path):
    for run_id in ("monday", "tuesday", "monday"):
        cleaning.append_audit(
            spark, str(tmp_path), run_id, [StepCounts(1, "sign", "abs", 3, 1, 1, 0)]
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("run_id", "step"),
        [("monday", 1), ("tuesday", 1)],
    )


def test_union_of_passing_and_quarantined_rows_equals_input(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "in"))
    quarantined_df = quarantine_dataset(
        spark, str(tmp_path / "in"), RULES, str(tmp_path / "out")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/passing")).union(
            quarantined_df.select(*table.columns)
        ),
        table,
    )


def test_record_decisions_writes_yaml_and_json_and_is_idempotent(
    spark, small_dir, tmp_path
):
    decisions_df = load_table(spark, small_dir, "rule_decisions")
    rules_df = record_decisions(
        load_table(spark, small_dir, "quality_rules"),
        decisions_df,
        str(tmp_path / "once"),
    )
    assert_rows_equal(
        record_decisions(
            rules_df, decisions_df.union(decisions_df), str(tmp_path / "twice")
        ),
        rules_df,
    )
    saved = [
        load_rules(spark, str(tmp_path / f"once/accepted_rules.{extension}"))
        for extension in ("yaml", "json")
    ]
    assert (
        saved[0] == saved[1]
        and len(saved[0]) == rules_df.where("status = 'accepted'").count()
    )
    assert read_json(tmp_path / "once/report.json") == {
        "unknown_rule_ids": ["night_fee"]
    }


def test_csv_workflow_writes_all_artifacts(spark, table, decisions, tmp_path):
    # Synthetic records; the last two are deliberately corrupt.
    (tmp_path / "in.csv").write_text("id,n\n1,1\n2,-9\n3,two\n4\n")
    args = (spark, str(tmp_path / "in.csv"), CsvFormat(table.schema), RULES, decisions)
    comparison_df = clean_csv_folder(*args, str(tmp_path / "out"))
    assert_rows_equal(
        comparison_df,
        [
            ("id", 3, 2, 0, 0, 0, 1.0, 3.0, 1.0, 2.0),
            ("n", 3, 2, 1, 0, 1, -9.0, 1.0, 1.0, 4.0),
        ],
    )
    report = read_json(tmp_path / "out/report.json")
    assert (
        report["n_malformed"] == 1
        and report["anomalies_removed"][0]["pct_removed"] == 100
    )
    assert [
        read_json(tmp_path / f"out/profile_{stage}/n.json")["n_missing"]
        for stage in ("before", "after")
    ] == [1, 0]
    assert len(load_rules(spark, str(tmp_path / "out/confirmed_rules.yaml"))) == 3
    with pytest.raises(ValueError, match="nothing was cleaned"):
        clean_csv_folder(*args, str(tmp_path / "strict"), stop_on_failed_trial=True)
    assert not (tmp_path / "strict/run").exists()

    profiling.profile_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "types"))
    assert read_json(tmp_path / "types/report.json")["n_malformed"] == 1
    assert read_json(tmp_path / "types/columns/id.json")["inferred_type"] == "bigint"


def test_standardize_reports_values_set_to_null(spark, tmp_path):
    # Synthetic contacts.
    people_df = create_local_dataframe(
        spark,
        [(" A@B.example", " "), ("none", "x"), (None, None)],
        "mail string, name string",
    )
    standardized_df = customers.standardize(
        people_df, {"mail": "email", "name": "text"}, str(tmp_path)
    )
    assert_rows_equal(
        standardized_df, [("a@b.example", None), (None, "x"), (None, None)]
    )
    assert read_json(tmp_path / "report.json") == {
        "became_null": {"mail": 1, "name": 1}
    }


def test_prepare_trips_keeps_undated_rows_and_logs_stage_counts(
    spark, odd_dir, tmp_path
):
    trips_df = load_table(spark, odd_dir, "trips")
    prepared_df = prepare_trips(
        trips_df,
        load_table(spark, odd_dir, "zones"),
        load_stored_rules(spark, odd_dir),
        str(tmp_path),
    )
    assert {"trip_month=2024-01", "trip_month=unknown"} <= {
        path.name for path in (tmp_path / "trips").iterdir()
    }
    assert len(list((tmp_path / "trips/trip_month=2024-01").glob("*.parquet"))) == 1
    counts = list(read_json(tmp_path / "log.json")["rows_after"].values())
    assert counts == sorted(counts, reverse=True) and (counts[0], counts[-1]) == (
        trips_df.count(),
        prepared_df.count(),
    )


def test_merge_handles_arbitrary_batches_and_recovers_from_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    v1_df = load_table(spark, small_dir, "trips")
    v2_df = load_table(spark, small_dir, "trips_v2")
    assert compare_schemas(v1_df.schema, v2_df.schema) == SchemaChanges(
        ["surge"], ["tip"], {"passenger_count": ("int", "string")}
    )
    target = MergeTarget(spark, str(tmp_path), change.TRIP_MERGE, rows_per_range=200)
    target.merge(v1_df, "trips", "initial")
    snapshot_df = target.read()

    def fail_rename(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", fail_rename)
        target.merge(v2_df, "trips_v2", "stopped")
    assert_rows_equal(target.read(), snapshot_df)

    for remainder in (1, 0, 1):
        target.merge(
            v2_df.where(f"row_id % 2 = {remainder}"), "trips_v2", f"piece {remainder}"
        )
    assert_matches_sql(target.read().drop("row_id"), change_sql.MERGED_TRIPS, small_dir)
    assert_rows_equal(target.quarantined("initial"), v1_df.where("trip_id IS NULL"))


def test_merge_accepts_old_schema_after_new_and_small_batch_rewrites_one_range(
    spark, odd_dir, tmp_path
):
    v1_df = load_table(spark, odd_dir, "trips")
    v2_df = load_table(spark, odd_dir, "trips_v2")
    target = MergeTarget(spark, str(tmp_path), change.TRIP_MERGE, rows_per_range=30)
    with pytest.raises(ValueError, match="not the next"):
        target.merge(v2_df, "trips_v2", "too early")
    target.merge(v1_df.where("row_id % 2 = 0"), "trips", "first half")
    target.merge(v2_df, "trips_v2", "corrections")
    target.merge(v1_df.where("row_id % 2 != 0"), "trips", "second half")
    files_before = set(target.read().inputFiles())
    target.merge(
        v1_df.where("trip_id IS NOT NULL").orderBy("row_id").limit(1),
        "trips",
        "one resend",
    )
    assert (
        len(files_before) > 3
        and len(set(target.read().inputFiles()) - files_before) == 1
    )
    assert_matches_sql(target.read().drop("row_id"), change_sql.MERGED_TRIPS, odd_dir)
