"""Test that streaming jobs match batch results across restarts and replayed micro-batches."""

from __future__ import annotations

import math
from statistics import fmean, stdev

import pytest
from pyspark.errors import StreamingQueryException

from tablewash.operators.monitoring import AlertPolicy, daily_violations, sliding_alerts
from tablewash.plans.cleaning import apply_rules
from tablewash.plans.rules import filter_by_status
from tablewash.plans.usability import usable_row_rules
from tablewash.queries.tables import TRIP_VALIDITY_RULES, load_table, load_stored_rules
from tablewash.streaming import monitors
from tablewash.streaming.chunks import Feed
from tablewash.streaming.cleaning import ChunkCleaner, ChunkDeduplicator
from tablewash.streaming.monitors import UNKNOWN_GROUP, AlertMonitor, DailyMonitor
from tablewash.streaming.profile import RunningProfile
from tests.helpers import (
    assert_rows_equal,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tests.plain_rules import is_missing


@pytest.fixture
def trips(spark, odd_dir):
    return load_table(spark, odd_dir, "trips")


@pytest.fixture
def rules(spark, odd_dir):
    return load_stored_rules(spark, odd_dir)


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Stream three files, crash between the second batch's write and its checkpoint commit, then restart."""

    def run(df, job_class, *job_args):
        feed = Feed(str(tmp_path / "inbox"), df.schema, max_files_per_chunk=1)
        df.repartition(3).write.parquet(feed.path)

        class CrashingJob(job_class):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            CrashingJob(spark, feed, str(tmp_path / "job"), *job_args).catch_up()
        job = job_class(spark, feed, str(tmp_path / "job"), *job_args)
        job.catch_up()
        return job

    return run


def test_streaming_cleaning_matches_batch_result(run_with_a_crash, trips, rules):
    job = run_with_a_crash(trips, ChunkCleaner, rules)
    expected_df = apply_rules(trips, rules)
    assert_rows_equal(job.result(), expected_df)
    log = job.chunk_log()
    assert [entry["chunk"] for entry in log] == [0, 1, 2]
    assert [
        sum(entry[metric] for entry in log) for metric in ("rows_in", "rows_out")
    ] == [trips.count(), expected_df.count()]


def test_restart_rejects_changed_rules(spark, tmp_path, trips, rules):
    feed = Feed(str(tmp_path / "inbox"), trips.schema)
    assert (
        collect_rows(ChunkCleaner(spark, feed, str(tmp_path / "job"), rules).result())
        == []
    )
    with pytest.raises(ValueError, match="rules differ"):
        ChunkCleaner(spark, feed, str(tmp_path / "job"), rules[:5])


def test_removes_duplicates_across_micro_batches(
    spark, any_size, run_with_a_crash, odd_dir
):
    entries_df = load_table(spark, odd_dir, "ledger_entries")
    assert_rows_equal(
        run_with_a_crash(entries_df, ChunkDeduplicator, ["entry_id"]).result(),
        entries_df.distinct(),
    )


def test_late_duplicate_reads_only_its_key_range(spark, tmp_path):
    feed = Feed(str(tmp_path / "inbox"), spark.range(1).schema)
    job = ChunkDeduplicator(
        spark, feed, str(tmp_path / "job"), ["id"], keys_per_range=200
    )
    for batch_id in range(3):
        job.process(spark.range(1000 * batch_id, 1000 * batch_id + 1100), batch_id)
    batch_df = spark.range(3090, 3200).union(spark.range(5, 6))
    assert job.seen_near(batch_df).count() < 1000
    job.process(batch_df, 3)
    assert_rows_equal(job.result(), spark.range(3200))


def test_streaming_deduplication_keeps_rows_with_null_keys(spark, tmp_path):
    input_df = spark.range(4).selectExpr("IF(id < 2, NULL, 'k') AS k")
    feed = Feed(str(tmp_path / "inbox"), input_df.schema)
    input_df.write.parquet(feed.path)
    job = ChunkDeduplicator(spark, feed, str(tmp_path / "job"), ["k"])
    query = job.follow("0 seconds")
    try:
        query.processAllAvailable()
        input_df.write.mode("append").parquet(feed.path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [(None,)] * 4 + [("k",)])


def test_running_profile(run_with_a_crash, trips):
    df = trips.selectExpr(
        "fare", "distance_km", "1e12 + row_id % 7 AS offset", "double(NULL) AS blank"
    )
    profiles = collect_by_key(
        run_with_a_crash(df, RunningProfile, df.columns).result(), "column_name"
    )
    records = collect_records(df)
    assert list(profiles.pop("blank").values()) == [
        "blank",
        len(records),
        len(records),
        None,
        None,
        None,
        None,
        0,
        None,
    ]
    for name, row in profiles.items():
        non_missing = [
            float(record[name]) for record in records if not is_missing(record[name])
        ]
        values = sorted(filter(math.isfinite, non_missing))
        assert (row["n_rows"], row["n_missing"]) == (
            len(records),
            len(records) - len(non_missing),
        )
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        assert (row["mean"], row["stddev"]) == pytest.approx(
            (fmean(values), stdev(values)), rel=1e-3 if name == "offset" else 1e-9
        )
        assert abs(row["n_distinct"] - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )
        assert (
            values[len(values) * 47 // 100]
            <= row["median"]
            <= values[len(values) * 53 // 100]
        )


def test_late_rows_update_daily_counts_and_snapshot_retains_all_days(
    run_with_a_crash, trips, rules, monkeypatch
):
    monkeypatch.setattr(monitors, "_CHUNKS_PER_SNAPSHOT", 2)
    monitored_rules = usable_row_rules(
        filter_by_status(rules, "accepted"), trips.schema
    )
    job = run_with_a_crash(trips, DailyMonitor, rules, "start_time")
    assert_rows_equal(
        job.result(), daily_violations(trips, monitored_rules, "start_time")
    )


def test_replay_does_not_duplicate_alerts(
    spark, any_size, run_with_a_crash, trips, odd_dir
):
    districts_df = load_table(spark, odd_dir, "zones").select("zone_id", "district")
    job = run_with_a_crash(
        trips,
        AlertMonitor,
        AlertPolicy(TRIP_VALIDITY_RULES),
        "received_at",
        districts_df,
    )
    enriched_df = trips.join(districts_df, "zone_id", "left").fillna(
        UNKNOWN_GROUP, ["district"]
    )
    assert_rows_equal(
        job.result(),
        sliding_alerts(
            enriched_df, AlertPolicy(TRIP_VALIDITY_RULES), "received_at", ["district"]
        ),
    )
    assert (
        sum(row["n_rows"] for row in collect_records(job.result())) == 4 * trips.count()
    )
