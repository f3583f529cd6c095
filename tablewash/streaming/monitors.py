"""Data quality metrics over event-time windows, maintained incrementally in a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import aggregate, with_columns
from tablewash.functions.sql import literal, quote
from tablewash.operators.monitoring import AlertPolicy, daily_violations, sliding_alerts
from tablewash.operators.skew import lookup_join, measure_size
from tablewash.plans.rules import Rule, filter_by_status
from tablewash.plans.usability import usable_row_rules
from tablewash.streaming.chunks import CHUNK_COLUMN, ChunkJob, Feed

UNKNOWN_GROUP = "(unknown)"
# Rows are partially aggregated before the shuffle, so these partitions only merge a few counts per window.
_STATE_PARTITIONS = 4
# Write a full snapshot of all keys at this micro-batch interval, so that readers can skip earlier partitions.
_CHUNKS_PER_SNAPSHOT = 32


class _IncrementalCounts(ChunkJob):
    """A streaming aggregation that stores the new totals of the keys updated by each micro-batch.

    There is no watermark, so late rows update their window instead of being dropped. The state still
    stays small because it has one row per window and group rather than per event.
    """

    _output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        job_dir: str,
        counts_df: DataFrame,
        key: Sequence[str],
    ) -> None:
        super().__init__(spark, feed, job_dir)
        self._counts = counts_df
        self._key = list(key)

    def process(self, batch_df: DataFrame, number: int) -> None:
        """Write a micro-batch's updates. A replayed batch is still evaluated so that Spark's state store advances."""
        if self._parts.has(number):
            batch_df.write.format("noop").mode("append").save()
        super().process(batch_df, number)

    def result(self) -> DataFrame:
        """Return the latest totals for each key."""
        return self._latest(self._since_snapshot())

    def _since_snapshot(self) -> DataFrame:
        snapshot_id = max(
            (
                partition
                for partition in self._parts.parts()
                if partition % _CHUNKS_PER_SNAPSHOT == 0
            ),
            default=0,
        )
        return self._parts.read(self._counts.schema).where(
            f"{CHUNK_COLUMN} >= {snapshot_id}"
        )

    def _latest(self, updates_df: DataFrame) -> DataFrame:
        metric_columns = [
            quote(name) for name in self._counts.columns if name not in self._key
        ]
        return aggregate(
            updates_df,
            self._key,
            *(f"max_by({name}, {CHUNK_COLUMN}) AS {name}" for name in metric_columns),
        )

    def _stream(self) -> DataFrame:
        return self._counts

    def _store(self, batch_df: DataFrame, number: int) -> None:
        if number and number % _CHUNKS_PER_SNAPSHOT == 0:
            batch_df = self._latest(
                with_columns(batch_df, {CHUNK_COLUMN: literal(number)}).unionByName(
                    self._since_snapshot()
                )
            )
        self._parts.add(number, batch_df)


class DailyMonitor(_IncrementalCounts):
    """Counts daily violations of each accepted row rule, using ``time`` as event time; see ``daily_violations``."""

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        job_dir: str,
        rules: Sequence[Rule],
        time: str,
    ) -> None:
        monitored_rules = usable_row_rules(
            filter_by_status(rules, "accepted"), feed.schema
        )
        counts_df = daily_violations(
            feed.open(_create_stateful_session(spark)), monitored_rules, time
        )
        super().__init__(spark, feed, job_dir, counts_df, ["window_start", "rule_id"])
        self._freeze(monitored_rules)


class AlertMonitor(_IncrementalCounts):
    """Tracks the fraction of invalid rows per group and sliding window over ``time``; see ``sliding_alerts``.

    ``groups_df`` is a two-column lookup table: a unique join key into the feed and its group, such as a zone
    and its district. Rows with a null or unmatched key are counted under ``UNKNOWN_GROUP``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        job_dir: str,
        policy: AlertPolicy,
        time: str,
        groups_df: DataFrame,
    ) -> None:
        join_key, group_column = groups_df.columns
        stream_df = feed.open(_create_stateful_session(spark))
        joined_df = lookup_join(
            stream_df,
            measure_size(groups_df),
            [join_key],
            keyed_like=feed.arrived(spark),
        )
        enriched_df = with_columns(
            joined_df,
            {
                group_column: f"coalesce({quote(group_column)}, {literal(UNKNOWN_GROUP)})"
            },
        )
        super().__init__(
            spark,
            feed,
            job_dir,
            sliding_alerts(enriched_df, policy, time, [group_column]),
            ["window_start", group_column],
        )
        self._freeze(policy.faults)


def _create_stateful_session(spark: SparkSession) -> SparkSession:
    """Copy the session with few shuffle partitions, since each writes its own state files for every micro-batch."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    return session
