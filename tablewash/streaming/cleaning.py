"""Streaming jobs that clean and deduplicate incoming files."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.frames import (
    get_fields,
    create_local_dataframe,
    observe_metrics,
    select_columns,
)
from tablewash.functions.values import none_missing
from tablewash.operators.audit import parse_run_metrics, build_run_metrics
from tablewash.operators.skew import join_on, lookup_join, materialize
from tablewash.plans.cleaning import CleaningPlan
from tablewash.plans.rules import Rule, filter_by_status
from tablewash.sources import files
from tablewash.sources.ranged import ROWS_PER_RANGE, RangePartitionedTable
from tablewash.streaming.chunks import CHUNK_COLUMN, ChunkJob, Feed

_log = logging.getLogger(__name__)


class ChunkCleaner(ChunkJob):
    """Applies the accepted row rules to each micro-batch, producing the same output as a single batch run."""

    def __init__(
        self, spark: SparkSession, feed: Feed, job_dir: str, rules: Sequence[Rule]
    ) -> None:
        super().__init__(spark, feed, job_dir)
        if unsupported_ids := [
            rule.rule_id
            for rule in filter_by_status(rules, "accepted")
            if rule.acts_across_rows
        ]:
            raise ValueError(
                f"rules {unsupported_ids} need the whole table and cannot run chunk by chunk"
            )
        plan = CleaningPlan(
            create_local_dataframe(spark, [], feed.schema),
            [rule for rule in rules if rule.is_row_rule],
        )
        self._rules = plan.rules
        self._clean_schema = plan.clean_schema
        self._freeze(self._rules)

    def result(self) -> DataFrame:
        """Return the cleaned rows of all micro-batches processed so far."""
        return self._parts.read(self._clean_schema).drop(CHUNK_COLUMN)

    def chunk_log(self) -> list[dict[str, int]]:
        """Return each micro-batch's ID and its input, output and changed row counts."""
        partition_paths = map(self._parts.folder, self._parts.parts())
        return [
            json.loads(files.read_text(self._spark, f"{path}/_log.json"))
            for path in partition_paths
        ]

    def _store(self, batch_df: DataFrame, number: int) -> None:
        plan = CleaningPlan(batch_df, self._rules)
        trace_df, observation = observe_metrics(plan.trace, *build_run_metrics(plan))
        staging_path = self._parts.stage(plan.cleaned(trace_df))
        metrics = parse_run_metrics(plan, observation.get)
        # Commit the log and the data in the same atomic rename so that they stay consistent.
        log_entry = {
            CHUNK_COLUMN: number,
            "rows_in": metrics.rows_in,
            "rows_out": metrics.rows_out,
            "rows_changed": metrics.rows_changed,
        }
        files.write_json(self._spark, f"{staging_path}/_log.json", log_entry)
        self._parts.publish(number, staging_path)
        _log.info(
            "chunk %d kept %d of %d rows", number, metrics.rows_out, metrics.rows_in
        )


class ChunkDeduplicator(ChunkJob):
    """Deduplicates by key across all micro-batches, keeping the first arrival. Rows with a missing key are all kept.

    Duplicates can arrive arbitrarily late, so no watermark could bound the streaming state, and stateful
    deduplication would shuffle every copy of a hot key to one task. Instead, each micro-batch is deduplicated
    and anti-joined against ``keys/``, a range-partitioned index of the output keys. Only the ranges that the
    micro-batch's keys fall into are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        job_dir: str,
        key: Sequence[str],
        keys_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        super().__init__(spark, feed, job_dir)
        self._key = list(key)
        self._keys_per_range = keys_per_range

    def result(self) -> DataFrame:
        """Return the deduplicated rows of all micro-batches processed so far."""
        return self._parts.read(self._feed.schema).drop(CHUNK_COLUMN)

    def seen_near(self, df: DataFrame) -> DataFrame:
        """Return the indexed keys from the ranges that the keys in ``df`` fall into.

        Unindexed output partitions are indexed first, so a failure between the output and index writes loses no keys.
        """
        index = RangePartitionedTable(
            self._spark, f"{self._folder}/keys", self._key, self._keys_per_range
        )
        for partition in self._parts.parts():
            if partition > index.notes.get(CHUNK_COLUMN, -1):
                index.append(
                    self._keys_of(self._parts.read_part(partition, self._feed.schema)),
                    {CHUNK_COLUMN: partition},
                )
        keys_df = self._keys_of(df)
        return index.read(keys_df.schema, index.touched_by(keys_df))

    def _store(self, batch_df: DataFrame, number: int) -> None:
        has_key = none_missing(get_fields(batch_df, self._key))
        deduplicated_df = batch_df.where(has_key).dropDuplicates(self._key)
        if self._parts.parts():
            batch_keys = materialize(self._keys_of(batch_df).distinct())
            existing_keys_df = self.seen_near(batch_keys.table)
            if batch_keys.fits_broadcast:
                existing_keys_df = lookup_join(
                    existing_keys_df, batch_keys, self._key, "semi"
                )
            deduplicated_df = join_on(
                deduplicated_df, existing_keys_df, self._key, "anti"
            )
        self._parts.add(number, deduplicated_df.union(batch_df.where(f"NOT {has_key}")))

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return select_columns(df, self._key).where(
            none_missing(get_fields(df, self._key))
        )
