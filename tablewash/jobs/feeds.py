"""Upserts from source feeds into a stored table, with schema evolution."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tablewash.frames import stack, with_columns
from tablewash.functions.sql import literal, quote
from tablewash.operators.evolution import align_to_schema, compare_schemas
from tablewash.operators.upsert import (
    SOURCE_COLUMN,
    MergePolicy,
    merge_versions,
    drop_internal_columns,
)
from tablewash.sources.parquet import PartitionedTable
from tablewash.sources.ranged import ROWS_PER_RANGE, RangePartitionedTable

_log = logging.getLogger(__name__)


class MergeTarget:
    """An upsert target with one row per key, stored in ``table/`` as a ``RangePartitionedTable``.

    A merge rewrites only the key ranges affected by the feed and commits them as one version, so an interrupted
    merge leaves the previous version readable and is safe to retry. Rows with a null key are written to
    ``quarantine/``, once per delivery. See ``merge_versions`` for the merge semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: MergePolicy,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        self._policy = policy
        self._open = lambda: RangePartitionedTable(
            spark, f"{folder}/table", [policy.key], rows_per_range
        )
        self._quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", "delivery", StringType()
        )

    def merge(self, feed_df: DataFrame, source: str, delivery: str) -> None:
        """Upsert a batch of records from a source feed.

        Batches can be replayed or arrive out of order, but each source's first batch must follow the policy's
        source order, because a column keeps its initial type. ``delivery`` identifies the batch, so that a retry
        does not quarantine the same rows twice.
        """
        table = self._open()
        columns_by_source = {source: feed_df.columns} | table.notes.get(
            "columns_of", {}
        )
        if set(columns_by_source) != set(
            self._policy.sources[: len(columns_by_source)]
        ):
            raise ValueError(
                f"source {source!r} is not the next of the policy's sources {list(self._policy.sources)}"
            )
        if set(feed_df.columns) != set(columns_by_source[source]):
            raise ValueError(
                f"the columns of source {source!r} have changed; add it to the policy as a new source"
            )

        valid_df = feed_df.where(f"{quote(self._policy.key)} IS NOT NULL")
        schema = (
            StructType.fromJson(table.notes["schema"])
            if table.notes
            else feed_df.schema
        )
        incoming_df = with_columns(
            align_to_schema(valid_df, schema), {SOURCE_COLUMN: literal(source)}
        )
        affected = table.touched_by(incoming_df)
        merged_df = merge_versions(
            stack([table.read(schema, affected), incoming_df]),
            columns_by_source,
            self._policy,
        )
        if type_changes := compare_schemas(schema, merged_df.schema).retyped:
            raise ValueError(
                f"{delivery!r} would change the types of stored columns: {type_changes}"
            )
        self._quarantine.add(
            delivery, feed_df.where(f"{quote(self._policy.key)} IS NULL")
        )
        table.replace(
            affected,
            merged_df,
            {"columns_of": columns_by_source, "schema": merged_df.schema.jsonValue()},
        )
        _log.info("merged %s into %d key ranges", delivery, len(affected.ranges))

    def read(self) -> DataFrame:
        """Return the latest version of the table."""
        table = self._open()
        if not table.notes:
            raise FileNotFoundError("no feed has been merged yet")
        return drop_internal_columns(
            table.read(StructType.fromJson(table.notes["schema"]))
        )

    def quarantined(self, delivery: str) -> DataFrame:
        """Return a delivery's null-key rows, unmodified."""
        return self._quarantine.read_part(delivery)
