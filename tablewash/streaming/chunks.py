"""Shared support for jobs that process chunks (micro-batches): file source, checkpointing and rule pinning."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewash.frames import create_local_dataframe
from tablewash.plans.rules import Rule, sort_by_run_order
from tablewash.sources import files
from tablewash.sources.parquet import PartitionedTable
from tablewash.sources.rule_store import load_rules, save_rules

CHUNK_COLUMN = "chunk"


@dataclass(frozen=True)
class Feed:
    """A source directory of incoming Parquet files, with a declared schema and a file limit per micro-batch."""

    path: str
    schema: StructType
    max_files_per_chunk: int = 1000

    def open(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.max_files_per_chunk
        )
        # By default, Spark ignores files that arrive with a modification time more than a week old.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def arrived(self, spark: SparkSession) -> DataFrame:
        """Read the files currently in the directory as a batch DataFrame."""
        if not files.exists(spark, self.path):
            return create_local_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


class ChunkJob(ABC):
    """A streaming job with a dedicated directory, holding its checkpoint in ``progress/`` and its output in ``table/``.

    Each micro-batch writes one partition of a ``PartitionedTable``. Spark replays a failed micro-batch with the
    same batch ID, and partitions are write-once, which gives exactly-once semantics.
    """

    _output_mode = "append"

    def __init__(self, spark: SparkSession, feed: Feed, job_dir: str) -> None:
        self._spark = spark
        self._feed = feed
        self._folder = job_dir
        self._parts = PartitionedTable(spark, f"{job_dir}/table", CHUNK_COLUMN)

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Keep processing files as they arrive, until the returned query is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def process(self, batch_df: DataFrame, number: int) -> None:
        """Write the output for micro-batch ``number``, unless an earlier attempt already committed it."""
        if not self._parts.has(number):
            self._store(batch_df, number)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of all micro-batches processed so far."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, number: int) -> None:
        """Write and commit the output partition for an uncommitted micro-batch."""

    def _stream(self) -> DataFrame:
        return self._feed.open(self._spark)

    def _writer(self) -> DataStreamWriter:
        writer = (
            self._stream()
            .writeStream.outputMode(self._output_mode)
            .foreachBatch(self.process)
        )
        return writer.option("checkpointLocation", f"{self._folder}/progress")

    def _freeze(self, rules: Sequence[Rule]) -> None:
        """Save the rules on the first run and raise if they differ on restart, so the output never mixes rule sets."""
        path = f"{self._folder}/rules.yaml"
        if not files.exists(self._spark, path):
            save_rules(self._spark, rules, path)
        elif load_rules(self._spark, path) != sort_by_run_order(rules):
            raise ValueError(
                f"the rules differ from those in {path}; start the job again in a new folder"
            )
