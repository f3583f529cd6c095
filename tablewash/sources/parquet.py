"""Parquet readers and writers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote as escape
from urllib.parse import unquote as unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructField, StructType

from tablewash.frames import create_local_dataframe, select_columns
from tablewash.sources import files

_MAGIC = b"PAR1"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains Parquet data, based on the magic bytes of its first data file."""
    first_file = next(files.iter_data_files(spark, path), None)
    return (
        first_file is not None
        and files.read_bytes(spark, first_file, len(_MAGIC)) == _MAGIC
    )


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally selecting a subset of columns."""
    df = spark.read.parquet(path)
    return df if columns is None else select_columns(df, columns)


def export_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table to a new directory and read it back. Fails if the path already exists."""
    table.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return select_columns(written_df, table.columns) if partition_by else written_df


class PartitionedTable:
    """An append-only Parquet table of write-once partitions, stored as ``<partition_column>=<value>``.

    Each partition is written to a hidden staging directory and committed by a rename. Readers never see a
    partial partition, an interrupted write leaves the table unchanged, and adding a partition is idempotent.
    Like streaming checkpoints, this requires a file system with atomic directory renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        partition_type: DataType | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._part = StructField(partition_column, partition_type or LongType())

    def parts(self) -> list[int] | list[str]:
        """List the committed partition values in ascending order."""
        prefix = f"{self._part.name}="
        names = files.list_names(self._spark, self._path)
        values = [
            unescape(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]
        return sorted(map(int, values) if self._part.dataType == LongType() else values)

    def has(self, partition: int | str) -> bool:
        """Return whether the partition has been committed."""
        return files.exists(self._spark, self.folder(partition))

    def folder(self, partition: int | str) -> str:
        """Return the directory path of a partition."""
        return f"{self._path}/{self._part.name}={escape(str(partition), safe='')}"

    def new_stage(self) -> str:
        """Return a unique staging path, hidden from readers, to write to and then pass to ``publish``."""
        return f"{self._path}/_staged-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new staging directory and return its path."""
        staging_path = self.new_stage()
        df.write.parquet(staging_path)
        return staging_path

    def publish(self, partition: int | str, staging_path: str) -> None:
        """Commit a staging directory as the given partition."""
        files.rename(self._spark, staging_path, self.folder(partition))

    def add(self, partition: int | str, df: DataFrame) -> None:
        """Write ``df`` as the given partition, unless that partition already exists."""
        if not self.has(partition):
            self.publish(partition, self.stage(df))

    def read_part(
        self, partition: int | str, schema: StructType | None = None
    ) -> DataFrame:
        """Read one partition, without the partition column."""
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(self.folder(partition))

    def read(self, schema: StructType) -> DataFrame:
        """Read all partitions, with the partition column last. Return an empty DataFrame if there are none."""
        full_schema = StructType([*schema, self._part])
        if not self.parts():
            return create_local_dataframe(self._spark, [], full_schema)
        return self._spark.read.schema(full_schema).parquet(self._path)
