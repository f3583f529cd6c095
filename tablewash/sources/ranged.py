"""A Parquet table range-partitioned by key, so that an update reads and rewrites only the affected ranges."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tablewash.frames import collect_small, create_local_dataframe, with_columns
from tablewash.functions.sql import Sql, literal, quote
from tablewash.functions.values import is_integer, is_text
from tablewash.operators.sequences import with_range_partition
from tablewash.sources import files
from tablewash.sources.parquet import PartitionedTable

ROWS_PER_RANGE = 2_000_000
# A range with this many directories is compacted the next time it is appended to.
_MAX_FOLDERS_PER_RANGE = 8
_MAX_RANGES = 10_000_000


@dataclass(frozen=True)
class AffectedRanges:
    """The IDs of the ranges that a set of keys falls into, and any new range boundaries those keys introduce."""

    ranges: frozenset[int]
    new_cuts: frozenset[int | str]


class RangePartitionedTable:
    """A versioned table, opened at its latest version. Each version's manifest lists the directories of every range.

    A key becomes a range boundary if its hash is divisible by ``rows_per_range``, so ranges stay near that size as
    the table grows. A single integer or string key is ordered by value, which co-locates recent keys; other keys
    are ordered by hash. Versions are committed atomically, and directories that no retained version references
    can be expired.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], rows_per_range: int
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._rows_per_range = rows_per_range
        self._versions = PartitionedTable(spark, path, "version")
        self.version = max(self._versions.parts(), default=-1)
        manifest = {"cuts": [], "folders": [[]], "notes": {}}
        if self.version >= 0:
            manifest = json.loads(
                files.read_text(
                    spark, f"{self._versions.folder(self.version)}/_manifest.json"
                )
            )
        self._cuts = manifest["cuts"]
        self._folders = manifest["folders"]
        self.notes = manifest["notes"]

    def touched_by(self, df: DataFrame) -> AffectedRanges:
        """Return the ranges affected by the non-null keys in ``df``."""
        boundary_expr = f"IF(pmod(xxhash64(_position), {literal(self._rows_per_range)}) = 0, _position, NULL)"
        rows = collect_small(
            self._placed(df, self._cuts).selectExpr("_piece", boundary_expr).distinct(),
            _MAX_RANGES,
        )
        return AffectedRanges(
            frozenset(row[0] for row in rows),
            frozenset(row[1] for row in rows) - {None, *self._cuts},
        )

    def read(
        self, schema: StructType, affected: AffectedRanges | None = None
    ) -> DataFrame:
        """Read all ranges, or only the affected ones. Columns missing from older files are read as null."""
        range_ids = (
            range(len(self._folders)) if affected is None else sorted(affected.ranges)
        )
        paths = [
            f"{self._path}/{folder}"
            for range_id in range_ids
            for folder in self._folders[range_id]
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], schema)
        )

    def replace(
        self, affected: AffectedRanges, df: DataFrame, notes: Mapping[str, object]
    ) -> None:
        """Commit a new version in which ``df`` overwrites the affected ranges. Rows for other ranges are appended."""
        boundaries = sorted({*self._cuts, *affected.new_cuts})
        staging_path = self._versions.new_stage()
        version = self.version + 1
        partitioned_df = self._placed(df, boundaries).drop("_position")
        partitioned_df.hint("rebalance", "_piece").write.partitionBy("_piece").parquet(
            staging_path
        )

        folders = [[] for _ in range(len(boundaries) + 1)]
        for range_id in set(range(len(self._folders))) - affected.ranges:
            folders[
                bisect_right(boundaries, self._cuts[range_id - 1]) if range_id else 0
            ] += self._folders[range_id]
        for name in files.list_names(self._spark, staging_path):
            if name.startswith("_piece="):
                folders[int(name.removeprefix("_piece="))].append(
                    f"version={version}/{name}"
                )
        files.write_json(
            self._spark,
            f"{staging_path}/_manifest.json",
            {"cuts": boundaries, "folders": folders, "notes": notes},
        )
        self._versions.publish(version, staging_path)
        self.version, self._cuts, self._folders, self.notes = (
            version,
            boundaries,
            folders,
            dict(notes),
        )

    def append(self, df: DataFrame, notes: Mapping[str, object]) -> None:
        """Commit a new version with new keys appended. Only ranges that need splitting or compaction are rewritten."""
        affected = self.touched_by(df)
        to_compact = {
            range_id
            for range_id in affected.ranges
            if len(self._folders[range_id]) >= _MAX_FOLDERS_PER_RANGE
        }
        to_split = {
            bisect_right(self._cuts, boundary) for boundary in affected.new_cuts
        }
        to_rewrite = AffectedRanges(frozenset(to_compact | to_split), affected.new_cuts)
        self.replace(
            to_rewrite, df.unionByName(self.read(df.schema, to_rewrite)), notes
        )

    def _placed(self, df: DataFrame, boundaries: Sequence[int | str]) -> DataFrame:
        keyed_df = with_columns(df, {"_position": self._position(df.schema)})
        if not boundaries:
            return with_columns(keyed_df, {"_piece": "0"})
        schema = StructType().add(
            "cuts", ArrayType(keyed_df.schema["_position"].dataType)
        )
        with_boundaries_df = keyed_df.withColumn(
            "_cuts",
            create_local_dataframe(self._spark, [(boundaries,)], schema).scalar(),
        )
        return with_range_partition(with_boundaries_df, len(boundaries)).drop("_cuts")

    def _position(self, schema: StructType) -> Sql:
        key_sql = ", ".join(map(quote, self._key))
        if len(self._key) == 1 and is_integer(schema[self._key[0]]):
            return f"bigint({key_sql})"
        return (
            key_sql
            if len(self._key) == 1 and is_text(schema[self._key[0]])
            else f"xxhash64({key_sql})"
        )
