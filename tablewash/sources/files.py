"""Small-file I/O and directory listing for any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the non-empty files at or under a path or glob, skipping hidden files as Spark does."""
    fs, matches = _glob_path(spark, path)

    def walk(statuses: Iterable[JavaObject]) -> Iterator[str]:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                yield from walk(
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                )
            elif status.getLen() > 0:
                yield status.getPath().toString()

    return walk(matches)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path or glob."""
    fs, matches = _glob_path(spark, path)
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def require_empty_folder(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output directory is not empty."""
    if list_names(spark, path):
        raise FileExistsError(f"{path} already holds data; choose a new output folder")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file, or the first ``limit`` bytes of any file."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a new JSON file. Dates and decimals are serialized as strings."""
    write_text(
        spark,
        path,
        json.dumps(document, indent=2, default=str, ensure_ascii=False) + "\n",
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _glob_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, Iterable[JavaObject]]:
    fs, hadoop_path = _resolve_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(path)
    return fs, matches


def _resolve_path_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a path, bypassing Hadoop's local checksum files, which make a file unreadable after a manual edit."""
    fs, hadoop_path = _resolve_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        return fs.getRawFileSystem(), hadoop_path
    return fs, hadoop_path
