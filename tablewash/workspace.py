"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE_DIR = Path(__file__).resolve().parent
_SHIP_PACKAGE_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewash-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` in the shared directory and return it with its lineage truncated."""
    spark = table.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return table.checkpoint()


def store(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as Parquet and read it back. Use it for large intermediates and in loops.

    This has more startup overhead than ``checkpoint``, but the output is much smaller and faster to read. It also gives
    the planner the true size: a checkpoint inherits an estimate, which iterative joins multiply until planning stalls.
    """
    spark = table.sparkSession
    path = new_folder(spark, "intermediate")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per session, so that they do not need it installed."""
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not archive.exists():
            zip_path = shutil.make_archive(
                str(archive.with_suffix("")),
                "zip",
                _PACKAGE_DIR.parent,
                _PACKAGE_DIR.name,
            )
            spark.sparkContext.addPyFile(zip_path)
