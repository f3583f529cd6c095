"""SparkSession factory with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that iterative operators no longer reference.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # HotSpot does not JIT-compile larger methods, so very wide tables run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site adds about a dozen JVM calls to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session running on ``local_cores`` local threads, or on the master set by spark-submit.

    This is a convenience helper; the library works with any SparkSession.
    """
    config = dict(_DEFAULT_SPARK_CONF)
    if local_cores is not None:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    return (
        SparkSession.builder.appName("tablewash")
        .config(map={**config, **(settings or {})})
        .getOrCreate()
    )
