"""Helpers for running NumPy kernels over Spark text columns in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tablewash.workspace import ship_package

# A kernel's working arrays are tens of times larger than its input, so this keeps them near the CPU cache size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless it is already configured.

    Batches are kept small because each is copied several times in the JVM and Python worker, in off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    ship_package(spark)


def sanitize_text(column: Column | str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``; an oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` over a string or binary array, without splitting any element."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark Arrow UDF."""
    prepare_workers(SparkSession.active())

    def kernel(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    # Mark the UDF nondeterministic so Catalyst does not inline it into every filter and projection that uses it.
    return arrow_udf(kernel, return_type).asNondeterministic()


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a kernel that returns one value per text, in size-bounded slices of whole rows."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in text_slices(texts)] or [kernel(texts)]
        )

    return make_arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
