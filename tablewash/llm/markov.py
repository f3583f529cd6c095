"""Smoothed variable-order Markov models for short strings, fitted from n-gram counts computed in Spark.

Each model is a pruned suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996): it uses a longer
context only where the longer n-gram is frequent. Witten-Bell smoothing backs off the probability mass of unseen
and pruned n-grams to the next shorter context. The models operate on UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    substring,
)

from tablewash.llm.text import get_bytes_and_offsets, offsets_to_segment_ids

MAX_ORDER = 6
# Sentinel bytes that never occur in valid UTF-8.
_START, _END = b"\xff", b"\xfe"


def count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in ``text``, each consisting of one byte and up to ``order`` preceding bytes.

    Returns each ``gram`` and its count ``n``, grouped by all other columns of ``df``.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    group_cols = [name for name in df.columns if name != "text"]
    padded = df.withColumn(
        "text", concat(lit(_START * order), col("text").cast("binary"), lit(_END))
    )
    positions = padded.withColumn(
        "place", explode(sequence(lit(1), F.length("text") - order))
    )
    full_ngrams = positions.groupBy(
        *group_cols, substring("text", col("place"), lit(order + 1)).alias("longest")
    ).count()
    suffixes = array(
        *(substring("longest", start + 1, order + 1) for start in range(order + 1))
    )
    return (
        full_ngrams.withColumn("gram", explode(suffixes))
        .groupBy(*group_cols, "gram")
        .agg(F.sum("count").alias("n"))
    )


@dataclass(frozen=True)
class _NgramTable:
    """Lookup table with sorted keys. Each key is a byte sequence prefixed with 1 and encoded as an integer."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class MarkovModel:
    """Discounted conditional probabilities of the retained n-grams, with a backoff weight for each context."""

    def __init__(self, ngrams: pa.Table, order: int) -> None:
        ngrams = ngrams.sort_by("key")
        self.order = order
        self._own = _NgramTable(ngrams["key"].to_numpy(), ngrams["share"].to_numpy())
        contexts, context_indices = np.unique(self._own.keys >> 8, return_inverse=True)
        self._left = _NgramTable(
            contexts, 1 - np.bincount(context_indices, self._own.values)
        )

    def log_chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each full-length n-gram's last byte given the preceding bytes."""
        probs = np.full(len(ngrams), 1 / 256)
        for length in range(1, self.order + 2):
            keys = ngrams % 256**length + 256**length
            probs = self._own.get(keys, 0.0) + self._left.get(keys >> 8, 1.0) * probs
        return np.log(probs)


def fit_models(
    counts: DataFrame, order: int, min_share: float
) -> tuple[MarkovModel, MarkovModel]:
    """Fit one model each for ``label`` 0 and 1 from n-gram counts.

    An n-gram is retained if its count is at least ``min_share`` of its label's total byte count, so a model
    holds at most ``(order + 1) / min_share`` n-grams regardless of input size.
    """
    ngrams = counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    totals = (
        ngrams.where("length(gram) = 1").groupBy("label").agg(F.sum("n").alias("total"))
    )
    context_window = Window.partitionBy(
        "label", expr("substring(gram, 1, length(gram) - 1)")
    )
    probs = ngrams.withColumn(
        "share", col("n") / F.sum(col("n") + 1).over(context_window)
    )
    frequent = probs.join(broadcast(totals), "label").where(
        col("n") >= min_share * col("total")
    )
    table = frequent.selectExpr(
        "label", "bigint(conv(concat('1', hex(gram)), 16, 10)) AS key", "share"
    ).toArrow()
    return tuple(
        MarkovModel(table.filter(pc.field("label") == label), order) for label in (0, 1)
    )


def mean_log_ratio(
    texts: pa.Array, models: tuple[MarkovModel, MarkovModel]
) -> pa.Array:
    """Return each text's mean per-byte log-likelihood ratio of the second model to the first."""
    order = models[0].order
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(_START * order, texts.cast(pa.binary()), _END, b"")
    )
    positions = np.flatnonzero(data != _START[0])
    ngrams = sum(
        data[positions - lag].astype(np.int64) << 8 * lag for lag in range(order + 1)
    )
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    log_ratios = models[1].log_chances(unique_ngrams) - models[0].log_chances(
        unique_ngrams
    )
    return pa.array(
        np.bincount(offsets_to_segment_ids(offsets)[positions], log_ratios[inverse])
        / (np.diff(offsets) - order)
    )
