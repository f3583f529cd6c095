"""Deduplication by full row or by key. Both reduce rows before the shuffle, so heavy duplication is cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, get_fields, with_columns
from tablewash.functions.sql import quote
from tablewash.functions.values import none_missing


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns and add each row's occurrence count as ``n_copies``."""
    return aggregate(df, df.columns, "count(*) AS n_copies")


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order``, which must be unique within a key.

    Rows with a missing key value are never treated as duplicates. They are all kept and bypass the shuffle.
    """
    has_key = none_missing(get_fields(df, key))
    order_by = ", ".join(f"{quote(name)} DESC NULLS LAST" for name in order)
    row_number = f"row_number() OVER (PARTITION BY {', '.join(map(quote, key))} ORDER BY {order_by})"
    latest_df = (
        with_columns(df.where(has_key), {"_place": row_number})
        .where("_place = 1")
        .drop("_place")
    )
    return latest_df.union(df.where(f"NOT {has_key}"))
