"""Detect overlapping time intervals in a single sweep-line pass, without enumerating pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, get_fields, select_columns
from tablewash.functions.sql import quote, struct
from tablewash.functions.values import none_missing
from tablewash.operators.sequences import (
    LAST_NON_NULL,
    RUNNING_MIN,
    RUNNING_SUM,
    with_running_aggregates,
)
from tablewash.workspace import store


def check_overlaps(
    df: DataFrame,
    start_col: str,
    end_col: str,
    group_by: Sequence[str],
    row_key: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose interval overlaps another in the same group. Adjacent intervals do not overlap.

    Rows that have a missing ``group_by`` value or do not start before they end are ignored. ``row_key`` must be
    a unique integer column. Returns ``row_key``, ``keep``, ``group_by``, both time columns, ``n_overlaps`` and
    ``other_key``: the key of the earliest-starting overlapping row, with ties broken by the smallest key.

    The sweep processes start and end events in reverse time order. An interval overlaps all intervals that end
    after its start, except itself and those that start at or after its end. ``other_key`` comes from the
    earliest-starting interval that ends after its start or, if that is the interval itself, the next to start.
    """
    output_cols = list(dict.fromkeys([row_key, *keep, *group_by, start_col, end_col]))
    key = quote(row_key)
    start = quote(start_col)
    end = quote(end_col)
    intervals_df = store(
        select_columns(df, output_cols).where(
            f"{none_missing(get_fields(df, group_by))} AND {start} < {end}"
        )
    )
    events_df = intervals_df.selectExpr("*", "explode(array(false, true)) AS _is_end")
    time_desc = f"CAST('1970-01-01' AS {df.schema[start_col].dataType.simpleString()}) - IF(_is_end, {end}, {start})"
    running_aggs = {
        "_ends": (RUNNING_SUM, "int(_is_end)"),
        "_starts": (RUNNING_SUM, "int(NOT _is_end)"),
        "_earliest": (
            RUNNING_MIN,
            f"IF(_is_end, {struct({'start': start, 'key': key})}, NULL)",
        ),
        "_next": (LAST_NON_NULL, f"IF(_is_end, NULL, {key})"),
    }
    counts_df = aggregate(
        with_running_aggregates(
            events_df, running_aggs, group_by, [time_desc, "_is_end", f"~{key}"]
        ),
        output_cols,
        "sum(IF(_is_end, -_starts, _ends)) - 1 AS n_overlaps",
        f"max(IF(_earliest.key = {key}, _next, _earliest.key)) FILTER (WHERE NOT _is_end) AS other_key",
    )
    return counts_df.where("n_overlaps > 0")
