"""Upsert record versions from sources with different schemas. The result is independent of merge order.

The highest-precedence version supplies the whole row. A column missing from its source is null if only a later
source added it. If an earlier source had the column, the value comes from the latest version that had it. That
version may have been superseded, so it is tracked in an internal state column, one per affected column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, select_columns, with_columns
from tablewash.functions.sql import Sql, array, is_in, literal, quote, struct

SOURCE_COLUMN = "source_table"
_LATEST_PREFIX = "_latest_"


@dataclass(frozen=True)
class MergePolicy:
    """Precedence of a record's versions: latest ``time``, then later position in ``sources``, then ``row_key``."""

    key: str
    time: str
    row_key: str
    sources: Sequence[str]


def merge_versions(
    versions_df: DataFrame,
    columns_by_source: Mapping[str, Sequence[str]],
    policy: MergePolicy,
) -> DataFrame:
    """Deduplicate new and previously merged rows, each tagged with ``SOURCE_COLUMN``, to one row per key.

    ``columns_by_source`` lists the columns of every source seen so far. Versions are partially aggregated before
    the shuffle, so hot keys are cheap.
    """
    sources = [source for source in policy.sources if source in columns_by_source]
    source_rank = (
        f"array_position({array(map(literal, policy.sources))}, {SOURCE_COLUMN})"
    )
    precedence = struct(
        {
            "time": quote(policy.time),
            "source": source_rank,
            "row": quote(policy.row_key),
        }
    )
    public_columns = drop_internal_columns(versions_df).columns
    agg_exprs = [
        f"max_by({struct({name: quote(name) for name in public_columns})}, {precedence}) AS _winner"
    ]
    fallback_exprs: dict[str, Sql] = {}
    for name in public_columns[:-1]:
        sources_with_column = [
            source for source in sources if name in columns_by_source[source]
        ]
        if sources_with_column == sources:
            continue
        state_column = quote(_LATEST_PREFIX + name)
        row_state = f"IF({is_in(SOURCE_COLUMN, map(literal, sources_with_column))}, {struct({'at': precedence, 'value': quote(name)})}, NULL)"
        candidate = (
            f"coalesce({state_column}, {row_state})"
            if _LATEST_PREFIX + name in versions_df.columns
            else row_state
        )
        agg_exprs.append(f"max_by({candidate}, {candidate}.at) AS {state_column}")
        sources_dropping_column = [
            source
            for source in sources[sources.index(sources_with_column[0]) :]
            if source not in sources_with_column
        ]
        fallback_exprs[name] = (
            f"IF({is_in(SOURCE_COLUMN, map(literal, sources_dropping_column))}, {state_column}.value, {quote(name)})"
        )
    state_columns = [quote(_LATEST_PREFIX + name) for name in fallback_exprs]
    return with_columns(
        aggregate(versions_df, [policy.key], *agg_exprs).selectExpr(
            "_winner.*", *state_columns
        ),
        fallback_exprs,
    )


def drop_internal_columns(merged_df: DataFrame) -> DataFrame:
    """Drop the internal state columns and move ``SOURCE_COLUMN`` to the end."""
    columns = [
        name
        for name in merged_df.columns
        if name != SOURCE_COLUMN and not name.startswith(_LATEST_PREFIX)
    ]
    return select_columns(merged_df, [*columns, SOURCE_COLUMN])
