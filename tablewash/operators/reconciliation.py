"""Preview how a feed's corrections would change a stored table before the feed is merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewash.frames import aggregate, get_fields
from tablewash.functions.sql import Sql, count_where, quote, struct
from tablewash.functions.values import is_text, none_missing, nan_to_null
from tablewash.operators.evolution import align_to_schema
from tablewash.operators.reshape import summarize
from tablewash.operators.skew import lookup_join, materialize

_DIGEST_BYTES = 32


def reconcile(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compare the latest records, according to ``order_by``, for each key present in both tables.

    Returns one row per remaining shared column with ``n_compared``, split into ``n_equal``, ``n_changed``,
    ``n_filled`` (missing only in ``old_df``) and ``n_cleared`` (missing only in ``new_df``). As in a merge, strings
    in ``new_df`` are first cast to the types of ``old_df``, so failed casts count as missing. Rows with an incomplete
    key are excluded. Versions are partially aggregated before the shuffle, so hot keys are cheap.
    """
    new_df = align_to_schema(new_df, old_df.schema)
    compare_cols = [
        name
        for name in old_df.columns
        if name in new_df.columns and name not in (*key_cols, *order_by)
    ]
    if not compare_cols:
        raise ValueError(
            "the tables share no column beside those of the key and the order"
        )
    old_versions_df, new_versions_df = (
        _versions(df, key_cols, order_by, compare_cols) for df in (old_df, new_df)
    )
    incoming_keys = materialize(new_versions_df.select("key").distinct())
    if incoming_keys.fits_broadcast:
        old_versions_df = lookup_join(old_versions_df, incoming_keys, ["key"], "semi")
    joined_df = aggregate(
        old_versions_df, ["key"], "max_by(cells, version) AS old"
    ).join(
        aggregate(new_versions_df, ["key"], "max_by(cells, version) AS new").hint(
            "merge"
        ),
        "key",
    )
    return summarize(
        joined_df,
        {
            name: _outcomes(f"old.{quote(name)}", f"new.{quote(name)}")
            for name in compare_cols
        },
    )


def _versions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    return df.where(none_missing(get_fields(df, key_cols))).selectExpr(
        f"{struct({name: quote(name) for name in key_cols})} AS key",
        f"{struct({name: quote(name) for name in order_by})} AS version",
        f"{struct({field.name: _comparison_expr(field) for field in get_fields(df, compare_cols)})} AS cells",
    )


def _comparison_expr(field: StructField) -> Sql:
    """Return SQL for the value to compare, null if missing. Long strings are SHA-256 hashed to reduce shuffle size."""
    if not is_text(field):
        return nan_to_null(field)
    column = quote(field.name)
    return f"IF(octet_length({column}) < {_DIGEST_BYTES}, binary({column}), unhex(sha2({column}, 256)))"


def _outcomes(old: Sql, new: Sql) -> dict[str, Sql]:
    return {
        "n_compared": "count(*)",
        "n_equal": count_where(f"{old} <=> {new}"),
        "n_changed": count_where(f"{old} != {new}"),
        "n_filled": count_where(f"{old} IS NULL AND {new} IS NOT NULL"),
        "n_cleared": count_where(f"{old} IS NOT NULL AND {new} IS NULL"),
    }
