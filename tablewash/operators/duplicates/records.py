"""Entity resolution: matching, clustering and merging duplicate records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, select_columns, with_columns
from tablewash.functions.sql import Sql, quote
from tablewash.functions.text import match_key
from tablewash.operators.duplicates.components import connected_components
from tablewash.operators.duplicates.similar import find_similar_texts
from tablewash.operators.reshape import melt
from tablewash.operators.skew import SizedTable, fan_out_join, lookup_join, materialize
from tablewash.workspace import checkpoint, store

_BLOCK_TEXT_KEY = ("block", "text")
_TILE_RECORDS = 128


@dataclass(frozen=True)
class NearMatch:
    """Fuzzy match criteria: equal blocking key (``block``) and ``text`` within ``max_distance`` edits.

    Both comparisons ignore case and extra spaces. Records where either value is blank never match.
    """

    key: str
    block: str
    text: str
    max_distance: int = 2


def find_matching_pairs(df: DataFrame, match: NearMatch) -> DataFrame:
    """Return ``id_a`` < ``id_b`` and ``distance`` for every matching pair of records.

    Distinct texts are matched first and then expanded to records, so the cost scales with the output size.
    To merge duplicates use ``near_duplicate_groups``, which avoids enumerating all pairs in a group.
    """
    records_df = _normalize_records(df, match)
    text_counts = _count_distinct_texts(records_df)
    exact_matches_df = text_counts.table.where("n > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    text_pairs_df = find_similar_texts(
        text_counts.table.select("block", "text"), match.max_distance
    ).unionByName(exact_matches_df)
    partial_pairs_df = lookup_join(
        records_df.toDF("partner", "block", "text_b"),
        materialize(text_pairs_df),
        ["block", "text_b"],
        "inner",
    )
    matches = materialize(
        partial_pairs_df.selectExpr("block", "text_a AS text", "partner", "distance")
    )
    pairs_df = _join_matches(records_df, matches, text_counts).where(
        "distance > 0 OR id < partner"
    )
    return pairs_df.selectExpr(
        "least(id, partner) AS id_a", "greatest(id, partner) AS id_b", "distance"
    )


def near_duplicate_groups(df: DataFrame, match: NearMatch) -> SizedTable:
    """Cluster transitively matching records; see ``connected_components`` for the output columns.

    Records with the same text are linked to the one with the smallest id, and only those representatives are
    linked to each other, so the edge count stays linear in the number of duplicates.
    """
    records_df = _normalize_records(df, match)
    text_counts = _count_distinct_texts(records_df)
    exact_edges_df = lookup_join(
        records_df, text_counts, _BLOCK_TEXT_KEY, "inner"
    ).selectExpr("first_id AS id_a", "id AS id_b")
    fuzzy_edges_df = checkpoint(
        find_similar_texts(
            text_counts.table.select("block", "text"), match.max_distance
        )
    )
    for side in "ab":
        representatives = text_counts.bounding(text_counts.table.drop("n")).renamed(
            "block", f"text_{side}", f"id_{side}"
        )
        fuzzy_edges_df = lookup_join(
            fuzzy_edges_df, representatives, ["block", f"text_{side}"], "inner"
        )
    return connected_components(
        exact_edges_df.unionByName(fuzzy_edges_df.select("id_a", "id_b"))
    )


def shared_value_groups(
    df: DataFrame, key: str, values: Mapping[str, Sql]
) -> SizedTable:
    """Cluster records transitively linked by shared ``values`` (string expressions; nulls never match).

    Each record is linked only to the smallest key with the same value, so the edge count is linear rather
    than quadratic in the number of records sharing a value.
    """
    values_df = melt(df, values, [key]).toDF("id_b", "column_name", "value")
    counts_df = aggregate(
        values_df, ["column_name", "value"], "min(id_b) AS id_a", "count(*) AS n"
    )
    shared_values = materialize(counts_df.where("n > 1").drop("n"))
    return connected_components(
        lookup_join(values_df, shared_values, ["column_name", "value"], "inner")
    )


def with_groups(df: DataFrame, key: str, groups: SizedTable) -> DataFrame:
    """Add ``cluster_id`` (the group's smallest key) and ``cluster_size``; unmatched records are singletons."""
    cluster_lookup = groups.renamed(key, "_component", "_size")
    return lookup_join(df, cluster_lookup, [key]).selectExpr(
        *map(quote, df.columns),
        f"coalesce(_component, {quote(key)}) AS cluster_id",
        "coalesce(_size, 1) AS cluster_size",
    )


def merge_groups(
    df: DataFrame, key: str, groups: SizedTable, recency: str
) -> DataFrame:
    """Merge each group into one record with its smallest integer ``key``, and add ``n_records``.

    Every other column takes the group's first non-null value, ordered by ``recency`` descending (nulls
    last), then by key ascending. Unmatched records bypass the aggregation.
    """
    value_cols = [quote(name) for name in df.columns if name != key]
    cluster_lookup = groups.renamed(key, "_component", "_size")
    # The bitwise complement reverses the key's order and, unlike negation, cannot overflow.
    precedence = f"struct({quote(recency)}, ~{quote(key)})"
    agg_exprs = (
        f"max_by({name}, IF({name} IS NULL, NULL, {precedence})) AS {name}"
        for name in value_cols
    )
    merged_df = aggregate(
        lookup_join(df, cluster_lookup, [key], "inner"),
        ["_component"],
        "count(*) AS n_records",
        *agg_exprs,
    )
    unmatched_df = lookup_join(
        df,
        cluster_lookup.bounding(select_columns(cluster_lookup.table, [key])),
        [key],
        "anti",
    )
    return unmatched_df.selectExpr(quote(key), "1L AS n_records", *value_cols).union(
        merged_df
    )


def _normalize_records(df: DataFrame, match: NearMatch) -> DataFrame:
    block = match_key(quote(match.block))
    text = match_key(quote(match.text))
    non_blank_df = df.where(
        f"trim({quote(match.block)}) != '' AND trim({quote(match.text)}) != ''"
    )
    return store(
        non_blank_df.selectExpr(
            f"{quote(match.key)} AS id", f"{block} AS block", f"{text} AS text"
        )
    )


def _count_distinct_texts(records_df: DataFrame) -> SizedTable:
    counts_df = aggregate(
        records_df, _BLOCK_TEXT_KEY, "min(id) AS first_id", "count(*) AS n"
    )
    return materialize(counts_df, "coalesce(max(n), 0) AS most_copies", keep=store)


def _join_matches(
    records_df: DataFrame, matches: SizedTable, text_counts: SizedTable
) -> DataFrame:
    """Join each record to all matches for its block and text.

    A frequent text causes a large join fan-out well before it qualifies as a hot key. Its records are
    therefore salted (the ``tile`` column) to spread them across tasks.
    """
    if text_counts.figures["most_copies"] <= _TILE_RECORDS:
        return lookup_join(records_df, matches, _BLOCK_TEXT_KEY, "inner")
    frequent_df = text_counts.table.where(f"n > {_TILE_RECORDS}")
    salt_ranges = materialize(
        frequent_df.selectExpr(*_BLOCK_TEXT_KEY, f"n DIV {_TILE_RECORDS} AS last_tile")
    )

    def add_salt(df: DataFrame, salt_expr: Sql) -> DataFrame:
        joined_df = lookup_join(df, salt_ranges, _BLOCK_TEXT_KEY).fillna(
            0, ["last_tile"]
        )
        return with_columns(joined_df, {"tile": salt_expr}).drop("last_tile")

    salted_df = add_salt(records_df, "pmod(xxhash64(id), last_tile + 1)")
    return fan_out_join(
        salted_df,
        add_salt(matches.table, "explode(sequence(0L, last_tile))"),
        [*_BLOCK_TEXT_KEY, "tile"],
    )
