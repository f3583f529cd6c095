"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

If a text is split into k + 1 segments, any text within k edits contains one of them unchanged at nearly the
same offset, so only texts that share such a segment are compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB
2012). A frequent segment, such as a common first name in a large block, would still produce many candidate
pairs. However, texts that share it must be within k edits on their remaining characters, so an oversized bucket
is stripped of its common prefix and suffix and split recursively. Each split that barely shrinks a bucket
doubles the size threshold for comparing it directly, with a tiled join. No matching pair is lost at any level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewash.frames import aggregate, stack, with_columns
from tablewash.functions.sql import Sql, all_of, explode_records
from tablewash.operators.skew import fan_out_join, lookup_join, materialize
from tablewash.workspace import store

_MAX_BUCKET = 128
_MAX_SHRINK_RATIO = 0.75
# Probe entries usually outnumber indexed entries by a small factor; a much higher ratio indicates a hot key.
_PROBES_PER_INDEXED_ENTRY = 64


def find_similar_texts(
    texts: DataFrame, max_distance: int, max_bucket_size: int = _MAX_BUCKET
) -> DataFrame:
    """Find pairs of distinct texts in each block within Levenshtein distance ``max_distance``, in code points.

    ``texts`` must contain distinct, non-null ``block`` and ``text`` pairs and should be cheap to rescan. Returns
    ``block``, ``text_a``, ``text_b`` and ``distance``, once per unordered pair.
    """
    # Each entry probes for texts that are ``surplus`` characters shorter. Entries with zero surplus and shift
    # are also indexed (``filed``), so that other probes can match them.
    entries_df = (
        texts.selectExpr(
            "block", "text", f"explode(sequence(0, {max_distance})) AS surplus"
        )
        .where("surplus <= length(text)")
        .selectExpr(
            "*",
            "text AS rest",
            "xxhash64(block, length(text) - surplus) AS bucket",
            "surplus = 0 AS filed",
        )
    )
    entries_df = with_columns(
        entries_df, {"allowed": f"{max_bucket_size}L", "parent_size": "bigint(NULL)"}
    )
    finalized_dfs, is_skewed = [], False
    while True:
        entries_df = _bucket_by_segment(entries_df, max_distance)
        # Indexed texts with at most k remaining characters all match each other, so splitting does not help.
        count_exprs = [
            "count(*) AS n_seeking",
            f"count_if(filed AND length(rest) > {max_distance}) AS size",
        ]
        sizes_df = aggregate(
            entries_df,
            ["bucket"],
            *count_exprs,
            "max(allowed) AS allowed",
            "max(parent_size) AS parent_size",
        )
        sizes_df = with_columns(
            sizes_df,
            {
                "allowed": f"IF(size > {_MAX_SHRINK_RATIO} * parent_size, 2, 1) * allowed"
            },
        )
        large_buckets = sizes_df.where(
            f"size > {max_bucket_size} OR n_seeking > {_PROBES_PER_INDEXED_ENTRY * max_bucket_size}"
        )
        large_buckets = materialize(
            large_buckets, "count_if(size > allowed) AS n_crowded"
        )
        is_skewed = is_skewed or large_buckets.n_rows > 0
        if not large_buckets.figures["n_crowded"]:
            return _compare_within_buckets(
                stack([*finalized_dfs, entries_df]), max_distance, in_tiles=is_skewed
            )
        oversized_buckets = large_buckets.bounding(
            large_buckets.table.where("size > allowed").select(
                "bucket", "allowed", "size"
            )
        )
        finalized_dfs.append(
            lookup_join(entries_df, oversized_buckets, ["bucket"], "anti")
        )
        oversized_buckets = oversized_buckets.renamed(
            "bucket", "allowed", "parent_size"
        )
        to_split_df = lookup_join(
            entries_df.drop("allowed", "parent_size"),
            oversized_buckets,
            ["bucket"],
            "inner",
        )
        entries_df = _strip_common_affixes(store(to_split_df.distinct()))


def _strip_common_affixes(entries_df: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all texts in a bucket, which preserves their edit distances.

    The longest common prefix of a set of strings equals that of its lexicographic minimum and maximum.
    """

    def common_prefix_length(text: Sql) -> Sql:
        min_chars, max_chars = (
            f"split({agg_func}({text}), '')" for agg_func in ("min", "max")
        )
        return f"int(array_position(array_append(zip_with({min_chars}, {max_chars}, (a, b) -> a <=> b), false), false)) - 1"

    length_exprs = [
        f"{common_prefix_length('rest')} AS head",
        f"{common_prefix_length('reverse(rest)')} AS tail",
        "min(length(rest)) AS shortest",
    ]
    joined_df = lookup_join(
        entries_df,
        materialize(aggregate(entries_df, ["bucket"], *length_exprs)),
        ["bucket"],
        "inner",
    )
    stripped_text = (
        "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
    )
    return with_columns(joined_df, {"rest": stripped_text}).drop(
        "head", "tail", "shortest"
    )


def _bucket_by_segment(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each entry into one bucket per feasible segment and shift, removing that segment from ``rest``.

    If segment i is the unchanged one, at most i edits occur before it and at most k - i after it.
    """
    n_segments = max_distance + 1
    segment_shifts = (
        {"segment": str(i), "shift": str(shift)}
        for i in range(n_segments)
        for shift in range(-i, i + 1)
    )
    target_length = "(length(rest) - surplus)"
    start, end = (
        f"int({index} * {target_length} DIV {n_segments})"
        for index in ("segment", "(segment + 1)")
    )
    segments_df = (
        entries_df.selectExpr("*", explode_records(segment_shifts))
        .where(f"abs(surplus - shift) <= {max_distance} - segment")
        .selectExpr("*", f"{start} + shift AS skip", f"{end} - {start} AS width")
        .where("skip >= 0 AND skip + width <= length(rest)")
    )
    return segments_df.selectExpr(
        "block",
        "text",
        "surplus",
        "allowed",
        "parent_size",
        "concat(left(rest, skip), substr(rest, skip + width + 1)) AS rest",
        "xxhash64(bucket, segment, substr(rest, skip + 1, width)) AS bucket",
        "filed AND shift = 0 AS filed",
    )


def _compare_within_buckets(
    entries_df: DataFrame, max_distance: int, *, in_tiles: bool
) -> DataFrame:
    join_keys = ["bucket", "block"]
    index_df = entries_df.where("filed").selectExpr(*join_keys, "text AS text_a")
    probe_df = entries_df.selectExpr(*join_keys, "text AS text_b", "surplus")
    candidates_df = (
        fan_out_join(probe_df, index_df, join_keys)
        if in_tiles
        else probe_df.join(index_df, join_keys)
    )
    distance = f"levenshtein(text_a, text_b, {max_distance})"
    is_canonical_pair = "IF(surplus = 0, text_a < text_b, true) AND length(text_b) - length(text_a) = surplus"
    matches_df = candidates_df.where(all_of([is_canonical_pair, f"{distance} >= 0"]))
    return matches_df.selectExpr(
        "block", "text_a", "text_b", f"{distance} AS distance"
    ).distinct()
