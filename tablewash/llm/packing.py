"""Best-fit bin packing of pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on counts: its runtime and plan size
depend only on the capacity, not on the corpus size. Pieces are then assigned to slots by rank within each length.
See Krell et al., "Efficient sequence packing without cross-contamination" (2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewash.frames import collect_small, create_local_dataframe
from tablewash.llm.execution import shuffle_partitions
from tablewash.llm.pieces import tokenize_into_pieces
from tablewash.workspace import store

# Frequent lengths are salted for ranking. Capping the bucket count bounds the broadcast table of rank offsets.
_MAX_SALT_BUCKETS = 1 << 17
_MIN_ROWS_PER_BUCKET = 100


class SlotRun(NamedTuple):
    """Slots for pieces of one length with ranks from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at offset ``used``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    used: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize, split and pack documents; see ``tokenize_into_pieces`` and ``pack_pieces`` for schema and edge cases."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, packing pieces contiguously to keep the sequence count low.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced;
    all others pass through, including nulls. Duplicate rows each get a slot, pieces of equal length are assigned
    based on read order, and empty input yields empty output. Sequence ids are unique but not consecutive.
    """
    spark = pieces.sparkSession
    row = struct("*").alias("row")
    indexed = pieces.drop("sequence_id", "offset").select(
        row, monotonically_increasing_id().alias("serial")
    )
    stored = store(indexed).withColumn("length", col("row.length").cast("long"))
    valid_length = when(col("length").between(1, capacity), col("length")).alias(
        "length"
    )
    histogram = dict(collect_small(stored.groupBy(valid_length).count(), capacity + 1))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    histogram.pop(capacity, None)

    runs, n_planned = plan_slots(histogram, capacity)
    plan = create_local_dataframe(
        spark, runs, ", ".join(f"{name} long" for name in SlotRun._fields)
    )
    candidate_slots = _rank_within_length(stored, histogram).join(
        broadcast(plan), "length"
    )
    short_pieces = candidate_slots.where(
        "rank >= first_rank AND rank < end_rank"
    ).selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "used + (rank - first_rank) % per_sequence * length AS offset",
    )
    # A full-length piece fills its own sequence, so most tokens of long documents are never shuffled.
    full_pieces = stored.where(col("length") == capacity).selectExpr(
        "row", f"serial + {n_planned}L", "0L"
    )
    return short_pieces.union(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[SlotRun], int]:
    """Run best-fit decreasing on a length histogram and return the slot runs and the number of sequences.

    Sequences with the same layout are tracked as one group. Each length adds at most two groups.
    """
    runs: list[SlotRun] = []
    groups: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx == len(groups):
                n_new = -((rank - count) // (capacity // length))
                groups.append((capacity, n_sequences, n_new))
                n_sequences += n_new
            free, first_id, group_size = groups.pop(best_fit_idx)
            per_sequence = min(free // length, count - rank)
            n_used = min(group_size, (count - rank) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    per_sequence,
                    first_id,
                    capacity - free,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free - per_sequence * length, first_id, n_used))
            if n_used < group_size:
                insort(groups, (free, first_id + n_used, group_size - n_used))
    return runs, n_sequences


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign zero-based ranks within each length in the histogram, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    n_buckets = min(_MAX_SALT_BUCKETS, 16 * shuffle_partitions(spark))
    rows_per_bucket = max(_MIN_ROWS_PER_BUCKET, sum(histogram.values()) // n_buckets)
    salt_factors = [
        (length, count // rows_per_bucket + 1) for length, count in histogram.items()
    ]
    salted = pieces.join(
        broadcast(
            create_local_dataframe(spark, salt_factors, "length long, n_shares long")
        ),
        "length",
    )
    salted = salted.withColumn("share", pmod(xxhash64("serial"), "n_shares"))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("earlier"))
    )
    ranked = salted.withColumn(
        "place",
        row_number().over(Window.partitionBy("length", "share").orderBy("serial")),
    )
    return ranked.join(broadcast(offsets), ["length", "share"]).withColumn(
        "rank", expr("earlier + place - 1")
    )
