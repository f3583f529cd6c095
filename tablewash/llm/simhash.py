"""SimHash near-duplicate detection, using vantage-point trees for exact Hamming distance search.

Fingerprints are deduplicated first. The top levels of the trees are built from a sample and partition the distinct
fingerprints into overlapping shards; each shard then builds its own subtree. A shard emits at most one edge per
fingerprint instead of every matching pair, so its output is linear in the size of a near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from tablewash.llm import vantage
from tablewash.llm.execution import map_texts, prepare_workers, shuffle_partitions
from tablewash.operators.duplicates.components import connected_components
from tablewash.operators.skew import SizedTable, lookup_join, materialize
from tablewash.workspace import store

_SEED = 42
# The sample only affects how work is partitioned. Its size is capped regardless of corpus size.
_MAX_SAMPLE, _SAMPLES_PER_SHARD = 1 << 18, 64
_MIN_SHARD_ROWS, _MAX_SHARD_ROWS = 4096, 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint. A bit is 1 if it is set in more than half the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles of ``shingle_size`` words, including
    duplicates, are joined with spaces and hashed with XXH64 (seed 42). Shorter texts form a single shingle.
    Null, empty and whitespace-only texts return 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(doc.split(), shingle_size) for doc in lowercased], pa.int64()
        )

    return map_texts(text, compute_fingerprints, "long")


def near_duplicate_groups(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for every input row, including
    duplicates. Texts with no words get fingerprint 0 and are matched normally. Rows with null ids are also matched,
    but ``component_id`` is null only if every id in the group is null. Texts are never truncated, tied bits are 0,
    other columns are ignored regardless of name, and empty input produces empty output.
    """
    hashes_df = store(
        docs_df.select("doc_id", simhash("text", shingle_size).alias("fingerprint"))
    )
    representatives = _find_group_representatives(
        hashes_df.withColumnRenamed("doc_id", "key"), max_distance
    )
    joined_df = lookup_join(hashes_df, representatives, ["fingerprint"])
    return joined_df.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    key = expr(
        "named_struct('no_id', doc_id IS NULL, 'id', doc_id, 'text', xxhash64(text))"
    ).alias("key")
    hashes_df = store(
        docs_df.select(key, simhash("text", shingle_size).alias("fingerprint"))
    )
    members_df = lookup_join(
        hashes_df,
        _find_group_representatives(hashes_df, max_distance),
        ["fingerprint"],
        "inner",
    )
    counts_df = members_df.groupBy("key", expr("key <=> leader").alias("leads")).count()
    duplicates = materialize(
        counts_df.where("count > 1 OR NOT leads").drop("count"),
        "count_if(leads) AS n_repeated",
    )

    flagged_df = lookup_join(
        docs_df.select(key, struct("*").alias("row")), duplicates, ["key"]
    )
    deduped_df = flagged_df.where("leads IS NULL")
    if duplicates.figures["n_repeated"]:
        deduped_df = deduped_df.unionByName(
            flagged_df.where("leads").dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def find_near_duplicate_edges(
    hashes: SizedTable, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Build edges (``id_a``, ``id_b``) between distinct ``fingerprint`` values.

    The connected components of the edges are exactly the near-duplicate groups. ``shard_rows`` is the target
    number of fingerprints per task and does not affect the components.
    """
    if not 0 <= max_distance < vantage.BITS:
        raise ValueError(f"max_distance must lie between 0 and {vantage.BITS - 1}")
    df = hashes.table.select("fingerprint")
    prepare_workers(df.sparkSession)
    n_partitions = shuffle_partitions(df.sparkSession)
    shard_rows = shard_rows or min(
        max(hashes.n_rows // n_partitions, _MIN_SHARD_ROWS), _MAX_SHARD_ROWS
    )
    stride = max(1, shard_rows // _SAMPLES_PER_SHARD, hashes.n_rows // _MAX_SAMPLE)
    sample = np.sort(
        _fingerprints_as_uint64(
            df.where(xxhash64("fingerprint") % stride == 0).toArrow()
        )
    )
    metrics = vantage.forest_metrics(max_distance)
    leaf_ids = count()
    forest = [
        vantage.build_tree(sample, tree_metrics, _SAMPLES_PER_SHARD, leaf_ids)
        for tree_metrics in metrics
    ]

    def build_edges(shard: pa.Table) -> pa.Table:
        members = np.sort(_fingerprints_as_uint64(shard))
        roots = members[
            vantage.cluster_fingerprints(
                members, metrics[shard["tree"][0].as_py()], max_distance
            )
        ]
        return pa.table(
            {"id_a": roots.view(np.int64), "id_b": members.view(np.int64)}
        ).filter(roots != members)

    keys = ["tree", "leaf", "tile"]
    sharded_df = df.mapInArrow(
        partial(_route_to_leaves, forest=forest),
        "tree long, leaf long, tile long, fingerprint long",
    )
    return (
        sharded_df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(build_edges, "id_a long, id_b long")
        .distinct()
    )


def _fingerprint(words: list[bytes], shingle_size: int) -> int:
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_size, len(words))
    space_offsets = np.flatnonzero(
        np.frombuffer(b" %b " % joined, np.uint8) == ord(" ")
    )
    spans = zip(
        space_offsets[:-width].tolist(),
        (space_offsets[width:] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(joined[start:end], _SEED) for start, end in spans], "<u8"
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
        minlength=2048,
    )
    majority = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _find_group_representatives(hashes_df: DataFrame, max_distance: int) -> SizedTable:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum ``key``, returned as ``leader``."""
    distinct = materialize(
        hashes_df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).renamed("fingerprint", "component", "size")
    members_df = lookup_join(distinct.table, components, ["fingerprint"]).where(
        "n > 1 OR component IS NOT NULL"
    )
    members_df = members_df.select(
        "fingerprint", "key", coalesce("component", "fingerprint").alias("component")
    )
    representatives = materialize(
        members_df.groupBy("component").agg(F.min("key").alias("leader"))
    )
    return materialize(
        lookup_join(members_df, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], forest: Sequence[vantage.Node | vantage.Leaf]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to every leaf it falls into.

    A skewed leaf that no vantage point can split is hashed into buckets, and each pair of buckets forms a tile.
    """
    for batch in batches:
        assignments = []
        for tree_id, tree in enumerate(forest):
            for leaf, members in vantage.partition_by_leaf(
                tree, _fingerprints_as_uint64(batch)
            ):
                n_buckets = max(1, leaf.size // _SAMPLES_PER_SHARD)
                bucket = (members * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(
                    np.int64
                ) % n_buckets
                for other_bucket in range(n_buckets):
                    tile = np.minimum(bucket, other_bucket) * n_buckets + np.maximum(
                        bucket, other_bucket
                    )
                    assignments.append(
                        np.broadcast_arrays(
                            tree_id, leaf.number, tile, members.view(np.int64)
                        )
                    )
        if assignments:
            yield pa.record_batch(
                list(np.hstack(assignments)), ["tree", "leaf", "tile", "fingerprint"]
            )


def _fingerprints_as_uint64(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
