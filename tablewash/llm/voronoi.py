"""Exact top-k search by inner product, implemented as a kNN join over Voronoi cells.

Queries and data are partitioned by their nearest pivot. Per-cell statistics give each query group a lower bound
on its members' k-th best scores, and a vector is replicated only to the groups where it could reach that bound.
See Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce" (2012).

A query's norm does not affect its ranking, so distances are angles, which satisfy the triangle inequality, and
bounds assume unit-norm queries. Pruning is effective for clustered vectors. No exact method can prune uniformly
distributed high-dimensional vectors, so those are compared by brute force in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tablewash.frames import limit_partitions, create_local_dataframe, get_single_row
from tablewash.llm.execution import make_arrow_udf, shuffle_partitions
from tablewash.llm.text import lengths_to_offsets, offsets_to_segment_ids
from tablewash.workspace import store

_MIN_PIVOTS, _MAX_PIVOTS = 8, 512
# Pads every angle by far more than its rounding error, so that rounding never prunes a true neighbor.
_TOLERANCE = 1e-5
_SCORES_PER_BATCH = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Non-finite components become null."""
    doubles = embedding.cast("array<double>")
    return transform(
        doubles, lambda x: when(F.abs(x) < float("inf"), F.floor(x * scale))
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    n_pivots: int | None = None,
    tile_queries: int = 4096,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return the ``k`` data rows with the highest inner product for each query, or all rows if there are fewer.

    Both inputs need an integer ``id`` and an integer ``vector``; other columns are ignored. Each task compares
    about ``tile_queries`` queries with ``tile_rows`` rows. These and ``n_pivots`` affect only performance.

    Returns ``query_id``, ``rank`` (1-based), ``id`` and ``score``. Ties go to the smaller id. Rows with a null id,
    vector or component are excluded, shorter vectors are zero-padded, and duplicate ids keep only their best
    score. Scores that overflow 64 bits are clamped. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, queries, data = (
        data.sparkSession,
        _filter_valid_vectors(queries),
        _filter_valid_vectors(data),
    )
    sides = queries.selectExpr("1 AS asks", "vector").union(
        data.selectExpr("0", "vector")
    )
    n_queries, n_dims = get_single_row(
        sides.selectExpr("sum(asks)", "greatest(max(size(vector)), 1)")
    )
    if not n_queries:
        return create_local_dataframe(
            spark, [], "query_id long, rank int, id long, score long"
        )

    n_pivots = n_pivots or min(max(n_queries // tile_queries, _MIN_PIVOTS), _MAX_PIVOTS)
    pivot_sample = (
        limit_partitions(queries)
        .orderBy(xxhash64("id"), "id")
        .limit(n_pivots)
        .toArrow()
    )
    pivots = _normalize_vectors(_to_matrix(pivot_sample["vector"], n_dims))[0]
    queries, data = store(_assign_cells(queries, pivots)), store(
        _assign_cells(data, pivots)
    )
    groups = _plan_groups(
        queries, data, pivots, k + skip_own_id, tile_queries, tile_rows
    )

    tile_keys = ["group", "block", "slice"]
    sides = [
        side.repartition(shuffle_partitions(spark), *tile_keys).groupBy(*tile_keys)
        for side in groups.tiles(queries, data)
    ]

    def search_tile(query_block: pa.Table, data_slice: pa.Table) -> pa.Table:
        return _top_k_in_tile(query_block, data_slice, k, n_dims, skip_own_id)

    candidates_df = (
        sides[0]
        .cogroup(sides[1])
        .applyInArrow(search_tile, "query_id long, id long, score long")
    )
    deduplicated_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return deduplicated_df.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _QueryGroups:
    """The Voronoi cells that contain queries.

    Each has an angular ``radius`` around its pivot that covers its queries, a lower bound (``floor``) on their
    k-th best scores, and a count of query blocks and data slices.
    """

    cells: np.ndarray
    pivots: np.ndarray
    radius: np.ndarray
    floor: np.ndarray
    n_blocks: np.ndarray
    n_slices: np.ndarray

    def needing(self, vectors: pa.Array) -> pa.Array:
        """Return, for each vector, the groups in which it could be in a query's top k."""
        norms, angles = _norms_and_pivot_angles(
            _to_matrix(vectors, self.pivots.shape[1]), self.pivots
        )
        is_candidate = (
            norms[:, None] * np.cos(np.maximum(angles - self.radius, 0)) >= self.floor
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate.sum(axis=1)),
            self.cells[np.nonzero(is_candidate)[1]],
        )

    def tiles(self, queries: DataFrame, data: DataFrame) -> Iterator[DataFrame]:
        """Yield queries, then data, salted and replicated to pair each query block with its group's data slices."""
        counts = zip(
            self.cells.tolist(),
            self.n_blocks.tolist(),
            self.n_slices.tolist(),
            strict=True,
        )
        counts_df = broadcast(
            create_local_dataframe(
                data.sparkSession, counts, "group int, n_block long, n_slice long"
            )
        )
        for df, group, salt_key, replica_key in (
            (queries, col("cell"), "block", "slice"),
            (
                data,
                explode(make_arrow_udf(self.needing, "array<int>")("vector")),
                "slice",
                "block",
            ),
        ):
            tiled_df = df.select("id", "vector", group.alias("group")).join(
                counts_df, "group"
            )
            tiled_df = tiled_df.withColumn(
                salt_key, pmod(xxhash64("id"), f"n_{salt_key}")
            )
            tiled_df = tiled_df.withColumn(
                replica_key, explode(sequence(lit(0), col(f"n_{replica_key}") - 1))
            )
            yield tiled_df.select("group", "block", "slice", "id", "vector")


def _plan_groups(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    n_neighbors: int,
    tile_queries: int,
    tile_rows: int,
) -> _QueryGroups:
    """Compute each group's bounds from per-cell summaries, whose size depends only on the pivot count and k."""
    query_stats, data_stats = (_collect_as_numpy(side) for side in (queries, data))
    query_pivots = pivots[query_stats["cell"]]
    radius = query_stats["radius"] + _TOLERANCE

    rank_in_cell = row_number().over(
        Window.partitionBy("cell").orderBy(expr("-length * cos(angle)"), "id")
    )
    top_rows = (
        data.withColumn("place", rank_in_cell)
        .where(col("place") <= n_neighbors)
        .dropDuplicates(["id"])
        .toArrow()
    )
    norms, angles = _norms_and_pivot_angles(
        _to_matrix(top_rows["vector"], pivots.shape[1]), query_pivots
    )
    min_scores = norms[:, None] * (
        np.cos(np.minimum(angles + radius, np.pi)) - _TOLERANCE
    )
    lower_bounds = (
        np.sort(min_scores, axis=0)[-n_neighbors]
        if len(top_rows) >= n_neighbors
        else np.full(len(radius), -np.inf)
    )

    min_angles = (
        _norms_and_pivot_angles(pivots[data_stats["cell"]], query_pivots)[1]
        - data_stats["radius"][:, None]
        - radius
    )
    is_candidate = (
        data_stats["longest"][:, None] * np.cos(min_angles.clip(0, np.pi / 2))
        >= lower_bounds
    )
    n_slices = data_stats["n"] @ is_candidate // tile_rows + 1
    return _QueryGroups(
        query_stats["cell"],
        query_pivots,
        radius,
        lower_bounds,
        query_stats["n"] // tile_queries + 1,
        n_slices,
    )


def _collect_as_numpy(df: DataFrame) -> dict[str, np.ndarray]:
    agg_exprs = [
        count("*").alias("n"),
        F.max("angle").alias("radius"),
        F.max("length").alias("longest"),
    ]
    cell_stats = df.groupBy("cell").agg(*agg_exprs).toArrow()
    return {name: cell_stats[name].to_numpy() for name in cell_stats.column_names}


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("id").cast("long").alias("id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    return typed_df.where("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell``, its ``angle`` to that cell's pivot, and its norm (``length``)."""
    nearest_pivot_udf = make_arrow_udf(
        partial(_find_nearest_pivot, pivots=pivots),
        "struct<cell: int, angle: double, length: double>",
    )
    return df.select("*", inline(array(nearest_pivot_udf("vector"))))


def _find_nearest_pivot(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    norms, angles = _norms_and_pivot_angles(
        _to_matrix(vectors, pivots.shape[1]), pivots
    )
    cells = angles.argmin(axis=1).astype(np.int32)
    return pa.StructArray.from_arrays(
        [cells, angles.min(axis=1), norms], ["cell", "angle", "length"]
    )


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, n_dims: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` within a tile. Data is sorted by id so argmax breaks ties by the smaller id."""
    data = data.sort_by("id")
    ids, id_offsets = np.unique(data["id"].to_numpy(), return_index=True)
    query_matrix, data_matrix = _cast_for_exact_matmul(
        _to_matrix(queries["vector"], n_dims), _to_matrix(data["vector"], n_dims)
    )
    results = [np.empty((3, 0), np.int64)]
    batch_size = _SCORES_PER_BATCH // (len(data) + 1) + 1
    for start in range(0, len(queries) if len(data) else 0, batch_size):
        query_ids = queries["id"][start : start + batch_size].to_numpy()
        scores = (
            (query_matrix[start : start + batch_size] @ data_matrix.T)
            .clip(-_MAX_SCORE, _MAX_SCORE)
            .astype(np.int64)
        )
        if len(ids) < len(data):
            scores = np.maximum.reduceat(scores, id_offsets, axis=1)
        if skip_own_id:
            scores[query_ids[:, None] == ids] = _NO_SCORE
        for _ in range(min(k, len(ids))):
            best = np.arange(len(query_ids)), scores.argmax(axis=1)
            results.append(
                np.stack([query_ids, ids[best[1]], scores[best]])[
                    :, scores[best] != _NO_SCORE
                ]
            )
            scores[best] = _NO_SCORE
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer matrices to doubles for speed, or to Python ints if the product could lose precision."""
    doubles = left.astype(float), right.astype(float)
    upper_bound = (
        np.abs(doubles[0]).max(initial=0)
        * np.abs(doubles[1]).max(initial=0)
        * left.shape[1]
    )
    return (
        doubles if upper_bound < 2**52 else (left.astype(object), right.astype(object))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * n_dims:
        return values.reshape(-1, n_dims)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    rows = offsets_to_segment_ids(offsets)
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = values
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms. Zero vectors remain zero."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _norms_and_pivot_angles(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return norms and angles to all pivots. A zero query scores all rows equally, so it gets the maximum angle."""
    unit_vectors, norms = _normalize_vectors(vectors)
    return norms, np.where(
        norms[:, None] > 0, np.arccos((unit_vectors @ pivots.T).clip(-1, 1)), np.pi
    )
