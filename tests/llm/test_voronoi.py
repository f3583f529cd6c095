"""Tests for the Voronoi top-k join against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewash.frames import create_local_dataframe
from tablewash.llm import queries, queries_sql, voronoi
from tablewash.llm.voronoi import quantize, top_k_join
from tests.helpers import INF, NAN, assert_matches_sql, assert_rows_equal, collect_rows

SCHEMA = "id long, vector array<long>"


def reference_top_k(query_rows, data, k: int, skip_own_id: bool = True):
    for query_id in {query_id for query_id, _ in query_rows}:
        best_scores = {}
        for query in (
            vector for vector_id, vector in query_rows if vector_id == query_id
        ):
            for row_id, vector in data:
                if not (skip_own_id and row_id == query_id):
                    best_scores[row_id] = max(
                        best_scores.get(row_id, -INF),
                        sum(a * b for a, b in zip(query, vector, strict=False)),
                    )
        ranked = sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))
        yield from ((query_id, rank, *item) for rank, item in enumerate(ranked[:k], 1))


def test_nearest_embeddings_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        queries_sql.NEAREST_EMBEDDINGS,
        data_dir,
    )


def test_clustered_data_is_replicated_only_to_relevant_query_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = (
        100 * np.eye(8)[np.arange(1600) % 8] + rng.normal(0, 4, (1600, 8))
    ) * rng.uniform(1, 2, (1600, 1))
    data = list(enumerate(vectors.astype(int).tolist()))
    captured_tiles = []
    original_tiles = voronoi._QueryGroups.tiles
    monkeypatch.setattr(
        voronoi._QueryGroups,
        "tiles",
        lambda *args: captured_tiles.extend(original_tiles(*args)) or captured_tiles,
    )
    neighbors_df = top_k_join(
        create_local_dataframe(spark, data[:96], SCHEMA),
        create_local_dataframe(spark, data, SCHEMA),
        3,
        n_pivots=40,
    )
    assert_rows_equal(
        neighbors_df, reference_top_k(data[:96], data, 3, skip_own_id=False)
    )
    assert captured_tiles[1].count() < 0.1 * 40 * len(data)


@pytest.mark.parametrize("width", [2, 16])
def test_handles_ties_skewed_vectors_and_small_tiles(spark, width):
    vectors = np.random.default_rng(width).integers(-3, 4, (600, width))
    vectors[::3], vectors[1::50] = vectors[0], 0
    data = list(enumerate(vectors.tolist(), -300))
    queries_df = create_local_dataframe(spark, data[:120], SCHEMA)
    data_df = create_local_dataframe(spark, data, SCHEMA)
    neighbors_df = top_k_join(
        queries_df,
        data_df,
        5,
        skip_own_id=True,
        n_pivots=20,
        tile_queries=16,
        tile_rows=150,
    )
    assert_rows_equal(neighbors_df, reference_top_k(data[:120], data, 5))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [5, -9]),
        (2, []),
        (3, [4]),
        (4, [2**30 + 1, 7, 1]),
        (5, [2**30 + 3, 1]),
    ]
    df = create_local_dataframe(
        spark, [*valid_rows, (None, [1, 1]), (6, None), (7, [1, None])], SCHEMA
    )
    df = df.selectExpr("*", "1 AS cell", "2 AS score", "3 AS query_id")
    assert_rows_equal(
        top_k_join(df, df, 9, skip_own_id=True),
        reference_top_k(valid_rows, valid_rows, 9),
    )
    assert (
        collect_rows(top_k_join(df, df.limit(0), 2))
        == collect_rows(top_k_join(df.limit(0), df, 2))
        == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    df = create_local_dataframe(
        spark, [([0.5, -0.001, NAN, -INF, None],), (None,)], "embedding array<float>"
    )
    assert_rows_equal(
        df.select(quantize(col("embedding"), 256)),
        [([128, -1, None, None, None],), (None,)],
    )
