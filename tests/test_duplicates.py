"""Tests for fuzzy matching and clustering against brute-force results. All names and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations, pairwise
from math import comb

import pytest

from tablewash.frames import create_local_dataframe
from tablewash.jobs.customers import merge_duplicates
from tablewash.operators.duplicates import similar
from tablewash.operators.duplicates.components import connected_components
from tablewash.operators.duplicates.records import (
    NearMatch,
    find_matching_pairs,
    shared_value_groups,
)
from tablewash.operators.duplicates.similar import find_similar_texts
from tablewash.workspace import store
from tests.helpers import assert_rows_equal, collect_rows

MATCH = NearMatch(key="id", block="postcode", text="name")


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1000), (2, 3), (1, 2), (3, 10), (0, 1)]
)
def test_find_similar_texts_matches_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    prefixes = ["", "", "maria "]
    texts = {
        rng.choice(prefixes) + "".join(rng.choices("abéè😀", k=rng.randrange(1, 7)))
        for _ in range(300)
    }
    df = create_local_dataframe(
        spark,
        [("x", text) for text in texts] + [("y", "a")],
        "block string, text string",
    )
    actual = [
        (*sorted((a, b)), distance)
        for _, a, b, distance in collect_rows(
            find_similar_texts(df, max_distance, max_bucket)
        )
    ]
    all_pairs = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    assert_rows_equal(actual, [pair for pair in all_pairs if pair[2] <= max_distance])


@pytest.mark.parametrize("alphabet", ["x", "abcdefghijklmnopqrstuvwxyz"])
def test_longer_common_prefix_does_not_materialize_more_rows(
    spark, monkeypatch, alphabet
):
    rng = random.Random(5)
    suffixes = {"".join(rng.choices("0123456789", k=7)) for _ in range(300)}
    n_pairs = sum(edit_distance(*pair) <= 2 for pair in combinations(suffixes, 2))
    counts_by_length = {}
    for length in (25, 200):
        prefix, counts = "".join(
            rng.choices(alphabet, k=length)
        ), counts_by_length.setdefault(length, [])
        monkeypatch.setattr(
            similar,
            "store",
            lambda df, counts=counts: counts.append(df.count()) or store(df),
        )
        df = create_local_dataframe(
            spark,
            [("q", prefix + suffix) for suffix in suffixes],
            "block string, text string",
        )
        assert find_similar_texts(df, 2).count() == n_pairs
    assert sum(counts_by_length[200]) <= sum(counts_by_length[25]) <= 4 * len(suffixes)


def test_matching_ignores_case_and_spaces_but_not_accents(spark, any_size):
    people = [
        (1, "Ann  Lee ", "q1"),
        (2, "ann lee", " Q1"),
        (3, "Änn Lee", "q1"),
        (4, "Ann Lee", "q2"),
    ]
    blanks = [(5, " ", "q1"), (6, "", "q1"), (7, "Ann Lee", None), (8, "Ann Lee", None)]
    df = create_local_dataframe(
        spark, people + blanks, "id bigint, name string, postcode string"
    )
    assert_rows_equal(find_matching_pairs(df, MATCH), [(1, 2, 0), (1, 3, 1), (2, 3, 1)])


def test_pairs_for_skewed_name_are_complete_and_spread_across_partitions(
    spark, any_size
):
    df = spark.range(2000).selectExpr(
        "id", "IF(id < 1990, 'Test User', 'Test Usr') AS name", "'q' AS postcode"
    )
    pairs_df = find_matching_pairs(df, MATCH)
    counts_df = pairs_df.distinct().where("id_a < id_b").groupBy("distance").count()
    assert_rows_equal(counts_df, [(0, comb(1990, 2) + comb(10, 2)), (1, 1990 * 10)])
    partition_sizes = [
        n
        for _, n in collect_rows(
            pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == comb(2000, 2) and len(partition_sizes) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [*pairwise(range(3000)), *((9999, leaf) for leaf in range(5000, 7000))]
    edges += [(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(450)]
    groups = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        smaller, larger = sorted(
            (groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len
        )
        larger |= smaller
        groups.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(group): min(group)
        for group in {id(group): group for group in groups.values()}.values()
    }
    components_df = connected_components(
        create_local_dataframe(spark, edges, "id_a bigint, id_b bigint")
    ).table
    # If plan size estimates compounded across iterations, they would have millions of digits by now.
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 10_000
    )
    assert_rows_equal(
        components_df,
        [(node, min_nodes[id(group)], len(group)) for node, group in groups.items()],
    )


def test_shared_value_groups_avoids_pair_explosion_on_hot_key(spark):
    accounts_df = spark.range(200_000).selectExpr(
        "id", "'desk@office.example' AS email"
    )
    groups_df = shared_value_groups(accounts_df, "id", {"email": "email"}).table
    assert collect_rows(groups_df.select("component", "size").distinct()) == [
        (0, 200_000)
    ]


def test_merge_duplicates_is_transitive_and_keeps_latest_values(spark, tmp_path):
    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 2, 1)
    people = [
        (4, "Annabelle", "q", "old street", old_ts),
        (2, "Annabel", "q", None, new_ts),
        (3, "Annab", "q", "", new_ts),
        (1, "Ann", "q", "undated street", None),
        (9, "Bob Stone", "q", None, None),
    ]
    duplicates_df = spark.range(100, 100_100).selectExpr(
        "id", "'Test User'", "'q'", "NULL", "NULL"
    )
    df = create_local_dataframe(
        spark,
        people,
        "id bigint, name string, postcode string, street string, at timestamp_ntz",
    )
    merged_df = merge_duplicates(df.union(duplicates_df), MATCH, "at", str(tmp_path))
    assert_rows_equal(
        merged_df,
        [
            (1, 4, "Annabel", "q", "", new_ts),
            (9, 1, "Bob Stone", "q", None, None),
            (100, 100_000, "Test User", "q", None, None),
        ],
    )
    id_map_df = spark.read.parquet(str(tmp_path / "id_map"))
    assert_rows_equal(
        id_map_df.where("id <= 101"),
        [(1, 1), (2, 1), (3, 1), (4, 1), (9, 9), (100, 100), (101, 100)],
    )
