"""Tests for SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import count
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablewash.frames import create_local_dataframe
from tablewash.llm import queries, vantage
from tablewash.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tablewash.operators.skew import measure_size
from tablewash.queries.tables import load_table
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(edges) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in list(parent)}


def reference_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[list[int]]:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def test_simhash_groups_match_brute_force(spark, data_dir):
    ids, texts = zip(
        *collect_rows(
            load_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        strict=True,
    )
    fingerprints = list(map(plain_fingerprint, texts))
    component_by_id = reference_connected_components(
        (ids[a], ids[b]) for a, b in reference_hamming_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_by_id.get(doc_id, doc_id))
        for doc_id, fingerprint in zip(ids, fingerprints, strict=True)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "shard_rows"), [(4, 128), (4, None), (1, 64), (7, 256)]
)
def test_components_are_preserved_across_shard_boundaries(
    spark, max_distance, shard_rows
):
    rng = Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(1000)]
    for _ in range(2500):
        flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    dense_cluster = [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(700)
    ]
    fingerprints = list({*fingerprints, *dense_cluster})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    edges = collect_rows(
        find_near_duplicate_edges(
            measure_size(
                create_local_dataframe(spark, zip(signed), "fingerprint long")
            ),
            max_distance,
            shard_rows,
        )
    )
    expected = reference_connected_components(
        (signed[a], signed[b])
        for a, b in reference_hamming_pairs(fingerprints, max_distance)
    )
    assert reference_connected_components(edges) == expected


def test_vantage_point_trees_prune_most_unrelated_pairs():
    fingerprints = np.sort(
        np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    )
    forest = [
        vantage.build_tree(fingerprints, metrics, 256, count())
        for metrics in vantage.forest_metrics(4)
    ]
    n_comparisons = sum(
        len(members) ** 2
        for tree in forest
        for _, members in vantage.partition_by_leaf(tree, fingerprints)
    )
    assert n_comparisons < 0.04 * len(fingerprints) ** 2


def test_handles_edge_case_documents(any_size, odd_docs):
    groups_df = near_duplicate_groups(odd_docs).selectExpr(
        "doc_id", "hex(fingerprint)", "component_id"
    )
    fingerprints = [
        (doc_id, plain_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        groups_df,
        [
            (doc_id, f"{fingerprint:X}", doc_id if fingerprint else 1)
            for doc_id, fingerprint in fingerprints
        ],
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {row for row in EDGE_CASE_ROWS if row[0] == 1 or (row[1] or "").strip()},
    )


def test_handles_empty_input(no_docs):
    assert (
        collect_rows(near_duplicate_groups(no_docs))
        == collect_rows(drop_near_duplicates(no_docs))
        == []
    )
