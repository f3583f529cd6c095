"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node splits fingerprints by their distance from a vantage point. By the triangle inequality, these distances
differ by at most ``reach`` for two fingerprints within ``reach`` of each other. Overlapping the inner and outer
branches by that margin puts every matching pair together in at least one branch, so no cross-branch comparisons
are needed. See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces" (1993).

Over all 64 bits, unrelated fingerprints are 32 +- 4 apart, so an overlap of 4 prunes almost nothing. One tree is
therefore built per bit slice: a matching pair differs by at most one bit in some slice, so that slice's tree
needs an overlap of only 1. A node uses all bits when that gives a better split, such as in a dense cluster
whose members are identical on the slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

BITS = 64
_LEAF_SIZE = 384
_CANDIDATES, _PROBES = 8, 512
# Upper bound on the fraction of pairwise comparisons that may remain after a split.
_MAX_SPLIT_COST_RATIO = 0.85
_COMPARISONS_PER_BATCH = 1 << 20


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, where ``reach`` is the maximum distance of a matching pair."""

    mask: int
    reach: int


@dataclass(frozen=True)
class Split:
    """A split defined by a ball of ``radius`` around a vantage point."""

    vantage: int
    metric: Metric
    radius: int

    def branches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner (within ``radius + reach``) and outer (beyond ``radius``) fingerprints."""
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.metric.mask)
        return (
            fingerprints[distances <= self.radius + self.metric.reach],
            fingerprints[distances > self.radius],
        )


class Leaf(NamedTuple):
    """A leaf node, with its id and the number of fingerprints assigned to it when the tree was built."""

    number: int
    size: int


class Node(NamedTuple):
    """A split with its inner and outer subtrees."""

    split: Split
    subtrees: tuple[Node | Leaf, ...]


def forest_metrics(max_distance: int) -> list[tuple[Metric, Metric]]:
    """Return each tree's metrics, such that every pair within ``max_distance`` matches in at least one tree.

    By the pigeonhole principle, a pair that exceeds ``reach`` in every slice differs in at least
    ``max_distance + 1`` bits in total.
    """
    thresholds = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bounds = [BITS * i // len(thresholds) for i in range(len(thresholds) + 1)]
    slice_metrics = [
        Metric(2**high - 2**low, threshold)
        for low, high, threshold in zip(bounds, bounds[1:], thresholds, strict=False)
    ]
    return [(metric, Metric(2**BITS - 1, max_distance)) for metric in slice_metrics]


def build_tree(
    fingerprints: np.ndarray,
    metrics: Sequence[Metric],
    leaf_size: int,
    leaf_ids: Iterator[int],
) -> Node | Leaf:
    """Recursively split fingerprints until at most ``leaf_size`` remain or no effective split is found."""
    split = (
        _find_best_split(fingerprints, metrics)
        if len(fingerprints) > leaf_size
        else None
    )
    if split is None:
        return Leaf(next(leaf_ids), len(fingerprints))
    return Node(
        split,
        tuple(
            build_tree(branch, metrics, leaf_size, leaf_ids)
            for branch in split.branches(fingerprints)
        ),
    )


def partition_by_leaf(
    tree: Node | Leaf, fingerprints: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Route fingerprints through the tree and yield each leaf reached, along with its fingerprints."""
    if isinstance(tree, Leaf):
        yield tree, fingerprints
        return
    for subtree, branch in zip(
        tree.subtrees, tree.split.branches(fingerprints), strict=True
    ):
        if len(branch):
            yield from partition_by_leaf(subtree, branch)


def cluster_fingerprints(
    fingerprints: np.ndarray, metrics: Sequence[Metric], max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component of matches. The input must be sorted."""
    parents = np.arange(len(fingerprints))
    for _, members in partition_by_leaf(
        build_tree(fingerprints, metrics, _LEAF_SIZE, count()), fingerprints
    ):
        indices = np.searchsorted(fingerprints, members)
        batch_size = max(1, _COMPARISONS_PER_BATCH // len(members))
        for start in range(0, len(members), batch_size):
            is_match = (
                np.bitwise_count(
                    members[start : start + batch_size, None] ^ members[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            _union(parents, indices[start + left], indices[start + right])
    return _find(parents, np.arange(len(fingerprints)))


def _find_best_split(
    fingerprints: np.ndarray, metrics: Sequence[Metric]
) -> Split | None:
    """Evaluate a few vantage points at all radii on a sample to find the split with the fewest comparisons."""
    sample = fingerprints[:: max(1, len(fingerprints) // _PROBES)]
    candidates = sample[:: max(1, len(sample) // _CANDIDATES)]
    row_offsets = np.arange(len(candidates))[:, None] * (BITS + 1)
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO
    for metric in metrics:
        bins = row_offsets + np.bitwise_count(
            (candidates[:, None] ^ sample) & metric.mask
        )
        counts = np.bincount(bins.reshape(-1), minlength=len(candidates) * (BITS + 1))
        cdf = counts.reshape(len(candidates), -1).cumsum(axis=1) / len(sample)
        costs = (
            cdf[:, np.minimum(np.arange(BITS + 1) + metric.reach, BITS)] ** 2
            + (1 - cdf) ** 2
        )
        if costs.min() < best_cost:
            candidate_index, radius = np.unravel_index(costs.argmin(), costs.shape)
            best_split = Split(int(candidates[candidate_index]), metric, int(radius))
            best_cost = costs.min()
    return best_split


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest, making the smaller root index the parent."""
    while (differs := left != right).any():
        left = _find(parents, left[differs])
        right = _find(parents, right[differs])
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
