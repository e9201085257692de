"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Each node partitions its points by their distance from a vantage point. By the triangle inequality,
two points within `radius` of each other differ by at most `radius` in that distance, so a pair can
only span the split if both points are within `radius` of the boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Below this many pairs, a brute-force comparison is cheaper than another split.
_LEAF_PAIRS = 1 << 16


@dataclass(frozen=True)
class ShardTree:
    """Upper tree levels, with shards as leaves. Points within `limit` of `vantage` go to `inner`."""

    vantage: int
    limit: int
    inner: "ShardTree | int"
    outer: "ShardTree | int"


def fit_shards(sample: np.ndarray, shards: range) -> ShardTree | int:
    """Split distinct sample points into roughly equal shards, numbered from inner to outer."""
    if len(shards) == 1 or len(sample) < 2:
        return shards[0]
    distances = hamming_distances(sample, sample[0])
    limit = _find_split_distance(distances)
    is_inner = distances <= limit
    split_index = min(max(1, round(len(shards) * is_inner.mean())), len(shards) - 1)
    return ShardTree(
        int(sample[0]),
        limit,
        fit_shards(sample[is_inner][::-1], shards[:split_index]),
        fit_shards(sample[~is_inner], shards[split_index:]),
    )


def route(
    tree: ShardTree | int, points: np.ndarray, is_replica: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route each point to its primary shard and replicate it to later shards within `radius`.

    Yields (shard, points, replica mask). Every pair within `radius` is co-located in exactly one
    shard that is the primary for at least one of the two points.
    """
    if isinstance(tree, int):
        yield tree, points, is_replica
    elif len(points):
        distances = hamming_distances(points, np.uint64(tree.vantage))
        is_inner = distances <= tree.limit
        to_inner = is_inner | (is_replica & (distances <= tree.limit + radius))
        to_outer = distances > tree.limit - radius
        yield from route(tree.inner, points[to_inner], is_replica[to_inner], radius)
        yield from route(
            tree.outer, points[to_outer], (is_replica | is_inner)[to_outer], radius
        )


def find_pairs_within(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield each pair of distinct points within `radius` exactly once, in two-column arrays."""
    if len(points) ** 2 <= _LEAF_PAIRS:
        pairs = _compare(points, points, radius)
        yield pairs[pairs[:, 0] < pairs[:, 1]]
        return
    distances = hamming_distances(points, points[len(points) // 2])
    limit = _find_split_distance(distances)
    inner, outer, inner_boundary, outer_boundary = _partition_points(
        points, distances, limit, radius
    )
    yield from find_pairs_within(inner, radius)
    yield from find_pairs_within(outer, radius)
    yield from find_pairs_between(inner_boundary, outer_boundary, radius)


def find_pairs_between(
    points: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all pairs within `radius` across two sets, building the tree on the larger set."""
    if len(queries) > len(points):
        points, queries = queries, points
    if len(points) * len(queries) <= _LEAF_PAIRS:
        yield _compare(points, queries, radius)
        return
    vantage = points[len(points) // 2]
    distances = hamming_distances(points, vantage)
    limit = _find_split_distance(distances)
    inner, outer, inner_boundary, outer_boundary = _partition_points(
        points, distances, limit, radius
    )
    query_groups = _partition_points(
        queries, hamming_distances(queries, vantage), limit, radius
    )
    for branch, query_group in zip(
        (inner, outer, outer_boundary, inner_boundary), query_groups, strict=True
    ):
        yield from find_pairs_between(branch, query_group, radius)


def hamming_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between unsigned fingerprints."""
    return np.bitwise_count(points ^ others)


def _find_split_distance(distances: np.ndarray) -> int:
    """Return the distance that splits the points most evenly, leaving neither side empty."""
    cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
    return int(np.abs(2 * cumulative_counts - len(distances)).argmin())


def _partition_points(
    points: np.ndarray, distances: np.ndarray, limit: int, radius: int
) -> list[np.ndarray]:
    is_inner = distances <= limit
    near_boundary = (distances > limit - radius) & (distances <= limit + radius)
    return [
        points[mask]
        for mask in (
            is_inner,
            ~is_inner,
            is_inner & near_boundary,
            ~is_inner & near_boundary,
        )
    ]


def _compare(points: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    matches = np.flatnonzero(hamming_distances(points, queries[:, None]) <= radius)
    query_idx, point_idx = np.divmod(matches, max(1, len(points)))
    return np.column_stack([points[point_idx], queries[query_idx]])
