"""A k-d tree that partitions feature space so that nearest-neighbour search avoids comparing all pairs."""

from functools import partial
from typing import NamedTuple

import numpy as np

# Distances are rounded to nine decimals, so that equal distances tie despite floating-point error.
_SCALE = 1e9
_LEAF_ROWS = 192
_QUERY_BATCH = 8192
# A tolerance well above the relative error of a matrix product, and a limit on its factors that prevents overflow.
_ROUNDING = 1e-12
_MAX_FACTOR = 1e100


class KdTree(NamedTuple):
    """An array-backed k-d tree.

    Points above a node's threshold go to child `low[node] + 1`, the rest to `low[node]`. `low` is 0 for a leaf.
    """

    axis: np.ndarray
    threshold: np.ndarray
    low: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_rows: int) -> "KdTree":
        """Split `points` at the median of their widest axis until no leaf exceeds `leaf_rows`, where ties permit."""
        pending, nodes = [points], []
        while len(nodes) < len(pending):
            subset, pending[len(nodes)] = pending[len(nodes)], None
            split = (
                _find_median_split(subset, max(1, leaf_rows // 4))
                if len(subset) > leaf_rows
                else None
            )
            nodes.append((*split, len(pending)) if split else (0, 0.0, 0))
            if split:
                is_above = subset[:, split[0]] > split[1]
                pending += [subset[~is_above], subset[is_above]]
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.low[node])):
            parent = node[active]
            node[active] = self.low[parent] + (
                points[active, self.axis[parent]] > self.threshold[parent]
            )
        return node

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point index and leaf, for every leaf within a point's squared radius."""
        limits = _widen_radii_for_ties(radii)
        index = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        gaps = np.zeros_like(points)
        matches = [(index[:0], node[:0])]
        while len(index):
            is_internal = self.low[node] > 0
            matches.append((index[~is_internal], node[~is_internal]))
            index = index[is_internal]
            node = node[is_internal]
            gaps = gaps[is_internal]
            offset = points[index, self.axis[node]] - self.threshold[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(index)), self.axis[node]] = offset**2
            crosses_split = far_gaps.sum(axis=1) <= limits[index]
            near_child = self.low[node] + (offset > 0)
            far_child = self.low[node] + ~(offset > 0)
            index = np.concatenate([index, index[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        return tuple(map(np.concatenate, zip(*matches)))


def find_k_nearest(
    points: np.ndarray, ids: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
):
    """Find the `k` nearest points within each query's squared radius, breaking ties by lowest id.

    Returns arrays of query index, squared distance and id. Each query's results are contiguous, nearest first.
    """
    leaf_rows = max(_LEAF_ROWS, 4 * k)
    find_candidates = _find_leaf_candidates
    query_order = np.arange(len(queries))
    if len(points) > leaf_rows:
        tree = KdTree.fit(points, leaf_rows)
        find_candidates = partial(
            _find_tree_candidates, tree, dict(group_indices(tree.locate(points)))
        )
        # Batch nearby queries together, because they search the same leaves.
        query_order = np.argsort(tree.locate(queries))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH):
        batch = query_order[start : start + _QUERY_BATCH]
        query_idx, distances, point_idx = find_candidates(
            points, queries[batch], radii[batch], k
        )
        distances = np.floor(distances * _SCALE + 0.5) / _SCALE
        top_k = _top_k_indices(query_idx, distances, ids[point_idx], k)
        results.append(
            (batch[query_idx[top_k]], distances[top_k], ids[point_idx[top_k]])
        )
    return tuple(map(np.concatenate, zip(*results)))


def group_indices(labels: np.ndarray):
    """Return each distinct label paired with the indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def _top_k_indices(
    query: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` candidates, ordered by distance and then id.

    Ids are compared only for ties up to the k-th distance.
    """
    query, counts = query.astype(np.min_scalar_type(_QUERY_BATCH)), np.bincount(query)
    order = np.argsort(distances)
    order = order[np.argsort(query[order], kind="stable")]
    kth_idx = order[counts.cumsum() - counts + np.minimum(counts, k) - 1]
    order = order[~(distances[order] > distances[kth_idx].repeat(counts))]
    query, distances = query[order], distances[order]
    is_run_start = np.ones(len(order), np.bool_)
    is_run_start[1:] = (
        (query[1:] != query[:-1])
        | (distances[1:] > distances[:-1])
        | np.diff(np.isnan(distances))
    )
    tied = np.flatnonzero(~is_run_start | ~np.roll(is_run_start, -1))
    order[tied] = order[
        tied[np.lexsort((ids[order[tied]], is_run_start.cumsum()[tied]))]
    ]
    return order[np.arange(len(order)) - query.searchsorted(query) < k]


def _find_leaf_candidates(
    points: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
):
    """Find candidates for each query's `k` nearest by brute force, as query index, squared distance and point index."""
    distances = _compute_squared_distances(points, queries)
    return _filter_within_radii(
        distances, np.minimum(radii, _kth_smallest(distances, k))
    )


def _find_tree_candidates(
    tree: KdTree,
    leaves: dict,
    points: np.ndarray,
    queries: np.ndarray,
    radii: np.ndarray,
    k: int,
):
    """Find candidates using the tree, in the same format as `_find_leaf_candidates`.

    A query's own leaf bounds its search radius, which is then used to prune the other leaves.
    """
    radii, candidates = radii.copy(), []
    for leaf, leaf_queries in group_indices(tree.locate(queries)):
        upper_bounds = _estimate_squared_distances(
            points[leaves[leaf]], queries[leaf_queries], _ROUNDING
        )
        radii[leaf_queries] = np.fmin(
            radii[leaf_queries], _kth_smallest(upper_bounds, k)
        )
    pair_queries, pair_leaves = tree.reach(queries, radii)
    for leaf, pair_idx in group_indices(pair_leaves):
        leaf_queries = pair_queries[pair_idx]
        too_far = _estimate_squared_distances(
            points[leaves[leaf]], queries[leaf_queries], -_ROUNDING
        ) > _widen_radii_for_ties(radii[leaf_queries])
        point_idx, query_idx = np.divmod(np.flatnonzero(~too_far), len(leaf_queries))
        candidates.append((leaf_queries[query_idx], leaves[leaf][point_idx]))
    query_idx, point_idx = map(np.concatenate, zip(*candidates))
    return (
        query_idx,
        sum(
            np.square(
                points.take(point_idx, axis=0) - queries.take(query_idx, axis=0)
            ).T
        ),
        point_idx,
    )


def _estimate_squared_distances(
    points: np.ndarray, queries: np.ndarray, tolerance: float
) -> np.ndarray:
    """Bound squared distances with one matrix product: from above if `tolerance` is positive, otherwise from below."""
    shifted_points = points - points[0]
    shifted_queries = queries - points[0]
    if (
        not max(np.abs(shifted_points).max(), np.abs(shifted_queries).max())
        < _MAX_FACTOR
    ):
        return _compute_squared_distances(points, queries)
    point_norms, query_norms = (
        (1 + tolerance) * np.einsum("ij,ij->i", x, x)
        for x in (shifted_points, shifted_queries)
    )
    left = np.column_stack(
        [-2 * shifted_points, point_norms, np.ones(len(shifted_points))]
    )
    return (
        left
        @ np.column_stack(
            [shifted_queries, np.ones(len(shifted_queries)), query_norms]
        ).T
    )


def _compute_squared_distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per query."""
    total, buffer = np.zeros((2, len(points), len(queries)))
    for point_coords, query_coords in zip(points.T, np.ascontiguousarray(queries.T)):
        total += np.square(
            np.subtract(point_coords[:, None], query_coords, out=buffer), out=buffer
        )
    return total


def _kth_smallest(distances: np.ndarray, k: int):
    return (
        np.partition(distances, k - 1, axis=0)[k - 1] if len(distances) >= k else np.inf
    )


def _filter_within_radii(distances: np.ndarray, radii: np.ndarray):
    point_idx, query_idx = np.divmod(
        np.flatnonzero(distances <= _widen_radii_for_ties(radii)), len(radii)
    )
    return query_idx, distances[point_idx, query_idx], point_idx


def _widen_radii_for_ties(radii: np.ndarray) -> np.ndarray:
    """Widen the radii to include every distance that equals them to nine decimals."""
    return radii * (1 + 1e-12) + 1 / _SCALE


def _find_median_split(
    points: np.ndarray, min_child_rows: int
) -> tuple[int, float] | None:
    """Return the axis and threshold of a near-median split on the widest splittable axis, or None if there is none.

    Width is measured by interquartile range, because outliers would otherwise cause many thin splits on one axis.
    """
    sorted_coords = np.sort(np.ascontiguousarray(points.T))
    quartile_idx = len(points) // 4
    for axis in np.argsort(
        sorted_coords[:, quartile_idx] - sorted_coords[:, -1 - quartile_idx]
    ):
        values = sorted_coords[axis]
        candidates = np.flatnonzero(values[:-1] < values[1:]) + 1
        candidates = candidates[
            (candidates >= min_child_rows)
            & (candidates <= len(values) - min_child_rows)
        ]
        if len(candidates):
            split_idx = candidates[np.abs(candidates - len(values) / 2).argmin()]
            midpoint = values[split_idx - 1] / 2 + values[split_idx] / 2
            return int(axis), (
                midpoint if midpoint < values[split_idx] else values[split_idx - 1]
            )
    return None
