"""A NumPy k-d tree for assigning points to Spark partitions and searching within a partition."""

from collections.abc import Iterator

import numpy as np

_POINTS_PER_LEAF = 96
# Scale down point-to-box distances so that rounding error never prunes an equidistant point.
_ROUNDING_MARGIN = 1 - 1e-9


class KdTree:
    """Partitions the whole space into leaf boxes of at most `leaf_size` input points each.

    A leaf exceeds that size only if its points are identical and cannot be split. Leaves are
    identified by node ID.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.cuts: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size or (node_points == node_points[0]).all():
                continue
            spread = np.where(
                np.ptp(node_points, axis=0) > 0, node_points.std(axis=0), -1
            )
            axis = int(spread.argmax())
            values = np.sort(node_points[:, axis])
            split_candidates = np.flatnonzero(values[1:] > values[:-1])
            split_idx = split_candidates[
                np.abs(split_candidates + 1 - len(values) / 2).argmin()
            ]
            low = values[split_idx]
            high = values[split_idx + 1]
            split_value = float(max(low / 2 + high / 2, np.nextafter(low, high)))
            left_child = 2 * len(self.cuts) + 1
            self.cuts[node] = (axis, split_value, left_child)
            is_left = node_points[:, axis] < split_value
            stack += [
                (left_child, node_points[is_left]),
                (left_child + 1, node_points[~is_left]),
            ]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        leaves = np.zeros(len(points), dtype=np.int32)
        for leaf, indices in self.boxes_within(points, np.full(len(points), -1.0)):
            leaves[indices] = leaf
        return leaves

    def boxes_per_point(
        self, points: np.ndarray, radius: np.ndarray, skipped: int = -1
    ) -> list[np.ndarray]:
        """Return the IDs of the leaves within each point's radius, excluding leaf `skipped`."""
        leaves, indices = zip(*self.boxes_within(points, radius), strict=True)
        leaves = np.repeat(np.int32(leaves), [*map(len, indices)])
        indices = np.concatenate(indices)
        leaves, indices = leaves[leaves != skipped], indices[leaves != skipped]
        end_offsets = np.cumsum(np.bincount(indices, minlength=len(points)))
        return np.split(leaves[np.argsort(indices, kind="stable")], end_offsets[:-1])

    def boxes_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points inside it or within their radius of it."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, offsets = stack.pop()
            if node not in self.cuts:
                yield node, indices
                continue
            axis, split_value, left_child = self.cuts[node]
            delta = points[indices, axis] - split_value
            for child, is_near_side in (
                (left_child, delta < 0),
                (left_child + 1, delta >= 0),
            ):
                child_offsets = offsets.copy()
                child_offsets[~is_near_side, axis] = delta[~is_near_side]
                distance = np.linalg.norm(child_offsets, axis=1) * _ROUNDING_MARGIN
                in_range = is_near_side | (distance <= radius[indices])
                if in_range.any():
                    stack.append((child, indices[in_range], child_offsets[in_range]))


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and distances of each query's `k` nearest neighbours within its radius.

    Ties are broken by lowest ID. With fewer than `k` neighbours, the remaining distances are
    infinite.
    """
    tree = KdTree(points, _POINTS_PER_LEAF)
    indices_by_leaf = dict(tree.boxes_within(points, np.full(len(points), -1.0)))
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    best_distances = np.full((len(queries), k), np.inf)

    def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
        point_idx = indices_by_leaf[leaf]
        deltas = queries[query_idx, None, :] - points[None, point_idx, :]
        distances = np.sqrt(np.einsum("qpd,qpd->qp", deltas, deltas))
        distances[distances > radius[query_idx, None]] = np.inf
        all_ids = np.hstack(
            [best_ids[query_idx], np.broadcast_to(ids[point_idx], distances.shape)]
        )
        distances = np.hstack([best_distances[query_idx], distances])
        top_k = np.lexsort((all_ids, distances))[:, :k]
        best_ids[query_idx] = np.take_along_axis(all_ids, top_k, axis=1)
        best_distances[query_idx] = np.take_along_axis(distances, top_k, axis=1)

    def search_leaf_in_batches(leaf: int, query_idx: np.ndarray) -> None:
        for start in range(0, len(query_idx), 1024):
            search_leaf(leaf, query_idx[start : start + 1024])

    query_leaves = np.zeros(len(queries), dtype=np.int32)
    for leaf, query_idx in tree.boxes_within(queries, np.full(len(queries), -1.0)):
        query_leaves[query_idx] = leaf
        search_leaf_in_batches(leaf, query_idx)
    for leaf, query_idx in tree.boxes_within(
        queries, np.minimum(radius, best_distances[:, -1])
    ):
        search_leaf_in_batches(leaf, query_idx[query_leaves[query_idx] != leaf])
    return best_ids, best_distances
