"""Array-backed regression tree, grown level-wise from histograms.

Gradient statistics are complex numbers: gradients in the real part, Hessians in the imaginary part.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

N_BINS = 32
# Features share a joint histogram as long as it averages at least this many rows per cell.
_ROWS_PER_CELL = 6

# A row goes to node `left` if its feature value is at most the threshold, otherwise to `left + 1`.
# A leaf points to itself.
NODE_DTYPE = np.dtype(
    [
        ("input_no", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
SPLIT_DTYPE = np.dtype([("cell", "i4"), ("gain", "f8"), ("sums", "c16", 2)])


@dataclass(frozen=True)
class RegularizationParams:
    """L1 and L2 penalties on leaf values, and the minimum Hessian sum per leaf."""

    l1: float = 0.0
    l2: float = 1.0
    min_leaf_weight: float = 1.0

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Return the regularized Newton step for the given gradient and Hessian sums."""
        return -np.sign(sums.real) * self._pull(sums) / (sums.imag + self.l2)

    def best_splits(self, histograms: np.ndarray) -> np.ndarray:
        """Return each node's best split as a `SPLIT_DTYPE` record.

        `histograms` is indexed by node, feature and bin. The gain is 0 if no split reduces the loss.
        """
        left = histograms.cumsum(axis=2).reshape(
            len(histograms), histograms.shape[1] * N_BINS
        )
        parent = left[:, -1:]
        right = parent - left
        gains = self._quality(left) + self._quality(right) - self._quality(parent)
        gains[np.minimum(left.imag, right.imag) < self.min_leaf_weight] = 0
        splits = np.zeros(len(gains), SPLIT_DTYPE)
        best_idx = np.arange(len(gains)), gains.argmax(axis=1)
        splits["cell"], splits["gain"] = best_idx[1], gains[best_idx]
        splits["sums"] = np.column_stack([left[best_idx], right[best_idx]])
        return splits

    def _pull(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(sums.real) - self.l1, 0)

    def _quality(self, sums: np.ndarray) -> np.ndarray:
        return self._pull(sums) ** 2 / (sums.imag + self.l2)


def predict_leaves(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row. `x` has shape (n_features, n_rows)."""
    n_rows, values = x.shape[1], x.ravel()
    row_ids = np.arange(n_rows)
    node_ids = np.zeros(n_rows, np.intp)
    offsets = nodes["input_no"] * np.intp(n_rows)
    left = nodes["left"].astype(np.intp)
    thresholds = nodes["threshold"].copy()
    # Nodes are numbered in level order, so the last node is on the deepest level.
    last_child = np.maximum.accumulate(left + (thresholds < np.inf))
    level_end = 0
    while level_end < len(nodes) - 1:
        node_ids = left.take(node_ids) + (
            values.take(offsets.take(node_ids) + row_ids) > thresholds.take(node_ids)
        )
        level_end = last_child[level_end]
    return node_ids


def predict_binned_leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row, like `predict_leaves` but for binned features.

    Vectorized arithmetic on byte columns is faster than traversing the tree for each row.
    """
    index_type = np.min_scalar_type(len(nodes)).type
    splits = nodes[["input_no", "threshold", "left"]].tolist()

    def predict_subtree(node_id: int) -> np.ndarray:
        feature_idx, threshold, left = splits[node_id]
        if left == node_id:
            return index_type(node_id)
        left_ids = predict_subtree(left)
        right_ids = predict_subtree(left + 1)
        return (bins[feature_idx] > int(threshold)).view(np.uint8) * (
            left_ids ^ right_ids
        ) ^ left_ids

    return np.broadcast_to(predict_subtree(0), bins.shape[1])


def create_leaves(start_id: int, count: int) -> np.ndarray:
    """Create `count` zero-valued leaves, numbered from `start_id`."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["threshold"], nodes["left"] = np.inf, np.arange(start_id, start_id + count)
    return nodes


@dataclass
class GrowingTree:
    """A tree being trained on binned features. Nodes from `first_open` onward can still be split."""

    input_nos: np.ndarray
    nodes: np.ndarray = field(default_factory=lambda: create_leaves(0, 1))
    first_open: int = 0
    depth: int = 0

    def empty_sums(self) -> np.ndarray:
        """Allocate a zeroed buffer: one sum per node, then one per open node, feature and bin."""
        n_cells = (len(self.nodes) - self.first_open) * len(self.input_nos) * N_BINS
        return np.zeros(len(self.nodes) + n_cells, complex)

    def add_rows(
        self,
        sums: np.ndarray,
        bins: np.ndarray,
        widths: Sequence[int],
        grad_hess: np.ndarray,
    ) -> None:
        """Accumulate a batch's gradients and Hessians into `sums`.

        `widths` is the number of bins per feature. Each pass over the rows builds a joint histogram
        of several features, which is then marginalized into per-feature histograms.
        """
        leaf_ids = predict_binned_leaves(self.nodes, bins)
        n_open = len(self.nodes) - self.first_open
        np.add.at(sums, leaf_ids.astype(np.intp), grad_hess)
        if not n_open:
            return
        histograms = sums[len(self.nodes) :].reshape(
            n_open, len(self.input_nos), N_BINS
        )
        # Rows in finalized leaves share the first slot, which is excluded from the histograms.
        first_slot = max(self.first_open - 1, 0)
        n_slots = len(self.nodes) - first_slot
        max_cells = max(
            min(len(leaf_ids) // _ROWS_PER_CELL, 2**16 - 1), n_slots * N_BINS
        )
        slots = (np.maximum(leaf_ids, first_slot) - first_slot).astype(
            np.min_scalar_type(max_cells)
        )
        feature_widths = [widths[feature_idx] for feature_idx in self.input_nos]
        for group in _group_by_width(feature_widths, max_cells // n_slots):
            cells, n_cells = slots, n_slots
            for i in group:
                cells = cells + bins[self.input_nos[i]] * slots.dtype.type(n_cells)
                n_cells *= feature_widths[i]
            joint_hist = np.zeros(n_cells, complex)
            np.add.at(joint_hist, cells.astype(np.intp), grad_hess)
            for i in reversed(group):
                joint_hist = joint_hist.reshape(feature_widths[i], -1, n_slots)
                histograms[:, i, : len(joint_hist)] += joint_hist.sum(axis=1).T[
                    -n_open:
                ]
                joint_hist = joint_hist.sum(axis=0)

    def grow(
        self, node_sums: np.ndarray, splits: np.ndarray, max_leaves: int
    ) -> np.ndarray:
        """Apply the best splits within `max_leaves` and return `node_sums` with new nodes appended."""
        max_splits = max_leaves - (len(self.nodes) + 1) // 2
        best_idx = np.argsort(-splits["gain"], kind="stable")[:max_splits]
        selected_idx = np.sort(best_idx[splits["gain"][best_idx] > 0])
        parents = self.first_open + selected_idx
        splits = splits[selected_idx]
        self.first_open, self.depth = len(self.nodes), self.depth + 1
        self.nodes["input_no"][parents] = self.input_nos[splits["cell"] // N_BINS]
        self.nodes["threshold"][parents] = splits["cell"] % N_BINS
        self.nodes["left"][parents] = self.first_open + 2 * np.arange(len(parents))
        self.nodes["gain"][parents] = splits["gain"]
        self.nodes = np.concatenate(
            [self.nodes, create_leaves(self.first_open, 2 * len(parents))]
        )
        if len(parents) == max_splits:
            # The tree has reached `max_leaves`, so no more histograms are needed.
            self.first_open = len(self.nodes)
        return np.concatenate([node_sums, splits["sums"].ravel()])


def _group_by_width(widths: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Greedily group indices so that the product of each group's widths fits in `max_cells`.

    Each group starts with the widest remaining feature and is filled with the narrowest ones.
    """
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    while remaining:
        group = [remaining.pop()]
        while (
            remaining
            and math.prod(widths[i] for i in (*group, remaining[0])) <= max_cells
        ):
            group.append(remaining.pop(0))
        yield group
