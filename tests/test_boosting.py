import math
from dataclasses import replace

import numpy as np
import pytest
from riskloom.models.trees import (
    N_BINS,
    GrowingTree,
    RegularizationParams,
    predict_binned_leaves,
    predict_leaves,
)

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        f"pmod(hash(id, '{name}'), 12) / 4 AS {name}" for name in FEATURE_COLUMNS
    )
    features_df = spark.range(900).selectExpr("id AS tx_id", *feature_exprs)
    return features_df.selectExpr(
        "*", "a * b + pmod(hash(tx_id), 100) / 25 > 5 AS is_fraud"
    )


def predict_with_reference_tree(x, gradient, hessian, depth, regularization):
    """Return each row's leaf value from a tree built by exhaustive split search."""

    def compute_leaf_value(mask):
        gradient_sum = gradient[mask].sum()
        thresholded_gradient = math.copysign(
            max(abs(gradient_sum) - regularization.l1, 0), gradient_sum
        )
        return -thresholded_gradient / (hessian[mask].sum() + regularization.l2)

    def compute_gain(mask):
        return compute_leaf_value(mask) ** 2 * (hessian[mask].sum() + regularization.l2)

    all_rows = np.ones(len(gradient), bool)
    candidate_splits = (
        column <= threshold for column in x for threshold in np.unique(column)
    )
    valid_splits = [
        s for s in candidate_splits if min(hessian[s].sum(), hessian[~s].sum()) >= 3
    ]
    best_split = max(
        valid_splits, key=lambda s: compute_gain(s) + compute_gain(~s), default=None
    )
    predictions = np.full(len(gradient), compute_leaf_value(all_rows))
    if (
        depth
        and best_split is not None
        and compute_gain(best_split) + compute_gain(~best_split)
        > compute_gain(all_rows)
    ):
        for child_mask in (best_split, ~best_split):
            child_data = x[:, child_mask], gradient[child_mask], hessian[child_mask]
            predictions[child_mask] = predict_with_reference_tree(
                *child_data, depth - 1, regularization
            )
    return predictions


@pytest.mark.parametrize("n_rows", [50, 30_000])
def test_jointly_accumulated_histograms_match_per_feature_sums(n_rows):
    rng = np.random.default_rng(0)
    bins_per_feature = [32, 2, 7, 32, 1, 19]
    bins = np.array(
        [rng.integers(n_bins, size=n_rows) for n_bins in bins_per_feature], np.uint8
    )
    derivatives = rng.integers(-4, 5, n_rows) + bins.sum(axis=0, dtype=float) - 44 + 1j
    tree = GrowingTree(np.array([0, 1, 3, 4, 5]))
    for _ in range(11):
        n_nodes = len(tree.nodes)
        leaves = predict_leaves(tree.nodes, bins)
        assert np.array_equal(predict_binned_leaves(tree.nodes, bins), leaves)
        expected = np.zeros((n_nodes, len(tree.input_nos), N_BINS), complex)
        for position, feature_index in enumerate(tree.input_nos):
            np.add.at(expected, (leaves, position, bins[feature_index]), derivatives)
        totals = expected[:, 0].sum(axis=1)
        histograms = expected[tree.first_open :]
        sums = tree.empty_sums()
        tree.add_rows(sums, bins, bins_per_feature, derivatives)
        assert np.array_equal(sums, np.concatenate([totals, histograms.ravel()]))
        tree.grow(
            totals, RegularizationParams().best_splits(histograms), max_leaves=200
        )


def test_tree_at_max_leaves_allocates_no_histograms():
    tree = GrowingTree(np.array([0]))
    bins = np.array([[0, 0, 1, 1]], np.uint8)
    sums = tree.empty_sums()
    tree.add_rows(sums, bins, [2], np.array([1, 1, -1, -1]) + 1j)
    tree.grow(
        sums[:1],
        RegularizationParams().best_splits(sums[1:].reshape(1, 1, N_BINS)),
        max_leaves=2,
    )
    assert len(tree.empty_sums()) == len(tree.nodes) == 3
