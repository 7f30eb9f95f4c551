"""Test that splitting large nodes in place builds the same subtree as naive recursive splitting."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.functions.codes import VectorLayout
from cohortlab.operators import binned_forest
from cohortlab.operators.bins import BinLayout
from cohortlab.operators.tree_nodes import LEAF, create_leaves


@pytest.mark.parametrize("large_leaf_rows", [1, 400, 10**6])
def test_every_node_uses_highest_gain_split(large_leaf_rows, monkeypatch):
    monkeypatch.setattr(binned_forest, "LARGE_LEAF_ROWS", large_leaf_rows)
    rng = np.random.default_rng(0)
    bins = BinLayout(VectorLayout(9, [30, 40, 50]), [range(127), *[range(3)] * 8])
    codes = rng.integers([0] * 9 + [-1] * 3, [128, *[4] * 8, 30, 40, 50], (6000, 12))
    labels = rng.random(6000) < codes[:, 0] / 200
    weights = rng.random(6000) * (rng.random(6000) < 0.9)
    vectors = bins.layout.expand(codes)
    builder = binned_forest._TreeBuilder(bins, 9, 1.0, 42)
    vectors[:, 9:] = 1 - vectors[:, 9:]
    levels, small_nodes = builder._split_large(
        0, 1, np.vstack([bins.pack(codes), labels]), weights.copy()
    )
    nodes = np.sort(
        np.concatenate(
            levels + (builder._split_small(0, small_nodes) if small_nodes else [])
        ),
        order="id",
    )

    def weighted_squared_mean(rows):
        return (weights[rows] @ labels[rows]) ** 2 / (weights[rows].sum() or 1.0)

    def split_gain(rows, feature, threshold):
        right_mask = vectors[rows, feature] > threshold
        return (
            weighted_squared_mean(rows[right_mask])
            + weighted_squared_mean(rows[~right_mask])
            - weighted_squared_mean(rows)
        )

    rows_by_node = {1: np.arange(6000)}
    for node_id, feature, threshold, value, _ in nodes.tolist():
        rows, (candidates,) = rows_by_node.pop(node_id), builder._candidates(
            0, np.array([node_id], np.uint32)
        )
        assert value == pytest.approx(np.average(labels[rows], weights=weights[rows]))
        best_gain = max(
            split_gain(rows, candidate, split_bin)
            for candidate in candidates
            for split_bin in range(bins.sizes[candidate])
        )
        if feature == LEAF:
            assert node_id >= 2**9 or best_gain < 1e-9
        else:
            assert feature in candidates and split_gain(
                rows, feature, threshold
            ) == pytest.approx(best_gain)
            right_mask = vectors[rows, feature] > threshold
            rows_by_node |= {
                2 * node_id: rows[~right_mask],
                2 * node_id + 1: rows[right_mask],
            }
    assert not rows_by_node and len(nodes) > 100


def test_large_node_split_copies_only_smaller_child():
    bins, (node,) = BinLayout(VectorLayout(1), [[0]]), create_leaves([1])
    node["feature"] = 0
    packed = bins.pack(np.arange(5000)[:, None] % 10)
    children = dict(
        binned_forest._split_node_records(
            bins, node, {2, 3}, (packed, np.ones(5000), np.ones(5000, bool))
        )
    )
    assert children[2][1].tolist() == [1.0] * 500
    assert (
        children[3][0] is packed
        and children[3][1].sum() == children[3][2].sum() == 4500
    )
