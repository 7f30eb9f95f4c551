"""Tests for forests on binned blocks, with binning enabled regardless of input size."""

from __future__ import annotations
from pathlib import Path

import numpy as np
import pytest

from cohortlab.functions.codes import VectorLayout
from cohortlab.operators.bins import BinLayout
from cohortlab.operators.tree_nodes import LEAF, create_leaves, reached

pytestmark = pytest.mark.usefixtures("binned_trees")


@pytest.mark.parametrize("depth", [3, 9])
def test_leaf_assignment_matches_recursive_traversal(depth):
    rng = np.random.default_rng(0)
    bins = BinLayout(VectorLayout(6), [range(9)] * 6)
    codes = rng.integers(0, 10, (300, 6))
    tree = create_leaves(np.arange(1, 2 ** (depth + 1) - 4))
    tree["feature"][: len(tree) // 2] = rng.integers(0, 6, len(tree) // 2)
    tree["threshold"] = rng.integers(0, 9, len(tree))

    def find_leaf(record, node_index=0):
        _, feature, threshold, _, _ = tree[node_index].tolist()
        return (
            node_index
            if feature == LEAF
            else find_leaf(record, 2 * node_index + 1 + (record[feature] > threshold))
        )

    assert reached(tree, bins, bins.pack(codes)).tolist() == [
        find_leaf(record) for record in codes
    ]
