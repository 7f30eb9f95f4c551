"""Tests for the training passes that split the top levels of a random forest."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlab.functions.codes import VectorLayout
from cohortlab.operators import binned_forest
from cohortlab.operators.bins import BinLayout
from cohortlab.operators.tree_nodes import histogram_offsets, create_leaves


@pytest.mark.parametrize(
    ("leaves", "count"), [(1, 8000), (5, 8000), (40, 8000), (5, 0), (40, 0)]
)
def test_leaf_histograms_count_every_record(leaves, count):
    rng = np.random.default_rng(0)
    bins = BinLayout(VectorLayout(2, [4, 9]), [range(127), range(3)])
    codes = rng.integers([0, 0, -1, -1], [128, 4, 4, 9], (9000, 4))
    labels = rng.random(9000) < 0.3
    rows = rng.permutation(9000)[:count]
    weights = rng.random(count)
    leaf_indices = ((rng.geometric(0.5, count) - 1) % leaves).astype(np.int8)
    candidates = rng.random((leaves, 15)).argsort()[:, :12]
    vectors = bins.layout.expand(codes).astype(int)
    vectors[:, 2:] = 1 - vectors[:, 2:]
    expected = np.zeros(bins.sizes[candidates].sum(), complex)
    bin_indices = (
        histogram_offsets(bins, candidates)[leaf_indices]
        + vectors[rows[:, None], candidates[leaf_indices]]
    )
    np.add.at(expected, bin_indices, (weights * (1 + 1j * labels[rows]))[:, None])

    packed = np.vstack([bins.pack(codes), labels])
    histogram, leaf_sizes = binned_forest._compute_leaf_histograms(
        bins, candidates, packed, rows, leaf_indices, weights
    )
    np.testing.assert_allclose(histogram, expected)
    assert leaf_sizes.tolist() == np.bincount(leaf_indices, minlength=leaves).tolist()


def test_bootstrap_counts_follow_poisson_distribution():
    bins = BinLayout(VectorLayout(1), [[0]])
    num_records = 200_000
    block = (
        np.zeros((2, num_records), np.uint8),
        np.ones(num_records),
        np.arange(num_records, dtype=np.int32),
    )
    _, _, bootstrap_counts = binned_forest._TreeBuilder(bins, 3, 1.0, 42)._sample(
        0, (create_leaves([1]), np.arange(1)), block
    )
    expected = [math.exp(-1) / math.factorial(k) for k in range(1, 7)]
    assert np.bincount(bootstrap_counts.astype(int))[
        1:7
    ] / num_records == pytest.approx(expected, abs=0.003)
