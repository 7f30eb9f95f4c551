"""Test that a boosting pass builds joint histograms over several packed bytes at once."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from cohortlab.functions.codes import VectorLayout
from cohortlab.operators import binned_boosting
from cohortlab.operators.bins import BinLayout, draw_uniform_from_hashes
from cohortlab.operators.tree_nodes import create_leaves

NUM_RECORDS = 100_000


@pytest.mark.parametrize("positions", [[1], [2], [1, 2]])
def test_histograms_are_exact_with_fewer_scatter_adds_than_packed_bytes(
    positions, monkeypatch
):
    rng = np.random.default_rng(0)
    bins = BinLayout(VectorLayout(5, [2, 5]), [range(9)] * 4 + [[]])
    codes = rng.integers(
        [0, 0, 0, 0, 0, -1, -1], [10, 10, 10, 10, 1, 2, 5], (NUM_RECORDS, 7)
    )
    tree = create_leaves([1, 2, 3])
    hashes = np.arange(NUM_RECORDS, dtype=np.int32)
    tree["feature"][0] = 0
    labels = rng.integers(0, 2, NUM_RECORDS)
    weights = rng.random(NUM_RECORDS)
    margins = rng.normal(size=NUM_RECORDS)

    vectors = bins.layout.expand(codes).astype(int)
    vectors[:, 5:] = 1 - vectors[:, 5:]
    weighted_stats = (
        weights
        * (draw_uniform_from_hashes(hashes, 1) < 0.8 * 2**32)
        * (1 + 2j * (2 * labels - 1 - np.tanh(margins)))
    )
    expected = np.zeros((3, bins.sizes.sum()), complex)
    np.add.at(
        expected,
        (1 + (vectors[:, :1] > 0), bins.sizes.cumsum() - bins.sizes + vectors),
        weighted_stats[:, None],
    )

    block = (bins.pack(codes), labels, weights, hashes, margins)
    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(np, "add", add_spy)
    (histograms,) = binned_boosting._compute_histograms(
        bins, 0.8, 1, [], tree, np.array(positions), [block]
    )
    np.testing.assert_allclose(histograms, expected[positions], atol=1e-8)
    assert add_spy.at.call_count - len(positions) <= bins.bytes_per_record / 2
