"""Tests for boosting on binned blocks, with binning enabled regardless of input size."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.functions.codes import VectorLayout
from cohortlab.operators import trees
from cohortlab.operators.bins import BinLayout, draw_uniform_from_hashes
from cohortlab.operators.trees import Boosting

pytestmark = pytest.mark.usefixtures("binned_trees")


def test_packed_bins_encode_all_features():
    layout = VectorLayout(1, [3, 300, 1, 7], 1)
    rng = np.random.default_rng(0)
    category_indices = [rng.integers(-1, count, 5000) for count in layout.indicators]
    codes = np.column_stack(
        [rng.integers(0, 4, 5000), *category_indices, rng.integers(0, 2, 5000)]
    ).astype(float)
    bins = BinLayout(layout, [[0, 1, 2], [0.5]])
    expected = layout.expand(codes)
    expected[:, 1:-1] = 1 - expected[:, 1:-1]
    assert (
        np.minimum(bins.pack(codes)[bins.byte].T & bins.mask ^ bins.match, bins.last)
        == expected
    ).all()


def test_subsampling_is_uniform_and_independent_per_tree():
    first_mask, second_mask = (
        draw_uniform_from_hashes(np.arange(200_000, dtype=np.int32), tree_index)
        < 0.8 * 2**32
        for tree_index in (0, 1)
    )
    assert [
        first_mask.mean(),
        second_mask.mean(),
        (first_mask & second_mask).mean(),
    ] == pytest.approx([0.8, 0.8, 0.64], abs=0.005)
