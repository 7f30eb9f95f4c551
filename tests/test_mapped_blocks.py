"""Tests for memory-mapping boosting blocks from the shared directory to avoid copying them on each pass."""

from __future__ import annotations

import pickle
from pathlib import Path

import numpy as np
import pytest
from cohortlab.operators.trees import Boosting
from cohortlab.runtime import mapped

pytestmark = pytest.mark.usefixtures("binned_trees")


def test_stored_arrays_round_trip(tmp_path):
    arrays = (
        np.arange(15, dtype=np.uint8).reshape(5, 3).T,
        np.array([0.5, -1]),
        np.arange(0),
        np.arange(3, dtype="i4"),
    )
    for mmap_dir in (str(tmp_path), None):
        for loaded, original in zip(
            mapped.load_arrays(mapped.deposit(mmap_dir, arrays)), arrays, strict=True
        ):
            np.testing.assert_array_equal(loaded, original, strict=True)


def test_mapped_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), mapped.mapping_folder(spark) as mmap_dir:
        path, _ = mapped.deposit(mmap_dir, (np.ones(3),))
        assert Path(path).exists()
        raise ZeroDivisionError
    assert Path(mmap_dir).parent.exists() and not Path(mmap_dir).exists()
