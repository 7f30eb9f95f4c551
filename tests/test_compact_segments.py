"""Test that segmentation caches compact feature codes instead of dense vectors or projected points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlab.operators.matrix import RowMatrix
from cohortlab.queries import catalog


def test_cached_low_cardinality_rows_are_compressed_losslessly(spark):
    df = spark.range(0, 7000, 1, 2).selectExpr(
        "transform(sequence(1, 40), n -> double((id + n) % 7)) as row"
    )
    with RowMatrix.packed(df) as matrix:
        assert matrix.rows.agg(F.sum(F.length("doubles"))).first()[0] < 7000 * 40
        assert (
            matrix.sum(lambda batch: batch.sum(axis=0), (40,)).tolist() == [21_000] * 40
        )


@pytest.mark.parametrize(
    "name",
    [
        "kmeans_segments",
        "segment_count_sweep",
        "segment_new_records",
        "segment_scatter_grid",
        "segment_scatter_points",
    ],
)
def test_no_long_arrays_are_cached_or_checkpointed(
    spark, awkward_dir, monkeypatch, name
):
    array_lengths, df_class = [], type(spark.range(0))

    def track_array_lengths(original_method):
        def wrapper(df, *args):
            persisted_df = original_method(df, *args)
            array_columns = [
                column
                for column, dtype in df.dtypes
                if dtype == "array<double>" and column != "total"
            ]
            array_lengths.extend(
                persisted_df.agg(F.max(F.size(column))).first()[0]
                for column in array_columns
            )
            return persisted_df

        return wrapper

    for method in ("persist", "checkpoint"):
        monkeypatch.setattr(
            df_class, method, track_array_lengths(getattr(df_class, method))
        )
    assert catalog()[name](spark, awkward_dir).count() > 0
    assert max(array_lengths, default=0) <= 2
