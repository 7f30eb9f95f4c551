"""Test that feature encoding uses expressions that support Spark code generation."""

from __future__ import annotations

import math

from cohortlab.operators.numeric import Scaling, standardize_to_array
from cohortlab.operators.one_hot import OneHotEncoding, lookup_category_indices
from tests.support import get_physical_plan


def test_numeric_and_categorical_encoding_avoid_interpreted_lambdas(spark):
    rows = [
        (1.0, "a"),
        (None, " a "),
        (math.nan, None),
        (-math.inf, " ?"),
        (7.0, "new"),
    ]
    encoded_df = spark.createDataFrame(rows, "`x.1` double, `kind of` string").select(
        standardize_to_array(
            [Scaling("x.1", fill=5.0, center=3.0, deviation=2.0)]
        ).alias("numbers"),
        lookup_category_indices([OneHotEncoding("kind of", "b", ["a", "b"])]).alias(
            "slots"
        ),
    )
    assert "lambdafunction" not in get_physical_plan(encoded_df)
    assert [row.numbers + row.slots for row in encoded_df.collect()] == [
        [-1, 0],
        [1, 0],
        [1, 1],
        [1, 1],
        [2, -1],
    ]


def test_empty_feature_lists_return_typed_empty_arrays(spark):
    encoded_df = spark.range(1).select(
        standardize_to_array([]), lookup_category_indices([])
    )
    assert [dtype for _, dtype in encoded_df.dtypes] == [
        "array<double>",
        "array<int>",
    ] and encoded_df.first() == ([], [])
