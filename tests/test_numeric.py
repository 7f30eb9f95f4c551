from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import segments
from cohortlab.operators.numeric import fit_scalings
from cohortlab.queries import profiling
from cohortlab.schema import NUMERIC_FEATURES
from tests.support import read_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def hard_columns() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    size = 20_002
    return pd.DataFrame(
        {
            "unique": rng.normal(size=size),
            "crowded": 1.0 + rng.integers(0, 10**6, size) * 2.0**-52,
            "vast range": rng.choice([-1, 1], size)
            * 10.0 ** rng.uniform(-140, 140, size),
            "mostly.zero": np.where(
                rng.random(size) < 0.7, 0, rng.exponential(1e5, size)
            ),
            "nested": np.where(rng.random(size) < 0.001, 5000.9, 5000.1)
            + rng.random(size) * 1e-8,
        }
    )


def test_approximate_quartiles_report_exact_count_min_and_max(spark, awkward_dir):
    common_columns = ["column_name", "n", "minimum", "maximum"]
    exact_df = profiling.describe_numeric(spark, awkward_dir).select(common_columns)
    assert collect_sorted_rows(
        profiling.approx_numeric_quartiles(spark, awkward_dir).select(common_columns)
    ) == collect_sorted_rows(exact_df)


def test_scaling_is_fitted_after_imputing_interpolated_median(spark):
    rows = [(x, 7.7, None) for x in (1.0, 2.0, 3.0, 40.0, None, math.nan)]
    df = spark.createDataFrame(rows, "x double, c double, e int")
    varying, constant = fit_scalings(df, ["x", "c", "e"])
    imputed = np.array([1, 2, 3, 40, 2.5, 2.5])
    assert (varying.fill, varying.center, varying.scale) == pytest.approx(
        (2.5, imputed.mean(), imputed.std())
    )
    assert (constant.center, constant.scale) == (7.7, 1.0)


def test_segment_means_round_half_to_even(spark):
    sums = {1: 25, 2: 535, 3: 1, 4: 3}
    rows = [
        (segment, total if index == 0 else 0)
        for segment, total in sums.items()
        for index in range(200)
    ]
    means_df = segments.compute_numeric_means(
        spark.createDataFrame(rows, "segment int, age int"), "segment", ["age"]
    )
    assert collect_sorted_rows(means_df.select("segment", "mean")) == [
        (1, 0.12),
        (2, 2.68),
        (3, 0.0),
        (4, 0.02),
    ]


def test_tier_thresholds_are_exclusive(spark):
    percentages_df = spark.createDataFrame(
        [(10.01,), (10.0,), (3.01,), (3.0,), (None,)], "pct double"
    )
    tiers = [
        row[0]
        for row in percentages_df.select(segments.Tiers().of(F.col("pct"))).collect()
    ]
    assert tiers == ["premium", "mid", "mid", "value", "value"]


def test_approximate_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    estimates = {
        row.column_name: row
        for row in profiling.approx_distinct_counts(spark, awkward_dir).collect()
    }
    assert len(estimates) == 42
    for exact in profiling.describe_categorical(spark, awkward_dir).collect():
        assert estimates[exact.column_name][1:] == (
            exact.n,
            exact.distinct_values,
            exact.high_cardinality,
        )
    persons = read_rows(awkward_dir, "persons")
    for name in (*NUMERIC_FEATURES, "weight", "district_id"):
        values = [
            person[name]
            for person in persons
            if person[name] is not None and not math.isnan(person[name])
        ]
        assert estimates[name][1:] == (len(values), len(set(values)), None)
