"""A mergeable quantile sketch stored as a table of logarithmic bucket counts (DDSketch; Masson, Rim and Lee, 2019).

A sketch has at most a few thousand rows regardless of input size. Merging sums the counts, so the
result is independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
MIN_VALUE = 1e-9


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch (``bucket``, ``n``) per group. Values below ``MIN_VALUE`` are clamped to it."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_VALUE))) / math.log(BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*group_cols, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into coarser groups. The result is identical to building them from the raw values."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per named probability, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_cols)
    cdf = sketches.withColumn(
        "reached", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return cdf.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantile_cols)
