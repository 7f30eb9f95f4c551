"""Partition sizing for stages with a high per-row cost."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Below the minimum, scheduling overhead dominates; above the maximum, a task caches over 350 MB of feature vectors.
MIN_VECTORS_PER_TASK = 2_500
MAX_VECTORS_PER_TASK = 250_000

# Tree models train on vectors with MLlib up to this row count, and on binned blocks above it.
MAX_MLLIB_ROWS = 125_000

# Limits each task to about 100 MB of binned records.
MAX_BINNED_PER_TASK = 2_000_000


def repartition_small_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a file scan with too few splits across all cores, by the unique key ``key_cols`` if given.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_cols)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def num_vector_partitions(num_rows: int) -> int:
    """Return the partition count for feature vectors used in iterative training.

    The result depends only on the row count, so a given seed produces the same model on any cluster. Partition
    count and size grow at the same rate until partitions reach ``MAX_VECTORS_PER_TASK``.
    """
    return max(
        1,
        math.ceil(math.sqrt(num_rows / MIN_VECTORS_PER_TASK)),
        math.ceil(num_rows / MAX_VECTORS_PER_TASK),
    )


def num_block_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int = MAX_VECTORS_PER_TASK
) -> int:
    """Return the partition count for binned records: one per ``rows_per_task`` rows until each core has one.

    Passes are so short that scheduling overhead would dominate extra tasks, so more are added only to bound memory.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(num_rows / rows_per_task),
            num_cores * math.ceil(num_rows / (num_cores * MAX_BINNED_PER_TASK)),
        ),
    )


def saturates_cluster(spark: SparkSession, num_rows: int) -> bool:
    """Return whether one tree training pass over ``num_rows`` rows has enough tasks to use all cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_block_partitions(spark, num_rows) >= num_cores
        if num_rows > MAX_MLLIB_ROWS
        else num_vector_partitions(num_rows) > num_cores
    )
