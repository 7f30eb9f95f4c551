"""Deterministic train/test splits, cross-validation folds and exact-size samples.

Each record's key is hashed to a 64-bit integer, and the hashes at exact ranks serve as cutoffs. The cutoffs
are a few literals, so assignment is a row-level expression: the records are never sorted, shuffled or
joined, and the result does not depend on row order or partitioning.

The key must be a unique ``bigint``. The hash is one-to-one on 64-bit keys, so there are no collisions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ranks import Histograms, Rank
from cohortlab.schema import DEFAULT_SEED, TARGET

SPLIT_COLUMN = "side"
FOLD = "fold"
TRAIN, TEST = "train", "test"

TEST_SIZE = 0.2
FOLDS = 5
SAMPLE_SIZE = 50_000

# Maps the negative and positive class counts to the split sizes for each class.
Quotas = Callable[[int, int], Sequence[Sequence[int]]]


def draw(key: str, salt: str, seed: int) -> Column:
    """Hash each key to a uniform 64-bit integer. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform_hash(key: str, salt: str, seed: int) -> Column:
    """Return the hash from ``draw`` scaled to [0, 1]."""
    return draw(key, salt, seed) / 2.0**64 + 0.5


def stratified_split(
    records: DataFrame, key: str, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side`` to labeled records, assigning ``ceil(n * test_size)`` to ``test``, stratified by class."""
    return records.withColumn(
        SPLIT_COLUMN, split_assignment(records, key, test_size, seed)
    )


def split_assignment(
    records: DataFrame, key: str, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> Column:
    """Return the ``stratified_split`` assignment as an expression, for input that may already have ``side``."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}."
        )

    def compute_split_sizes(negatives: int, positives: int) -> list[list[int]]:
        total = negatives + positives
        test_count = math.ceil(total * Fraction(str(test_size)))
        test_positives = math.floor(
            Fraction(test_count * positives, total or 1) + Fraction(1, 2)
        )
        test_negatives = test_count - test_positives
        return [
            [test_negatives, negatives - test_negatives],
            [test_positives, positives - test_positives],
        ]

    return F.when(
        _deal(records, draw(key, "split", seed), compute_split_sizes) == 0, TEST
    ).otherwise(TRAIN)


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the records in the given split (``train`` or ``test``)."""
    return split_df.filter(F.col(SPLIT_COLUMN) == split_name)


def split_summary(split_df: DataFrame) -> DataFrame:
    """Return the record count and class counts for each split."""
    return split_df.groupBy(SPLIT_COLUMN).agg(
        F.count("*").alias("records"),
        F.count_if(F.col(TARGET) == 0).alias("negatives"),
        F.count_if(F.col(TARGET) == 1).alias("positives"),
    )


def stratified_folds(
    records: DataFrame, key: str, folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` to labeled records. Fold sizes differ by at most one, per class and in total."""
    return records.withColumn(FOLD, fold_assignment(records, key, folds, seed))


def fold_assignment(
    records: DataFrame, key: str, folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return the ``stratified_folds`` assignment as an expression, null for unlabeled records."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}.")

    def divide_evenly(count: int) -> list[int]:
        return [count // folds + (fold < count % folds) for fold in range(folds)]

    def compute_fold_sizes(negatives: int, positives: int) -> list[list[int]]:
        # Continue the round-robin allocation from negatives to positives so total fold sizes are balanced too.
        neg_sizes = divide_evenly(negatives)
        total_sizes = divide_evenly(negatives + positives)
        return [
            neg_sizes,
            [
                total - neg_size
                for total, neg_size in zip(total_sizes, neg_sizes, strict=True)
            ],
        ]

    return F.when(
        F.isnotnull(TARGET),
        _deal(records, draw(key, "folds", seed), compute_fold_sizes),
    )


def fixed_size_sample(
    records: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` records uniformly without replacement, or return all if there are fewer."""
    key_hash = draw(key, "sample", seed)
    histograms = Histograms.of_hashes(records, [key_hash])
    if histograms.sizes[0] <= size:
        return records
    cutoff_rank = Rank(0, size)
    return records.filter(key_hash < histograms.select([cutoff_rank])[cutoff_rank])


def _deal(records: DataFrame, key_hash: Column, compute_split_sizes: Quotas) -> Column:
    """Return each record's split index by dividing each class into contiguous hash ranges."""
    class_filters = [F.col(TARGET) == label for label in (0, 1)]
    histograms = Histograms.of_hashes(
        records, [F.when(condition, key_hash) for condition in class_filters]
    )
    class_counts = histograms.sizes
    start_ranks = [
        Rank(label, start)
        for label, split_sizes in enumerate(compute_split_sizes(*class_counts))
        for start in accumulate(split_sizes[:-1])
        if start < class_counts[label]
    ]
    cutoffs = histograms.select(start_ranks)
    cutoff_flags = (
        (class_filters[rank.series] & (key_hash >= cutoffs[rank])).cast("int")
        for rank in start_ranks
    )
    return sum(cutoff_flags, F.lit(0))
