from __future__ import annotations

import math
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import splits
from cohortlab.queries import sampling
from cohortlab.schema import FEATURES, TARGET
from tests.support import collect_sorted_rows


def records(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).withColumn(
        TARGET, (F.col("id") >= negatives).cast("int")
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "test_size", "tested"),
    [
        (47_000, 3_001, 0.2, {0: 9_401, 1: 600}),
        (15, 0, 0.2, {0: 3}),
        (6, 2, 0.2, {0: 1, 1: 1}),
        (0, 1, 0.2, {1: 1}),
        (50, 50, 0.07, {0: 3, 1: 4}),
        (0, 0, 0.2, {}),
    ],
)
def test_split_has_exact_class_counts(spark, negatives, positives, test_size, tested):
    split_df = splits.stratified_split(
        records(spark, negatives, positives), "id", test_size
    )
    assert (
        dict(
            splits.filter_split(split_df, splits.TEST).groupBy(TARGET).count().collect()
        )
        == tested
    )
    assert split_df.count() == negatives + positives


@pytest.mark.parametrize(("negatives", "positives"), [(20_003, 1_204), (7, 3), (2, 1)])
def test_folds_are_balanced_per_class_and_overall(spark, negatives, positives):
    folds_df = splits.stratified_folds(records(spark, negatives, positives), "id")
    counts = Counter(
        {
            (row[TARGET], row.fold): row["count"]
            for row in folds_df.groupBy(TARGET, "fold").count().collect()
        }
    )
    assert (
        sum(counts[label, fold] for label in (0, 1) for fold in range(5))
        == negatives + positives
    )
    for classes in ([0], [1], [0, 1]):
        sizes = [sum(counts[label, fold] for label in classes) for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_sample_selects_records_with_lowest_random_draws(spark):
    population_df = spark.range(60_000)
    expected_df = population_df.orderBy(splits.draw("id", "sample", 42)).limit(777)
    assert collect_sorted_rows(
        splits.fixed_size_sample(population_df, "id", 777)
    ) == collect_sorted_rows(expected_df)
    assert splits.fixed_size_sample(population_df, "id").count() == 50_000


@pytest.mark.parametrize(
    "operator",
    [
        splits.stratified_split,
        splits.stratified_folds,
        partial(splits.fixed_size_sample, size=90),
    ],
)
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, operator):
    df = records(spark, 900, 100)
    baseline_rows = collect_sorted_rows(operator(df.coalesce(1), "id"))
    assert (
        collect_sorted_rows(
            operator(df.repartition(16).sortWithinPartitions(F.desc("id")), "id")
        )
        == baseline_rows
    )
    assert collect_sorted_rows(operator(df, "id", seed=1)) != baseline_rows


def test_train_folds_are_neither_contiguous_nor_round_robin(spark):
    train_df = splits.filter_split(
        splits.stratified_split(records(spark, 38_000, 2_000), "id"), splits.TRAIN
    )
    folds_df = splits.stratified_folds(train_df, "id")
    for group_expr in ("id div 4000", "id % 5"):
        for _, size, fraction in (
            folds_df.groupBy(F.expr(group_expr))
            .agg(F.count("*"), F.avg(F.expr("int(fold = 0)")))
            .collect()
        ):
            assert abs(fraction - 0.2) < 5 * math.sqrt(0.2 * 0.8 / size)


def test_split_query_writes_split_summary(spark, awkward_dir, tmp_path):
    split_df = sampling.stratified_split(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "split_summary"))
    ) == collect_sorted_rows(splits.split_summary(split_df))
    assert collect_sorted_rows(split_df.drop("side")) == collect_sorted_rows(
        sampling.stratified_folds(spark, awkward_dir).drop("fold")
    )


def test_sample_returns_all_rows_of_a_small_table(spark, awkward_dir):
    assert sampling.fixed_size_sample(spark, awkward_dir).count() == 240


def test_features_are_written_without_label_and_weight(spark, awkward_dir, tmp_path):
    weights_df = sampling.training_weights(spark, awkward_dir, str(tmp_path))
    features_df = spark.read.parquet(str(tmp_path / "features"))
    assert features_df.columns == ["person_id", *FEATURES]
    assert collect_sorted_rows(features_df.select("person_id")) == collect_sorted_rows(
        weights_df.select("person_id")
    )
