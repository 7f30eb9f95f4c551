"""Build train/test splits, cross-validation folds, samples and training weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import splits, target
from cohortlab.runtime.partitions import repartition_small_scan
from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.schema import FEATURES, TARGET
from cohortlab.sources.artifacts import write_table
from cohortlab.sources.tables import read_table


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split labeled persons 80/20, deterministically and with exact class proportions; write ``split_summary``."""
    split = splits.stratified_split(
        target.classed(read_table(spark, data_dir, "persons")), "person_id"
    )
    write_table(
        splits.split_summary(split),
        f"{output_dir or new_scratch_path(spark, 'split')}/split_summary",
    )
    return split.select("person_id", TARGET, splits.SPLIT_COLUMN)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and class counts for the train and test sets of the stratified split."""
    persons = target.classed(read_table(spark, data_dir, "persons"))
    return splits.split_summary(splits.stratified_split(persons, "person_id"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labeled persons to five deterministic, shuffled folds, balanced in size and class distribution."""
    persons = target.classed(read_table(spark, data_dir, "persons"))
    return splits.stratified_folds(persons, "person_id").select(
        "person_id", TARGET, splits.FOLD
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 50,000 persons."""
    return splits.fixed_size_sample(read_table(spark, data_dir, "persons"), "person_id")


def training_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply each labeled person's survey weight by a balanced class weight; write their features to ``features``."""
    weighted = target.with_training_weights(
        target.classed(read_table(spark, data_dir, "persons"))
    )
    features = repartition_small_scan(weighted, "person_id").select(
        "person_id", *FEATURES
    )
    write_table(
        features, f"{output_dir or new_scratch_path(spark, 'weights')}/features"
    )
    return weighted.select(
        "person_id", TARGET, "row_weight", "class_weight", "training_weight"
    )
