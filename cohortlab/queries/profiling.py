"""Profile the persons table: missing values, distributions, the label and its relationship to the features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import explore, profile, target
from cohortlab.operators.relational import deduplicate_messages
from cohortlab.plans.overview import HISTOGRAM_BINS, correlated_features
from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SURVEY_FIELDS,
    SURVEY_ROLES,
    TARGET,
    WEIGHT,
)
from cohortlab.sources.artifacts import write_table
from cohortlab.sources.tables import read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons table at a glance: records, fields, question marks and fields with gaps."""
    return profile.table_shape(
        read_table(spark, data_dir, "persons"), list(SURVEY_FIELDS)
    )


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five person records in load order, unmodified."""
    return profile.first_records(read_table(spark, data_dir, "persons"), "person_id")


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim strings in ``persons`` and replace missing-value placeholders with nulls."""
    return profile.clean_records(
        read_table(spark, data_dir, "persons").select("person_id", *SURVEY_FIELDS)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the numeric features and weight."""
    return profile.describe_numeric(
        read_table(spark, data_dir, "persons"), [*NUMERIC_FEATURES, WEIGHT]
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric features and weight in one scan, with at most 0.1% rank error."""
    return profile.approximate_quartiles(
        read_table(spark, data_dir, "persons"), [*NUMERIC_FEATURES, WEIGHT]
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, exact cardinality and mode of each categorical feature."""
    return profile.describe_categorical(
        read_table(spark, data_dir, "persons"), CATEGORICAL_FEATURES
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the features, weight and district with sketches; exact at low cardinality."""
    return profile.approximate_cardinality(
        read_table(spark, data_dir, "persons"), [*FEATURES, WEIGHT, "district_id"]
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incomplete fields by descending missing count, reporting nulls, blanks and ``?`` separately."""
    return profile.missing_values(
        read_table(spark, data_dir, "persons"), list(SURVEY_FIELDS)
    )


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each categorical feature."""
    persons = read_table(spark, data_dir, "persons")
    return profile.top_values(persons, CATEGORICAL_FEATURES).withColumnRenamed(
        "n", "persons"
    )


def encode_income_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each person's income label; rows that match neither class are also written to ``rejected``."""
    encoded = target.encode_labels(
        read_table(spark, data_dir, "persons").select("person_id", LABEL)
    )
    write_table(
        encoded.filter("rejected"),
        f"{output_dir or new_scratch_path(spark, 'labels')}/rejected",
    )
    return encoded.drop(LABEL)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distinct labels, the class each maps to and the class balance."""
    return target.label_balance(read_table(spark, data_dir, "persons"))


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of every numeric feature, binning each class over its own range."""
    persons = target.with_income_label(read_table(spark, data_dir, "persons"))
    return explore.histograms(
        persons, NUMERIC_FEATURES, TARGET, HISTOGRAM_BINS
    ).withColumnRenamed("n", "persons")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the first ten numeric features, using pairwise-complete observations."""
    return explore.correlations(
        read_table(spark, data_dir, "persons"), correlated_features(SURVEY_ROLES)
    )


def income_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and high-income rate for each value of each categorical feature."""
    persons = target.with_income_label(read_table(spark, data_dir, "persons"))
    return explore.income_by_category(persons, CATEGORICAL_FEATURES).withColumnRenamed(
        "n", "persons"
    )


def category_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between ``arrivals`` and ``persons``, and flag unseen categories."""
    arrivals = deduplicate_messages(
        read_table(spark, data_dir, "arrivals"), "arrival_id", CATEGORICAL_FEATURES
    )
    return explore.category_shift(
        read_table(spark, data_dir, "persons"), arrivals, CATEGORICAL_FEATURES
    )
