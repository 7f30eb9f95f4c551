"""Impute, scale and encode person features, as individual steps or as a full pipeline."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import one_hot
from cohortlab.operators.frequency import frequency_encode
from cohortlab.operators.numeric import fit_z_score_columns
from cohortlab.operators.preparation import UNSEEN_COLUMN, FeaturePreprocessor, impute
from cohortlab.operators.relational import deduplicate_messages
from cohortlab.runtime.partitions import repartition_small_scan
from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SURVEY_ROLES,
)
from cohortlab.sources.artifacts import write_table
from cohortlab.sources.tables import read_table

# Columns whose cardinality is too high for one-hot encoding, mapped to their frequency-encoded column names.
SHARE_COLUMNS = {
    "district_id": "district_share",
    "major_industry_code": "industry_share",
    "state_of_previous_residence": "state_share",
    "detailed_household_and_family_stat": "household_share",
    "country_of_birth_father": "father_country_share",
    "country_of_birth_mother": "mother_country_share",
    "country_of_birth_self": "own_country_share",
}

# Features that campaign models should not train on: protected attributes and the survey year.
SENSITIVE_OR_DATED = ("race", "hispanic_origin", "sex", "survey_year")


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the median and missing categorical features with the mode."""
    return impute(read_table(spark, data_dir, "persons").select("person_id", *FEATURES))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features with the median and scale them to mean 0 and standard deviation 1."""
    persons = read_table(spark, data_dir, "persons")
    return persons.select("person_id", *fit_z_score_columns(persons, NUMERIC_FEATURES))


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each person's active one-hot indices and write each index's feature and value to ``indicators``."""
    persons = read_table(spark, data_dir, "persons")
    encodings = one_hot.fit_one_hot_encodings(persons, CATEGORICAL_FEATURES)
    write_table(
        one_hot.build_one_hot_mapping(spark, encodings),
        f"{output_dir or new_scratch_path(spark, 'one-hot')}/indicators",
    )
    return persons.select("person_id", *one_hot.sparse_one_hot_columns(encodings))


def pool_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each categorical feature at 20 categories, grouping its least frequent values into the last one."""
    persons = read_table(spark, data_dir, "persons")
    return one_hot.pool_rare_values(persons, CATEGORICAL_FEATURES).withColumnRenamed(
        "n", "persons"
    )


def frequency_encode_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the high-cardinality columns of ``persons``, including district, fitting on the same rows."""
    persons = read_table(spark, data_dir, "persons").select("person_id", *SHARE_COLUMNS)
    return frequency_encode(persons, SHARE_COLUMNS)


def frequency_encode_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the high-cardinality columns of ``arrivals`` with batch-independent frequencies fitted on ``persons``."""
    arrivals = deduplicate_messages(
        read_table(spark, data_dir, "arrivals"), "arrival_id", list(SHARE_COLUMNS)
    )
    return frequency_encode(
        arrivals, SHARE_COLUMNS, learned_from=read_table(spark, data_dir, "persons")
    )


def fit_feature_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on ``persons``, save it as ``preparation`` and return its feature dictionary."""
    preprocessor = FeaturePreprocessor.fit(read_table(spark, data_dir, "persons"))
    preprocessor.save(
        f"{output_dir or new_scratch_path(spark, 'features')}/preparation"
    )
    return preprocessor.dictionary()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numeric feature vector per person."""
    persons = read_table(spark, data_dir, "persons")
    return (
        FeaturePreprocessor.fit(persons)
        .transform(repartition_small_scan(persons, "person_id"), keep=["person_id"])
        .drop(UNSEEN_COLUMN)
    )


def transform_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's feature vector and unseen category count, using a preprocessor fitted on ``persons``."""
    arrivals = deduplicate_messages(
        read_table(spark, data_dir, "arrivals"), "arrival_id", FEATURES
    )
    preprocessor = FeaturePreprocessor.fit(read_table(spark, data_dir, "persons"))
    return preprocessor.transform(arrivals, keep=["arrival_id"])


def prepare_with_options(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dropped: Collection[str] = SENSITIVE_OR_DATED,
    cardinality_limit: int = 50,
    max_indicators: int = 12,
) -> DataFrame:
    """Vectorize persons and arrivals with the given options and write each column's encoding to ``column_kinds``."""
    roles = replace(
        SURVEY_ROLES.without(dropped),
        cardinality_limit=cardinality_limit,
        max_indicators=max_indicators,
    )
    persons = read_table(spark, data_dir, "persons")
    preprocessor = FeaturePreprocessor.fit(persons, roles)
    write_table(
        preprocessor.column_kinds(),
        f"{output_dir or new_scratch_path(spark, 'features')}/column_kinds",
    )

    tagged_persons = repartition_small_scan(persons, "person_id").select(
        F.lit("persons"), "person_id", *roles.features
    )
    arrivals = deduplicate_messages(
        read_table(spark, data_dir, "arrivals"), "arrival_id", roles.features
    )
    records = tagged_persons.union(arrivals.select(F.lit("arrivals"), "*")).toDF(
        "origin", "record_id", *roles.features
    )
    return preprocessor.transform(records, keep=["origin", "record_id"]).drop(
        UNSEEN_COLUMN
    )
