"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.labels import parse_income_label
from cohortlab.functions.text import clean_text
from cohortlab.operators.numeric import fit_z_score_columns
from cohortlab.operators.scorecard import Scorecard
from cohortlab.operators.target_profiles import TargetProfiles
from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.schema import LABEL, NUMERIC_FEATURES, TARGET
from cohortlab.sources.tables import TABLE_SCHEMAS, read_table, table_path
from cohortlab.streaming import daily, intake
from cohortlab.streaming.feeds import read_parquet_stream, read_text_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_ingest_survey_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: str | None = None,
) -> DataFrame:
    """Ingest raw lines from ``survey_lines`` or the ``text_files`` directory and return counts per file."""
    output_dir = output_dir or new_scratch_path(spark, "stream-ingest")
    lines = (
        read_text_stream(spark, text_files)
        if text_files
        else _read_table_stream(spark, data_dir, "survey_lines")
    )
    intake.start_ingest(lines, output_dir).awaitTermination()
    return intake.file_counts(spark, output_dir)


def stream_latest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record per person from the arrivals stream and return its main columns."""
    output_dir = output_dir or new_scratch_path(spark, "stream-latest")
    intake.start_latest_records(
        _read_table_stream(spark, data_dir, "arrivals"), output_dir
    ).awaitTermination()
    return intake.read_latest_records(spark, output_dir).select(
        "person_id",
        "arrival_id",
        "versions",
        "district_id",
        "age",
        "weeks_worked_in_year",
        clean_text("education").alias("education"),
        parse_income_label(LABEL).alias(TARGET),
    )


def stream_score_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each arrival exactly once with the stored scorecard."""
    output_dir = output_dir or new_scratch_path(spark, "stream-scores")
    scorecard = Scorecard.from_table(read_table(spark, data_dir, "scorecard"))
    intake.start_scoring(
        _read_table_stream(spark, data_dir, "arrivals"), scorecard, output_dir
    ).awaitTermination()
    return intake.scores(spark, output_dir)


def stream_daily_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feature's missing count, mean, standard deviation and cardinality per day of arrivals."""
    output_dir = output_dir or new_scratch_path(spark, "stream-profile")
    daily.start_column_profile(
        _read_table_stream(spark, data_dir, "arrivals"), output_dir
    ).awaitTermination()
    return daily.COLUMN_PROFILE.read(spark, output_dir)


def stream_daily_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's daily confusion matrix, accuracy and F1 from the score log."""
    output_dir = output_dir or new_scratch_path(spark, "stream-metrics")
    persons = read_table(spark, data_dir, "persons")
    daily.start_model_metrics(
        _read_table_stream(spark, data_dir, "score_log"), persons, output_dir
    ).awaitTermination()
    return daily.MODEL_METRICS.read(spark, output_dir)


def stream_segment_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily arrivals and high earners by nearest predefined profile, with scaling fitted on persons."""
    output_dir = output_dir or new_scratch_path(spark, "stream-segments")
    z_score_cols = fit_z_score_columns(
        read_table(spark, data_dir, "persons"), NUMERIC_FEATURES
    )
    profiles = TargetProfiles.from_table(
        read_table(spark, data_dir, "segment_centers"), len(NUMERIC_FEATURES)
    )
    daily.start_segment_sizes(
        _read_table_stream(spark, data_dir, "arrivals"),
        profiles,
        z_score_cols,
        output_dir,
    ).awaitTermination()
    return daily.SEGMENT_SIZES.read(spark, output_dir)
