"""Streaming jobs that maintain daily aggregates, handling arbitrarily late and duplicate messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.functions.columns import quoted
from cohortlab.functions.labels import parse_income_label
from cohortlab.functions.numbers import ratio
from cohortlab.operators import metrics
from cohortlab.operators.categories import (
    count_non_missing,
    count_values,
    lookup_column_name,
    unpivot_values,
)
from cohortlab.operators.numeric import measured
from cohortlab.operators.relational import find_hot_keys
from cohortlab.operators.score_log import MODEL, filter_valid_scores, join_ground_truth
from cohortlab.operators.target import classed
from cohortlab.operators.target_profiles import TargetProfiles
from cohortlab.runtime.concurrency import run_concurrently
from cohortlab.runtime.workspace import materialize
from cohortlab.schema import LABEL, SURVEY_ROLES, TARGET, FeatureRoles
from cohortlab.sources.artifacts import write_table
from cohortlab.sources.folders import exists, read_parquet_or_empty
from cohortlab.streaming.feeds import deduplicate_stream, foreach_batch, start

DAY = "day"
AGGREGATE_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``day``: ``fold`` merges running aggregates and ``summarize`` derives the output.

    Each micro-batch merges its aggregates into the stored ones and overwrites only the affected days. Each day's
    aggregates are double-buffered in two slots: a batch reads the slot last written by an earlier batch and overwrites
    the other. Retries are therefore idempotent, and neither compute nor storage grows with the number of batches.
    """

    name: str
    columns: str
    fold: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame] = lambda tallies: tallies

    def keep_current(
        self,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        output_dir: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Start updating the table from a deduplicated stream with a ``day`` column, using ``aggregate`` per batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_agg_df = aggregate(batch_df)
            days = batch_df.agg(F.collect_set(DAY)).first()[0]
            previous_agg_df, slots = _read_previous_aggregates(
                batch_agg_df, f"{output_dir}/tallies", days, batch_id
            )
            merged_df = materialize(
                self.fold(batch_agg_df.unionByName(previous_agg_df))
            )
            coalesced_df = merged_df.coalesce(
                1 + merged_df.count() // AGGREGATE_ROWS_PER_TASK
            )
            write_slot = (
                F.col(DAY)
                .isin([day for day, slot in slots.items() if slot == 0])
                .cast("int")
            )
            state_df = coalesced_df.withColumns(
                {"batch": F.lit(batch_id).cast("bigint"), "slot": write_slot}
            )
            summary_df = self.summarize(merged_df).repartition(DAY)
            run_concurrently(
                batch_df.sparkSession,
                lambda: _overwrite_partitions(
                    state_df, f"{output_dir}/tallies", [DAY, "slot"]
                ),
                lambda: _overwrite_partitions(
                    summary_df, f"{output_dir}/{self.name}", [DAY]
                ),
            )

        return start(foreach_batch(stream_df, process_batch), output_dir, interval)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return read_parquet_or_empty(spark, f"{output_dir}/{self.name}", self.columns)


def _read_previous_aggregates(
    template_df: DataFrame, path: str, days: list[date], batch_id: int
) -> tuple[DataFrame, dict[date, int]]:
    """Return the latest aggregates and slots for ``days`` before ``batch_id``, without listing other partitions."""
    spark = template_df.sparkSession
    day_paths = [
        day_path for day in days if exists(spark, day_path := f"{path}/{DAY}={day}")
    ]
    if not day_paths:
        return template_df.limit(0), {}
    schema = template_df.withColumns(
        {"batch": F.lit(0).cast("bigint"), "slot": F.lit(0)}
    ).schema
    state_df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*day_paths)
        .filter(F.col("batch") < batch_id)
    )
    slots = dict(state_df.groupBy(DAY).agg(F.max_by("slot", "batch")).collect())
    latest_slot = (
        F.col(DAY).isin([day for day, slot in slots.items() if slot == 1]).cast("int")
    )
    return (
        state_df.filter(F.col("slot") == latest_slot).select(*template_df.columns),
        slots,
    )


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)


def _sum_counts(
    tallies: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    return tallies.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _compute_column_stats(batch_df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Compute daily value counts for categorical features, and count, mean and variance for numeric features."""
    moments_df = (
        unpivot_values(batch_df, [measured(name) for name in roles.numeric], [DAY])
        .groupBy(DAY, "position")
        .agg(
            F.count("*").alias("n"),
            F.count("value").alias("given"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
        .select(
            DAY, lookup_column_name(roles.numeric), "n", "given", "mean", "variance"
        )
    )
    return count_values(batch_df, roles.categorical, [DAY]).unionByName(
        moments_df, allowMissingColumns=True
    )


def _merge_column_stats(tallies: DataFrame) -> DataFrame:
    """Merge previous and new statistics. Their combined variance is the within-group plus between-group variance."""
    n_valid = F.sum("given")
    between_var = (
        (F.max("mean") - F.min("mean")) ** 2
        * ratio(F.min("given"), n_valid)
        * ratio(F.max("given"), n_valid)
    )
    return tallies.groupBy(DAY, "column_name", "value").agg(
        F.sum("n").alias("n"),
        n_valid.alias("given"),
        ratio(F.sum(F.col("given") * F.col("mean")), n_valid).alias("mean"),
        (ratio(F.sum(F.col("given") * F.col("variance")), n_valid) + between_var).alias(
            "variance"
        ),
    )


def _summarize_column_stats(tallies: DataFrame) -> DataFrame:
    """Build daily feature profiles. Each day has one input row per numeric feature and one per categorical value."""
    return tallies.groupBy(DAY, "column_name").agg(
        F.sum("n").alias("records"),
        (F.sum("n") - F.ifnull(F.sum("given"), count_non_missing())).alias("missing"),
        F.max("mean").alias("mean"),
        F.sqrt(F.max("variance")).alias("std"),
        F.when(F.count("given") == 0, F.count("value")).alias("distinct_values"),
    )


COLUMN_PROFILE = DailyTable(
    "column_profile",
    "day date, column_name string, records bigint, missing bigint, mean double, std double, distinct_values bigint",
    _merge_column_stats,
    _summarize_column_stats,
)

MODEL_METRICS = DailyTable(
    "model_metrics",
    "model_name string, day date, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, f1 double",
    lambda tallies: _sum_counts(
        tallies, [MODEL, DAY], list(metrics.CONFUSION_MATRIX_CELLS)
    ),
    metrics.with_rates,
)

SEGMENT_SIZES = DailyTable(
    "segment_sizes",
    "day date, center_id bigint, arrivals bigint, classed bigint, positives bigint",
    lambda tallies: _sum_counts(
        tallies, [DAY, "center_id"], ["arrivals", "classed", "positives"]
    ),
)


def start_column_profile(
    arrivals_df: DataFrame,
    output_dir: str,
    roles: FeatureRoles = SURVEY_ROLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start updating ``COLUMN_PROFILE`` with each feature's missing count, moments and cardinality by received date."""
    stream_df = arrivals_df.select(
        "arrival_id", F.to_date("received_at").alias(DAY), *map(quoted, roles.features)
    )
    return COLUMN_PROFILE.keep_current(
        deduplicate_stream(stream_df, "arrival_id"),
        lambda df: _compute_column_stats(df, roles),
        output_dir,
        interval,
    )


def start_model_metrics(
    score_log_df: DataFrame,
    persons_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start updating ``MODEL_METRICS`` with each model's confusion matrix, accuracy and F1 by scoring date."""
    labels_df = write_table(
        classed(persons_df).select("person_id", TARGET), f"{output_dir}/classes"
    )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return metrics.confusion_counts(
            join_ground_truth(df, labels_df, find_hot_keys(df, "person_id")),
            [MODEL, DAY],
        )

    scores_df = deduplicate_stream(
        filter_valid_scores(score_log_df).withColumn(DAY, F.to_date("scored_at")),
        "score_id",
    )
    return MODEL_METRICS.keep_current(scores_df, aggregate_batch, output_dir, interval)


def start_segment_sizes(
    arrivals_df: DataFrame,
    profiles: TargetProfiles,
    coordinates: Sequence[Column],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start updating ``SEGMENT_SIZES`` with arrival counts by nearest profile and recorded date."""

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return df.groupBy(DAY, "center_id").agg(
            F.count("*").alias("arrivals"),
            F.count(TARGET).alias("classed"),
            F.count_if(F.col(TARGET) == 1).alias("positives"),
        )

    passthrough_columns = [
        "arrival_id",
        F.to_date("recorded_at").alias(DAY),
        parse_income_label(LABEL).alias(TARGET),
    ]
    assigned_df = profiles.assign(
        arrivals_df.filter(F.isnotnull("recorded_at")), coordinates, passthrough_columns
    )
    valid_df = assigned_df.filter(F.lit(bool(profiles.centers)))
    return SEGMENT_SIZES.keep_current(
        deduplicate_stream(valid_df, "arrival_id"),
        aggregate_batch,
        output_dir,
        interval,
    )
