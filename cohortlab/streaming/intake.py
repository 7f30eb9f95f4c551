"""Streaming ingestion jobs that write typed records, the latest record per person, and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators.relational import union_all
from cohortlab.operators.scorecard import Scorecard
from cohortlab.plans.corrections import VERSION_ORDER
from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.runtime.concurrency import run_concurrently
from cohortlab.runtime.partitions import repartition_small_scan
from cohortlab.schema import TARGET
from cohortlab.sources.artifacts import write_table, write_tables
from cohortlab.sources.delimited import quarantined
from cohortlab.sources.folders import read_parquet_or_empty
from cohortlab.sources.survey_files import SURVEY_FORMAT, FileFormat
from cohortlab.sources.tables import TABLE_SCHEMAS
from cohortlab.sources.upsert_table import UpsertTable
from cohortlab.streaming.feeds import deduplicate_stream, foreach_batch, start

FILE_COUNTS = ("lines", "blank", "quarantined", "loaded", "classed", "positives")


def start_ingest(
    lines_df: DataFrame,
    output_dir: str,
    file_format: FileFormat = SURVEY_FORMAT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``records``, ``quarantine`` and ``file_counts``. A retried batch overwrites its own partition.

    Lines take ten times their compressed size in memory, and far more once split, so batches are not cached.
    Each table is computed directly from the source files, with one input split per task.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        records_path = f"records/batch={batch_id}"
        quarantine_path = f"quarantine/batch={batch_id}"
        validated_df = file_format.check(repartition_small_scan(batch_df))
        tables = {
            records_path: file_format.records(validated_df),
            quarantine_path: quarantined(validated_df),
        }
        written_tables = write_tables(batch_df.sparkSession, tables, output_dir)
        counts_df = _count_by_file(
            batch_df, written_tables[records_path], written_tables[quarantine_path]
        )
        write_table(counts_df, f"{output_dir}/file_counts/batch={batch_id}")

    return start(lines_df.writeStream.foreachBatch(append_batch), output_dir, interval)


def _count_by_file(
    lines_df: DataFrame, records_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Compute per-file line counts from the written tables. Lines in neither table are counted as blank."""

    def tag(table: str, df: DataFrame) -> DataFrame:
        target = F.col(TARGET) if TARGET in df.columns else F.lit(None)
        return df.select("file_name", F.lit(table).alias("table"), target.alias(TARGET))

    tagged_df = union_all(
        [
            tag("records", records_df),
            tag("quarantine", quarantine_df),
            tag("lines", lines_df),
        ]
    )
    loaded, rejected, total = (
        F.count_if(F.col("table") == table)
        for table in ("records", "quarantine", "lines")
    )
    return tagged_df.groupBy("file_name").agg(
        total.alias("lines"),
        (total - rejected - loaded).alias("blank"),
        rejected.alias("quarantined"),
        loaded.alias("loaded"),
        F.count(TARGET).alias("classed"),
        F.count_if(F.col(TARGET) == 1).alias("positives"),
    )


def file_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return cumulative line counts by outcome for each ingested file."""
    schema = ", ".join(
        ["file_name string", *(f"{name} bigint" for name in FILE_COUNTS)]
    )
    batch_counts_df = read_parquet_or_empty(spark, f"{output_dir}/file_counts", schema)
    return batch_counts_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in FILE_COUNTS)
    )


def start_latest_records(
    arrivals_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each person's latest record into ``current``. Rows with a null ``person_id`` go to ``unidentified``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.filter(F.isnotnull("person_id")).withColumn(
            "versions", F.lit(1).cast("bigint")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: _get_current_table(batch_df.sparkSession, output_dir).upsert(
                changes_df, version=batch_id
            ),
            lambda: write_table(
                batch_df.filter(F.isnull("person_id")),
                f"{output_dir}/unidentified/batch={batch_id}",
            ),
        )

    return start(
        foreach_batch(deduplicate_stream(arrivals_df, "arrival_id"), upsert_batch),
        output_dir,
        interval,
    )


def read_latest_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each person's latest arrival record, with all its columns and a ``versions`` count."""
    table = _get_current_table(spark, output_dir)
    return (
        table.read()
        if table.exists()
        else create_local_dataframe(
            spark, [], f"{TABLE_SCHEMAS['arrivals']}, versions bigint"
        )
    )


def _get_current_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/current", "person_id", VERSION_ORDER, summed=["versions"]
    )


def start_scoring(
    arrivals_df: DataFrame,
    scorecard: Scorecard,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each arrival's score to ``scores`` exactly once. Score before deduplicating to shuffle narrow rows."""
    scored_df = deduplicate_stream(
        scorecard.score(arrivals_df, ["arrival_id", "person_id"]), "arrival_id"
    )
    return start(
        scored_df.writeStream.format("parquet").option("path", f"{output_dir}/scores"),
        output_dir,
        interval,
    )


def scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores from all committed batches."""
    schema = "arrival_id bigint, person_id bigint, log_odds double, probability double, predicted int"
    return read_parquet_or_empty(spark, f"{output_dir}/scores", schema)
