"""Upsert new interviews and corrected records into the persons table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.runtime.concurrency import run_concurrently
from cohortlab.runtime.partitions import repartition_small_scan
from cohortlab.schema import SURVEY_FIELDS
from cohortlab.sources.upsert_table import BUCKETS, UpsertTable

# Ordering columns that determine each person's latest record. Nulls sort first and both columns are null
# for records from the initial load, so any incoming update supersedes them.
VERSION_ORDER = ("recorded_at", "arrival_id")
RECORD_COLUMNS = ("district_id", *SURVEY_FIELDS)


def merge_corrections(
    persons: DataFrame, updates: DataFrame, output_dir: str, num_buckets: int = BUCKETS
) -> DataFrame:
    """Upsert ``updates`` into the persons table under ``output_dir``, initialized from ``persons`` on the first run.

    Each record is stored with its version, so the merge is idempotent and independent of update order and
    batching. Updates with a null ``person_id`` go to the ``unidentified`` table. Returns each person's
    latest record with its ``action``: ``kept``, ``updated`` or ``inserted``. The first run partitions the table
    into ``num_buckets`` buckets that are rewritten independently.
    """
    spark = persons.sparkSession
    table = UpsertTable(
        spark,
        f"{output_dir}/persons",
        "person_id",
        VERSION_ORDER,
        ["in_first_load"],
        num_buckets,
    )
    changes = (
        updates.filter(F.isnotnull("person_id"))
        .select("person_id", *VERSION_ORDER, *RECORD_COLUMNS)
        .withColumn("in_first_load", F.lit(0).cast("bigint"))
    )

    def upsert_persons() -> None:
        if not table.exists():
            null_version = [
                F.lit(None).cast(changes.schema[name].dataType).alias(name)
                for name in VERSION_ORDER
            ]
            initial_df = repartition_small_scan(persons, "person_id").select(
                "person_id", *null_version, *RECORD_COLUMNS
            )
            table.create(
                initial_df.withColumn("in_first_load", F.lit(1).cast("bigint"))
            )
        table.upsert(changes)

    unidentified_table = UpsertTable(
        spark, f"{output_dir}/unidentified", "arrival_id", ["arrival_id"]
    )
    run_concurrently(
        spark,
        upsert_persons,
        lambda: unidentified_table.upsert(updates.filter(F.isnull("person_id"))),
    )
    action = (
        F.when(F.isnull("arrival_id"), "kept")
        .when(F.col("in_first_load") > 0, "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        "person_id", action.alias("action"), "arrival_id", *RECORD_COLUMNS
    )
