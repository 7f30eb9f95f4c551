"""Writers for job outputs. Each output has its own directory, which is overwritten on rerun."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.runtime.concurrency import map_concurrently
from cohortlab.runtime.session import apply_default_settings

# A DataFrame, or a factory function for cases where building the DataFrame triggers Spark jobs.
PendingTable = DataFrame | Callable[[], DataFrame]

# Tasks that write to only a few output partitions use concurrent writers instead of sorting their rows first.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
    if partition_by:
        apply_default_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, PendingTable], output_dir: str
) -> dict[str, DataFrame]:
    """Build and write the tables concurrently to ``output_dir/<name>``, and return the written tables by name."""

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table() if callable(table) else table, f"{output_dir}/{name}"
        )

    return dict(zip(tables, map_concurrently(spark, write, tables), strict=True))


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small set of model parameters as single-line JSON to any file system that Spark supports."""
    writer = create_local_dataframe(
        spark, [(json.dumps(document),)], "value string"
    ).write.mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").text(path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(spark.read.text(path).first().value)
