"""Helpers for reading landing directories as streams and starting streaming queries."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cohortlab.runtime.session import WIDE_TABLE_SETTINGS, apply_default_settings
from cohortlab.runtime.workspace import cached
from cohortlab.sources import folders
from cohortlab.sources.delimited import text_line_columns
from cohortlab.sources.tables import existing_input

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps it off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Process a backlog in micro-batches of about one input split per core.
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet stream from ``path``, which may be a landing directory or a single file."""
    with existing_input(path):
        return (
            _build_stream_reader(spark, files_per_batch)
            .schema(schema)
            .parquet(_to_stream_source_path(spark, path))
        )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files arriving in ``path`` as a stream with ``file_name`` and ``line`` columns."""
    with existing_input(path):
        text_df = _build_stream_reader(spark, files_per_batch).text(
            _to_stream_source_path(spark, path), lineSep="\n"
        )
    return text_df.select(*text_line_columns())


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    apply_default_settings(spark, WIDE_TABLE_SETTINGS | STATE_STORE_SETTINGS)
    # By default, Spark ignores files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob matching only that file, since streaming sources reject single-file paths."""
    return re.sub(r"(.)\Z", r"[\1]", path) if folders.is_file(spark, path) else path


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null integer column ``key``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be shuffled to one task.
    To avoid this skew, each Arrow batch is deduplicated first; only the key column is sent to Python.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    return stream_df.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
    ).dropDuplicates([key])


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query, resuming from ``output_dir/checkpoint`` if it exists.

    With an ``interval`` such as "1 minute", run until stopped. Otherwise, process all available data and stop.
    """
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).start()


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each non-empty micro-batch and its ID to ``handler``, which must be idempotent: restarts can replay a batch.

    The batch is materialized once up front, so streaming state advances no matter how often ``handler`` reads it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)
