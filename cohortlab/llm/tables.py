"""Read corpus tables and checkpoint intermediate tables to storage shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.sources.tables import existing_input, table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    path = table_path(data_dir, name)
    with existing_input(path):
        return spark.read.parquet(path)


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns`` (cast to string), replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(
        F.col("doc_id").cast("bigint"),
        text,
        *(F.col(name).cast("string") for name in extra_columns),
    )


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The table outlives any executor. Spark is told to drop the shuffle files behind it as soon as it is
    written, so a job needs local disk for its largest step rather than for the sum of its steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
