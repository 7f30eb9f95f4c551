"""Read-only helpers for inspecting paths through the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime.bounded import create_local_dataframe


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _list_success_markers(spark: SparkSession, path: str):
    fs, marker_glob = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return fs.globStatus(marker_glob) or []


def list_completed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    return [
        marker.getPath().getParent().getName()
        for marker in _list_success_markers(spark, path)
    ]


def get_latest_completed_dir(spark: SparkSession, path: str) -> str | None:
    """Return the last entry of ``list_completed_dirs``, or ``None`` if there are none."""
    markers = _list_success_markers(spark, path)
    return (
        markers[len(markers) - 1].getPath().getParent().getName() if markers else None
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    empty_df = create_local_dataframe(spark, [], schema_ddl)
    return (
        spark.read.schema(empty_df.schema).parquet(path).select(*empty_df.columns)
        if exists(spark, path)
        else empty_df
    )
