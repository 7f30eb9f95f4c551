"""Schemas, paths and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime.session import WIDE_TABLE_SETTINGS, apply_default_settings
from cohortlab.schema import SURVEY_FIELDS

_SURVEY_FIELDS_DDL = ", ".join(
    f"{name} {sql_type}" for name, sql_type in SURVEY_FIELDS.items()
)

TABLE_SCHEMAS = {
    "persons": f"person_id bigint, district_id bigint, {_SURVEY_FIELDS_DDL}",
    "survey_lines": "line_id bigint, file_name string, line string",
    "arrivals": (
        "arrival_id bigint, person_id bigint, district_id bigint, "
        f"recorded_at timestamp_ntz, received_at timestamp_ntz, {_SURVEY_FIELDS_DDL}"
    ),
    "score_log": "score_id bigint, person_id bigint, model_name string, score double, scored_at timestamp_ntz",
    "segment_members": "person_id bigint, segment_id bigint",
    "partner_lines": "line_id bigint, layout_id bigint, line string",
    "partner_layouts": "layout_id bigint, field_sep string, column_names array<string>",
    "scorecard": (
        "term_id bigint, term_kind string, field_name string, category string, coefficient double, fill_value double"
    ),
    "segment_centers": "center_id bigint, center array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` using its schema from ``TABLE_SCHEMAS``."""
    apply_default_settings(spark, WIDE_TABLE_SETTINGS)
    path = table_path(data_dir, name)
    with existing_input(path):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@contextmanager
def existing_input(path: str) -> Iterator[None]:
    """Convert Spark's ``PATH_NOT_FOUND`` error into a ``FileNotFoundError`` that includes ``path``."""
    try:
        yield
    except PySparkException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no input at {path}") from None
        raise
