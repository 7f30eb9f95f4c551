"""Parse partner agency extracts. Each layout defines a delimiter and column names, but no data types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import map_literal
from cohortlab.runtime.bounded import collect_at_most
from cohortlab.sources import delimited
from cohortlab.sources.delimited import LINE_ID, REASON
from cohortlab.sources.inference import InferredColumn

MAX_LAYOUTS = 1_000


@dataclass(frozen=True)
class Layout:
    layout_id: int
    separator: str
    column_names: Sequence[str]


def collect_layouts(layouts_df: DataFrame) -> list[Layout]:
    """Collect ``layout_id``, ``field_sep`` and ``column_names`` to the driver as layouts sorted by ID."""
    rows = collect_at_most(
        layouts_df.select("layout_id", "field_sep", "column_names"),
        MAX_LAYOUTS,
        "layouts",
    )
    return [Layout(*row) for row in sorted(rows, key=lambda row: row.layout_id)]


def check(lines_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Split each line on its layout's delimiter, ignoring quotes, and add ``fields`` and any rejection ``reason``."""
    layout_specs = {
        layout.layout_id: {
            "pattern": delimited.literal_pattern(layout.separator),
            "width": len(layout.column_names),
        }
        for layout in layouts
    }
    spec = F.try_element_at(
        map_literal(layout_specs, "bigint", "struct<pattern: string, width: int>"),
        "layout_id",
    )
    reason = (
        F.when(delimited.is_blank(F.col("line")), delimited.BLANK)
        .when(F.isnull("fields"), delimited.UNKNOWN_LAYOUT)
        .when(F.size("fields") > spec["width"], delimited.TOO_MANY_FIELDS)
    )
    return delimited.with_evaluated(
        lines_df, "fields", F.split("line", spec["pattern"])
    ).withColumn(REASON, reason)


def with_cleaned_fields(validated_df: DataFrame) -> DataFrame:
    """Replace the raw text and fields of valid lines with cleaned ``answers``. Rejected lines keep their raw text."""
    is_valid = F.isnull(REASON)
    columns = {
        "answers": F.when(is_valid, delimited.answers("fields")),
        "line": F.when(~is_valid, F.col("line")),
    }
    return validated_df.withColumns(columns).drop("fields")


def cast_records(valid_df: DataFrame, columns: Sequence[InferredColumn]) -> DataFrame:
    """Cast one layout's fields to their inferred types, returning ``line_id`` and the typed columns."""
    names = delimited.distinct_names([column.name for column in columns], [LINE_ID])
    typed_columns = [
        delimited.typed(F.get("answers", position), column.sql_type).alias(
            names[position]
        )
        for position, column in enumerate(columns)
    ]
    return valid_df.select(LINE_ID, *typed_columns)
