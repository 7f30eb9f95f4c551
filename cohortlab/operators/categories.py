"""Value counts for many columns in a single scan, and the statistics derived from them.

Modes, cardinalities, top values, pooling and both encodings are all derived from the long-format table
that ``count_values`` returns. It is aggregated map-side, so even a heavily skewed value
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from cohortlab.functions.columns import array_literal, quoted
from cohortlab.functions.text import clean_text


def unpivot_values(
    df: DataFrame, values: Sequence[Column | str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot ``values`` to one row per record and expression, with its list ``position`` and its ``value``."""
    values_array = F.array(*values) if values else array_literal([], "string")
    return df.select(*keep, F.posexplode(values_array).alias("position", "value"))


def lookup_column_name(columns: Sequence[str]) -> Column:
    """Map an unpivoted ``position`` to its ``column_name``; small integers are cheaper to group by than names."""
    return F.get(array_literal(columns, "string"), "position").alias("column_name")


def as_category(value: Column, value_type: DataType) -> Column:
    """Normalize a raw value to its category: strings are cleaned, while codes and ids are left unchanged."""
    return clean_text(value) if isinstance(value_type, StringType) else value


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count records as ``n`` per ``group_by``, ``column_name`` and ``value``, for columns of the same type.

    Missing values form one group with a null value. ``measures`` maps output names to additional per-record
    expressions to sum. Text is cleaned after a first aggregation, so once per distinct raw value instead of once per cell.
    """
    measures = measures or {}
    measure_columns = [expr.alias(name) for name, expr in measures.items()]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    unpivoted_df = unpivot_values(
        df, [quoted(name) for name in columns], [*group_by, *measure_columns]
    )
    # Depending on the count stops Catalyst from pushing a later filter, and the text cleaning with it, below the aggregation.
    raw_value = F.when(F.col("n") > 0, F.col("value"))
    value = as_category(raw_value, unpivoted_df.schema["value"].dataType)
    return (
        unpivoted_df.groupBy(*group_by, "position", "value")
        .agg(F.count("*").alias("n"), *sum_exprs)
        .select(
            *group_by, lookup_column_name(columns), value.alias("value"), "n", *measures
        )
        .groupBy(*group_by, "column_name", "value")
        .agg(F.sum("n").alias("n"), *sum_exprs)
    )


def mode_with_count(condition: Column | None = None) -> Column:
    """Aggregate value counts to the most frequent non-null ``value`` and its ``n``, breaking ties by smallest value."""
    is_eligible = (
        F.isnotnull("value") if condition is None else F.isnotnull("value") & condition
    )
    return F.min(
        F.when(is_eligible, F.struct(F.negative("n").alias("order"), "value", "n"))
    )


def count_non_missing() -> Column:
    """Aggregate value counts to the number of records with a non-null value."""
    return F.sum(F.when(F.isnotnull("value"), F.col("n")).otherwise(0))


def get_top_values(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return each column's ``limit`` most frequent non-null values with their ``rank``, breaking ties by smallest value.

    Spark applies the limit within each task before the shuffle, so a long tail does not end up in one partition.
    """
    rank_window = Window.partitionBy("column_name").orderBy(F.desc("n"), "value")
    return (
        counts_df.filter(F.isnotnull("value"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= limit)
    )


def summarize_top_values(
    counts_df: DataFrame, limit: int, **measures: Column
) -> DataFrame:
    """Return one row per column with its top ``limit`` values in order (``leaders``) and ``measures`` summed over all values.

    ``counts_df`` is read twice and should be materialized.
    """
    top_values_df = get_top_values(counts_df, limit).select(
        "column_name", F.struct("rank", "value", "n").alias("leader")
    )
    measures_df = counts_df.select(
        "column_name", *(expr.alias(name) for name, expr in measures.items())
    )
    return (
        measures_df.unionByName(top_values_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_list("leader")).alias("leaders"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measures),
        )
    )
