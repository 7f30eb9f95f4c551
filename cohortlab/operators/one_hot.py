"""One-hot encoding for low-cardinality features, and rare-category pooling to reduce the cardinality of others."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.codes import NO_SLOT
from cohortlab.functions.columns import array_literal, quoted, sql_string_literal
from cohortlab.functions.text import MISSING_VALUE_MARKERS, strip_sql
from cohortlab.operators.categories import count_values
from cohortlab.operators.vocabulary import CategoricalSummary, Vocabulary, digests
from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.runtime.workspace import materialize
from cohortlab.schema import CARDINALITY_LIMIT

INFREQUENT_CATEGORY = "infrequent"


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding of a string column. The infrequent values in ``pooled``, if any, share the last indicator."""

    column: str
    fill: str
    categories: Sequence[str]
    pooled: Sequence[str] = ()

    @classmethod
    def from_values(
        cls,
        column: str,
        summary: CategoricalSummary,
        max_indicators: int = CARDINALITY_LIMIT,
    ) -> OneHotEncoding:
        """Build an encoding in code-point order. ``summary.leaders`` must contain all of the column's values."""
        num_retained = (
            summary.distinct
            if summary.distinct <= max_indicators
            else max_indicators - 1
        )
        return cls(
            column,
            summary.mode,
            sorted(summary.leaders[:num_retained]),
            sorted(summary.leaders[num_retained:]),
        )

    @property
    def slots(self) -> list[str]:
        """The category label of each indicator."""
        return (
            [*self.categories, INFREQUENT_CATEGORY]
            if self.pooled
            else list(self.categories)
        )

    def slot_by_text(self) -> dict[str, int]:
        """Map each known stripped value to its category index, listing the mode first."""
        index_by_value = {value: index for index, value in enumerate(self.categories)}
        index_by_value |= dict.fromkeys(self.pooled, len(self.categories))
        return (
            {self.fill: index_by_value[self.fill]}
            | index_by_value
            | dict.fromkeys(MISSING_VALUE_MARKERS, index_by_value[self.fill])
        )


def fit_one_hot_encodings(
    df: DataFrame, columns: Sequence[str], limit: int = CARDINALITY_LIMIT
) -> list[OneHotEncoding]:
    """Fit encodings for the ``columns`` that have between one and ``limit`` distinct values."""
    low_cardinality = Vocabulary.learn(df, columns, leaders=limit).low_cardinality(
        limit
    )
    return [
        OneHotEncoding.from_values(name, summary, limit)
        for name, summary in low_cardinality.items()
    ]


def lookup_category_indices(encodings: Sequence[OneHotEncoding]) -> Column:
    """Return an array column with one category index per encoding, using ``NO_SLOT`` for unseen values."""

    def build_index_sql(encoding: OneHotEncoding) -> str:
        value_sql = f"string({quoted(encoding.column)})"
        index_by_value = encoding.slot_by_text()
        keys_sql = f"from_json({sql_string_literal(json.dumps(list(index_by_value)))}, 'array<string>')"
        map_sql = f"map_from_arrays({keys_sql}, array({', '.join(map(str, index_by_value.values()))}))"
        # Nearly all values match as is, so only strip those that miss the first lookup.
        stripped_sql = strip_sql(f"ifnull({value_sql}, '')")
        return f"coalesce(try_element_at({map_sql}, {value_sql}), try_element_at({map_sql}, {stripped_sql}), {NO_SLOT})"

    # Per-column expressions use Spark's codegen, whereas a higher-order function over the array would be interpreted.
    # Building them as one SQL string takes a single JVM call.
    return F.expr(f"array({', '.join(map(build_index_sql, encodings))})").cast(
        "array<int>"
    )


def sparse_one_hot_columns(encodings: Sequence[OneHotEncoding]) -> list[Column]:
    """Return the sparse vector's size (``width``) and its ascending nonzero indices (``hot_positions``)."""
    *offsets, width = accumulate(
        (len(encoding.slots) for encoding in encodings), initial=0
    )
    hot_positions = F.zip_with(
        lookup_category_indices(encodings),
        array_literal(offsets, "int"),
        lambda index, offset: F.when(index != NO_SLOT, offset + index),
    )
    return [
        F.lit(width).alias("width"),
        F.array_compact(hot_positions).alias("hot_positions"),
    ]


def build_one_hot_mapping(
    spark: SparkSession, encodings: Sequence[OneHotEncoding]
) -> DataFrame:
    """Build a DataFrame mapping each indicator's ``position`` to its ``column_name`` and ``category``."""
    labels = [
        (encoding.column, category)
        for encoding in encodings
        for category in encoding.slots
    ]
    rows = [(position, *label) for position, label in enumerate(labels)]
    return create_local_dataframe(
        spark, rows, "position int, column_name string, category string"
    )


def pool_rare_values(
    df: DataFrame, columns: Sequence[str], max_categories: int = CARDINALITY_LIMIT
) -> DataFrame:
    """Return each column's category counts after mode imputation, capped at ``max_categories`` categories.

    A column over the cap retains its ``max_categories - 1`` most frequent values, in code-point order, and
    pools the rest in the last slot, whose ``category`` is null. The pooled counts are the column totals
    minus the retained counts, so the long tail is never ranked.
    """

    def build_slot(
        category: Column, distinct_count: Column, row_count: Column
    ) -> Column:
        return F.struct(
            category.alias("category"),
            distinct_count.cast("bigint").alias("values_held"),
            row_count.alias("n"),
        )

    def build_retained_slot(top_value: Column) -> Column:
        imputed_count = F.when(top_value["rank"] == 1, F.col("missing")).otherwise(0)
        return build_slot(top_value["value"], F.lit(1), top_value["n"] + imputed_count)

    exceeds_limit = F.col("distinct_values") > max_categories
    retained_values = F.slice(
        "leaders",
        1,
        F.when(exceeds_limit, max_categories - 1).otherwise(max_categories),
    )
    retained_row_count = F.aggregate(
        "kept.n", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    pooled_slot = build_slot(
        F.lit(None),
        F.col("distinct_values") - F.size("kept"),
        F.col("records") - retained_row_count,
    )
    slots = F.when(exceeds_limit, F.concat("kept", F.array(pooled_slot))).otherwise(
        F.col("kept")
    )
    return (
        digests(materialize(count_values(df, columns)), max_categories)
        .withColumn(
            "kept", F.sort_array(F.transform(retained_values, build_retained_slot))
        )
        .select("column_name", F.posexplode(slots).alias("slot", "held"))
        .select("column_name", "slot", "held.*")
    )
