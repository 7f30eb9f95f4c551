"""Per-column value counts and bounded-size summaries used to fit categorical encoders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.categories import count_values, summarize_top_values
from cohortlab.runtime.workspace import materialize
from cohortlab.schema import CARDINALITY_LIMIT

Category = str | int

# Per-row overhead of a broadcast table, excluding the value itself.
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class CategoricalSummary:
    """Statistics for a column with non-null values. ``leaders`` holds the top values, most frequent first."""

    records: int
    missing: int
    distinct: int
    size_in_bytes: int
    leaders: tuple[Category, ...]

    @property
    def mode(self) -> Category:
        return self.leaders[0]


@dataclass(frozen=True)
class Vocabulary:
    """Value counts and summaries of categorical columns.

    ``counts`` can grow with the data and stays distributed. Only the summaries in ``columns`` are on the driver.
    """

    counts: DataFrame
    columns: dict[str, CategoricalSummary]

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], leaders: int = CARDINALITY_LIMIT
    ) -> Vocabulary:
        """Build the vocabulary in one scan of ``df``, omitting all-null columns and preserving column order."""
        counts = materialize(count_values(df, columns))
        summaries = {
            row.column_name: CategoricalSummary(
                row.records,
                row.missing,
                row.distinct_values,
                row.size_in_bytes,
                tuple(entry.value for entry in row.leaders),
            )
            for row in digests(counts, max(leaders, 1)).collect()
            if row.leaders
        }
        return cls(
            counts, {name: summaries[name] for name in columns if name in summaries}
        )

    def low_cardinality(self, limit: int) -> dict[str, CategoricalSummary]:
        return {
            name: summary
            for name, summary in self.columns.items()
            if summary.distinct <= limit
        }


def digests(counts: DataFrame, leaders: int) -> DataFrame:
    """Summarize materialized value counts into one row per column, with totals and up to ``leaders`` top values."""
    return summarize_top_values(
        counts,
        leaders,
        records=F.col("n"),
        missing=F.when(F.isnull("value"), F.col("n")),
        distinct_values=F.isnotnull("value").cast("int"),
        size_in_bytes=estimate_row_bytes(),
    )


def estimate_row_bytes() -> Column:
    """Estimate a row's broadcast size in bytes from its ``value``."""
    return F.octet_length(F.col("value").cast("string")) + ROW_OVERHEAD_BYTES
