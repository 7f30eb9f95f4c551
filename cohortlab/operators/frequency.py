"""Frequency encoding: replace each category with its relative frequency, imputing missing values with the mode."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import map_literal, field, quoted
from cohortlab.operators.categories import as_category
from cohortlab.operators.vocabulary import Category, Vocabulary, estimate_row_bytes
from cohortlab.runtime.concurrency import map_concurrently
from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.sources.artifacts import write_table

# Maximum broadcast size per column.
BROADCAST_BYTES = 16 * 2**20


class _EncodingColumns(NamedTuple):
    """Names of an input column, the temporary join key holding its imputed category, and its output column."""

    column: str
    key: str
    output: str


@dataclass(frozen=True)
class ValueFrequencies:
    """Fitted relative frequencies for columns of the same type, with the modes used for imputation in ``fills``.

    ``table`` (``column_name``, ``value``, ``share``) can grow with the data. The columns whose part of
    it was measured to exceed ``broadcast_bytes`` are listed in ``oversized``.
    """

    table: DataFrame
    fills: Mapping[str, Category]
    oversized: Sequence[str]
    broadcast_bytes: int = BROADCAST_BYTES

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> ValueFrequencies:
        return cls.from_vocabulary(
            Vocabulary.learn(df, columns, leaders=1), columns, broadcast_bytes
        )

    @classmethod
    def from_vocabulary(
        cls,
        vocabulary: Vocabulary,
        columns: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> ValueFrequencies:
        """Compute relative frequencies for ``columns``, skipping those that have no values."""
        column_stats = {
            name: vocabulary.columns[name]
            for name in columns
            if name in vocabulary.columns
        }
        fills = {name: stats.mode for name, stats in column_stats.items()}
        missing_counts = {name: stats.missing for name, stats in column_stats.items()}
        record_counts = {name: stats.records for name, stats in column_stats.items()}
        value_type = dict(vocabulary.counts.dtypes)["value"]
        mode, missing, total = (
            F.try_element_at(map_literal(by_column, "string", sql_type), "column_name")
            for by_column, sql_type in (
                (fills, value_type),
                (missing_counts, "bigint"),
                (record_counts, "bigint"),
            )
        )
        frequency = (
            F.col("n") + F.when(F.col("value") == mode, missing).otherwise(0)
        ) / total
        frequencies_df = vocabulary.counts.select(
            "column_name", "value", frequency.alias("share")
        ).dropna()
        oversized = [
            name
            for name, stats in column_stats.items()
            if stats.size_in_bytes > broadcast_bytes
        ]
        return cls(frequencies_df, fills, oversized, broadcast_bytes)

    def look_up(
        self,
        df: DataFrame,
        outputs: Mapping[str, str],
        keep: Sequence[Column | str] = ("*",),
    ) -> DataFrame:
        """Return the ``keep`` columns plus each column's frequency under its name in ``outputs``; unseen values get 0.

        For an oversized column, a value is broadcast only if its frequency times ``broadcast_bytes`` covers its size.
        Frequencies sum to 1, so these values fit in ``broadcast_bytes``, and they include every hot key. Only the
        unmatched records, which have rare values, are shuffled.
        """
        lookups = [
            _EncodingColumns(name, f"_key_{index}", outputs[name])
            for index, name in enumerate(self.fills)
        ]
        value_type = self.table.schema["value"].dataType
        imputed_values = [
            F.ifnull(as_category(field(name), value_type), F.lit(fill))
            for name, fill in self.fills.items()
        ]
        encoded_df = df.select(
            *keep,
            *(
                value.alias(lookup.key)
                for value, lookup in zip(imputed_values, lookups, strict=True)
            ),
        )
        for name, join_key, output in lookups:
            frequencies_df = self._shares_of(name)
            if name in self.oversized:
                frequencies_df = frequencies_df.filter(
                    F.col("share") * self.broadcast_bytes >= estimate_row_bytes()
                )
            encoded_df = encoded_df.join(
                F.broadcast(frequencies_df.toDF(join_key, output)), join_key, "left"
            )
        if self.oversized:
            encoded_df = self._join_rare_values(
                encoded_df,
                [lookup for lookup in lookups if lookup.column in self.oversized],
            )
        output_exprs = {
            out: F.zeroifnull(out) if name in self.fills else F.lit(0.0)
            for name, out in outputs.items()
        }
        return encoded_df.withColumns(output_exprs).drop(
            *(lookup.key for lookup in lookups)
        )

    def _shares_of(self, column: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == column).select(
            "value", "share"
        )

    def _join_rare_values(
        self, encoded_df: DataFrame, lookups: Sequence[_EncodingColumns]
    ) -> DataFrame:
        """Look up the frequencies that were not broadcast, using sort-merge joins.

        The input is materialized once, partitioned by match status, so only unmatched records are shuffled.
        """
        unmatched_flag = reduce(
            or_, (F.isnull(lookup.output) for lookup in lookups)
        ).cast("int")
        scratch_path = new_scratch_path(encoded_df.sparkSession, "rare-values")
        staged_df = write_table(
            encoded_df.withColumn("_open", unmatched_flag), scratch_path, ["_open"]
        )
        is_unmatched = F.col("_open") == 1
        # A record may be unmatched in one column and hold a hot key in another; salting with its rare value avoids skew.
        salt = F.xxhash64(*(lookup.key for lookup in lookups))
        unmatched_df = staged_df.filter(is_unmatched)
        for name, join_key, output in lookups:
            shuffle_key = F.when(F.isnull(output), F.xxhash64(join_key)).otherwise(salt)
            join_condition = (F.col(join_key) == F.col("_value")) & (
                shuffle_key == F.xxhash64("_value")
            )
            unmatched_df = (
                unmatched_df.join(
                    self._shares_of(name).toDF("_value", "_share").hint("merge"),
                    join_condition,
                    "left",
                )
                .withColumn(output, F.coalesce(output, "_share"))
                .drop("_value", "_share")
            )
        return staged_df.filter(~is_unmatched).unionByName(unmatched_df).drop("_open")


def frequency_encode(
    df: DataFrame, outputs: Mapping[str, str], learned_from: DataFrame | None = None
) -> DataFrame:
    """Replace each column in ``outputs`` with its relative frequency under the mapped name; unseen values get 0.

    Frequencies are fitted on ``learned_from`` if given, which keeps encodings consistent across batches, or else on ``df``.
    """
    reference_df = df if learned_from is None else learned_from
    columns_by_type = defaultdict(list)
    for name, sql_type in reference_df.select(*map(quoted, outputs)).dtypes:
        columns_by_type[sql_type].append(name)
    encoders = map_concurrently(
        reference_df.sparkSession,
        lambda columns: ValueFrequencies.learn(reference_df, columns),
        columns_by_type.values(),
    )

    encoded_df = df
    for columns, encoder in zip(columns_by_type.values(), encoders, strict=True):
        encoded_df = encoder.look_up(
            encoded_df, {name: outputs[name] for name in columns}
        )
    return encoded_df.select(
        *(quoted(name) for name in df.columns if name not in outputs), *outputs.values()
    )
