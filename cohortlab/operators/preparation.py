"""Fit and apply the preprocessing that converts mixed-type records into numeric feature vectors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.codes import CODES_COLUMN, VectorLayout
from cohortlab.functions.columns import quoted
from cohortlab.functions.text import clean_text
from cohortlab.operators.categories import mode_with_count, count_values
from cohortlab.operators.frequency import BROADCAST_BYTES, ValueFrequencies
from cohortlab.operators.numeric import (
    Scaling,
    fit_scalings,
    measured,
    standardize_to_array,
)
from cohortlab.operators.one_hot import OneHotEncoding, lookup_category_indices
from cohortlab.operators.vocabulary import Vocabulary
from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.runtime.concurrency import run_concurrently
from cohortlab.schema import SURVEY_ROLES, FeatureRoles
from cohortlab.sources.artifacts import read_json, write_json, write_table

FEATURES_COLUMN = "features"
UNSEEN_COLUMN = "unseen"


class Feature(NamedTuple):
    """Metadata for one element of the feature vector. Fields that do not apply to its kind are ``None``."""

    feature_name: str
    kind: str
    column_name: str
    category: str | None = None
    fill_number: float | None = None
    fill_text: str | None = None
    center: float | None = None
    scale: float | None = None


@dataclass(frozen=True)
class FeaturePreprocessor:
    """A fitted preprocessor that builds vectors from standardized, one-hot and frequency-encoded feature blocks."""

    scalings: Sequence[Scaling]
    indicators: Sequence[OneHotEncoding]
    shares: ValueFrequencies

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: FeatureRoles = SURVEY_ROLES,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> FeaturePreprocessor:
        """Fit on all rows of ``df``, unweighted, with one scan each for the numeric and categorical columns.

        Features whose values are all missing are dropped.
        """
        scalings, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: fit_scalings(df, roles.numeric),
            lambda: Vocabulary.learn(
                df, roles.categorical, leaders=roles.cardinality_limit
            ),
        )
        low_cardinality = vocabulary.low_cardinality(roles.cardinality_limit)
        high_cardinality_cols = [
            name for name in vocabulary.columns if name not in low_cardinality
        ]
        encodings = [
            OneHotEncoding.from_values(name, summary, roles.max_indicators)
            for name, summary in low_cardinality.items()
        ]
        return cls(
            scalings,
            encodings,
            ValueFrequencies.from_vocabulary(
                vocabulary, high_cardinality_cols, broadcast_bytes
            ),
        )

    @property
    def spark(self) -> SparkSession:
        return self.shares.table.sparkSession

    @property
    def features(self) -> list[Feature]:
        """The features in vector order."""
        numeric = [
            Feature(
                scaling.column,
                "numeric",
                scaling.column,
                fill_number=scaling.fill,
                center=scaling.center,
                scale=scaling.scale,
            )
            for scaling in self.scalings
        ]
        one_hot = [
            Feature(
                f"{encoding.column}_{category}",
                "one_hot",
                encoding.column,
                category=category,
                fill_text=encoding.fill,
            )
            for encoding in self.indicators
            for category in encoding.slots
        ]
        frequency = [
            Feature(name, "frequency", name, fill_text=fill)
            for name, fill in self.shares.fills.items()
        ]
        return numeric + one_hot + frequency

    def dictionary(self) -> DataFrame:
        """Return the feature metadata as a DataFrame, including each feature's ``position`` in the vector."""
        return create_local_dataframe(
            self.spark,
            [(position, *feature) for position, feature in enumerate(self.features)],
            "position int, feature_name string, kind string, column_name string, category string, "
            "fill_number double, fill_text string, center double, scale double",
        )

    @property
    def layout(self) -> VectorLayout:
        one_hot_widths = [len(encoding.slots) for encoding in self.indicators]
        return VectorLayout(len(self.scalings), one_hot_widths, len(self.shares.fills))

    def column_kinds(self) -> DataFrame:
        """Return each fitted column's ``kind`` (numeric, one_hot or frequency) and its ``width`` in the vector."""
        widths = Counter(
            (feature.column_name, feature.kind) for feature in self.features
        )
        rows = [(*name_and_kind, width) for name_and_kind, width in widths.items()]
        return create_local_dataframe(
            self.spark, rows, "column_name string, kind string, width int"
        )

    def encode(self, df: DataFrame, keep: Sequence[Column | str] = ("*",)) -> DataFrame:
        """Return the ``keep`` columns and the compact vector ``CODES_COLUMN``. Rows with unseen values are retained."""
        frequency_cols = {
            name: f"_share_{index}" for index, name in enumerate(self.shares.fills)
        }
        # Pack the numeric and one-hot blocks first, so the joins carry one array instead of many columns.
        packed = F.concat(
            standardize_to_array(self.scalings),
            lookup_category_indices(self.indicators),
        ).alias(CODES_COLUMN)
        codes = F.concat(CODES_COLUMN, F.array(*frequency_cols.values()))
        return (
            self.shares.look_up(df, frequency_cols, [*keep, packed])
            .withColumn(CODES_COLUMN, codes)
            .drop(*frequency_cols.values())
        )

    def transform(
        self, df: DataFrame, keep: Sequence[Column | str] = ("*",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``features`` (an array of doubles) and ``unseen`` (values not seen in fitting).

        An unseen value is encoded as all-zero indicators or a frequency of 0.
        """
        output_cols = {
            FEATURES_COLUMN: self.layout.vector(),
            UNSEEN_COLUMN: self.layout.unseen(),
        }
        return self.encode(df, keep).withColumns(output_cols).drop(CODES_COLUMN)

    def save(self, path: str) -> None:
        """Write the fitted state needed by ``load`` and a human-readable feature dictionary under ``path``."""
        parameters = {
            "scalings": [asdict(scaling) for scaling in self.scalings],
            "indicators": [asdict(encoding) for encoding in self.indicators],
            "shares": {
                "fills": self.shares.fills,
                "oversized": self.shares.oversized,
                "broadcast_bytes": self.shares.broadcast_bytes,
            },
        }
        run_concurrently(
            self.spark,
            lambda: write_json(self.spark, parameters, f"{path}/parameters"),
            lambda: write_table(self.shares.table, f"{path}/value_shares"),
            lambda: write_table(self.dictionary(), f"{path}/dictionary"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeaturePreprocessor:
        parameters = read_json(spark, f"{path}/parameters")
        return cls(
            [Scaling(**scaling) for scaling in parameters["scalings"]],
            [OneHotEncoding(**encoding) for encoding in parameters["indicators"]],
            ValueFrequencies(
                spark.read.parquet(f"{path}/value_shares"), **parameters["shares"]
            ),
        )


def _count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(
        " + ".join(["0", *(f"int({quoted(name)} is null)" for name in columns)])
    )


def impute(df: DataFrame, roles: FeatureRoles = SURVEY_ROLES) -> DataFrame:
    """Impute missing values with the exact median (numeric) or the mode (categorical), and add ``cells_filled``.

    Numeric features are cast to double and strings are stripped. A column with no values stays null.
    """
    modes_df = (
        count_values(df, roles.categorical)
        .groupBy("column_name")
        .agg(mode_with_count()["value"])
    )
    scalings, mode_rows = run_concurrently(
        df.sparkSession, lambda: fit_scalings(df, roles.numeric), modes_df.collect
    )
    fill_values = {scaling.column: scaling.fill for scaling in scalings}
    fill_values |= {name: mode for name, mode in mode_rows if mode is not None}
    cleaned_df = df.withColumns(
        {name: measured(name) for name in roles.numeric}
        | {name: clean_text(quoted(name)) for name in roles.categorical}
    )
    return cleaned_df.withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(fill))
            for name, fill in fill_values.items()
        }
        | {"cells_filled": _count_nulls(list(fill_values))}
    )
