"""Summary statistics for numeric columns: moments, exact quantiles and the scaling parameters fitted from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import quoted
from cohortlab.operators.ranks import HistogramBin, Histograms, Rank


@dataclass(frozen=True)
class NumericSummary:
    """Summary statistics over the finite values of a column that has at least one."""

    count: int
    mean: float
    squared_deviations: float
    minimum: float
    maximum: float
    quantiles: tuple[float, ...]

    @property
    def sample_deviation(self) -> float | None:
        return (
            math.sqrt(self.squared_deviations / (self.count - 1))
            if self.count > 1
            else None
        )


@dataclass(frozen=True)
class Scaling:
    """Imputation and standardization parameters for one numeric feature."""

    column: str
    fill: float
    center: float
    deviation: float

    @property
    def scale(self) -> float:
        return self.deviation or 1.0


def measured(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(_finite_value_sql(name))


def _finite_value_sql(name: str) -> str:
    value_sql = f"double({quoted(name)})"
    return f"if(abs({value_sql}) < double('inf'), {value_sql}, null)"


def summarize(
    df: DataFrame, series: Sequence[Column], probabilities: Sequence[float]
) -> list[NumericSummary | None]:
    """Return summary statistics for each series of doubles, or ``None`` for a series with no values.

    Quantile ``p`` is exact: it lies at position ``p * (n - 1)`` of the sorted values, interpolated
    linearly between adjacent values.
    """
    histograms = Histograms.of_numbers(df, series)
    positions = {
        index: [p * (size - 1) for p in probabilities]
        for index, size in enumerate(histograms.sizes)
        if size
    }
    values_by_rank = histograms.select(
        Rank(index, round_fn(position))
        for index in positions
        for position in positions[index]
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate_quantile(index: int, position: float) -> float:
        lower = values_by_rank[Rank(index, math.floor(position))]
        upper = values_by_rank[Rank(index, math.ceil(position))]
        return lower + (upper - lower) * (position % 1)

    return [
        (
            _summarize_bins(
                bins,
                tuple(
                    interpolate_quantile(index, position)
                    for position in positions[index]
                ),
            )
            if bins
            else None
        )
        for index, bins in enumerate(histograms.cells)
    ]


def _summarize_bins(
    bins: list[HistogramBin], quantiles: tuple[float, ...]
) -> NumericSummary:
    count = sum(bin_.size for bin_ in bins)
    minimum, maximum = bins[0].low, bins[-1].high
    if minimum == maximum:
        return NumericSummary(count, minimum, 0.0, minimum, maximum, quantiles)
    mean = sum(bin_.size * bin_.mean for bin_ in bins) / count
    squared_deviations = sum(
        bin_.size * (bin_.variance + (bin_.mean - mean) * (bin_.mean - mean))
        for bin_ in bins
    )
    return NumericSummary(count, mean, squared_deviations, minimum, maximum, quantiles)


def fit_scalings(df: DataFrame, columns: Sequence[str]) -> list[Scaling]:
    """Fit each non-empty column's median, and its mean and population standard deviation after median imputation.

    The post-imputation moments are derived from the original moments, so no extra scan is needed.
    """
    *summaries, all_rows = summarize(df, [*map(measured, columns), F.lit(0.0)], [0.5])
    scalings = []
    for column, summary in zip(columns, summaries, strict=True):
        if summary is None:
            continue
        (median,) = summary.quantiles
        missing_fraction = (all_rows.count - summary.count) / all_rows.count
        median_offset = median - summary.mean
        squared_deviations = (
            summary.squared_deviations
            + summary.count * missing_fraction * median_offset * median_offset
        )
        stddev = math.sqrt(squared_deviations / all_rows.count)
        scalings.append(
            Scaling(
                column, median, summary.mean + missing_fraction * median_offset, stddev
            )
        )
    return scalings


def standardize_to_array(scalings: Sequence[Scaling]) -> Column:
    """Return an array column of the imputed and standardized numeric features."""
    return F.array(*map(_standardize, scalings)).cast("array<double>")


def fit_z_score_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return one expression per column that imputes and standardizes it with parameters fitted on ``df``.

    A column that is constant or empty in ``df`` carries no information and evaluates to 0 on any DataFrame.
    """
    z_scores = {
        scaling.column: _standardize(scaling)
        for scaling in fit_scalings(df, columns)
        if scaling.deviation
    }
    return [z_scores.get(name, F.lit(0.0)).alias(name) for name in columns]


def _standardize(scaling: Scaling) -> Column:
    fill, center, scale = (
        f"double('{float(number)}')"
        for number in (scaling.fill, scaling.center, scaling.scale)
    )
    return F.expr(
        f"(coalesce({_finite_value_sql(scaling.column)}, {fill}) - {center}) / {scale}"
    )
