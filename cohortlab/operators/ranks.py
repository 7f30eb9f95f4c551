"""Exact order statistics without sorting.

Values are counted into a histogram that tracks the minimum and maximum of each bin. A rank at
either end of a bin, or in a bin with one distinct value, is resolved immediately. Otherwise another
scan splits the bin into ``NUM_BINS`` finer bins, so 64-bit values are resolved within five scans
and small integers need only the first. Every scan is a map-side aggregation with a bounded number
of groups: no input rows are shuffled, and neither ties nor high cardinality can overload a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BINS = 4096


class HistogramBin(NamedTuple):
    """Summary statistics for the values of a series that fall in one interval."""

    low: float
    high: float
    size: int
    mean: float
    variance: float


class Rank(NamedTuple):
    """A zero-based position (``place``) in the sorted values of the series at index ``series``."""

    series: int
    place: int


@dataclass(frozen=True)
class Histograms:
    """Sorted histogram bins for each of several expressions over a DataFrame. Nulls are excluded."""

    frame: DataFrame
    series: Sequence[Column]
    cells: list[list[HistogramBin]]

    @classmethod
    def of_numbers(cls, df: DataFrame, series: Sequence[Column]) -> Histograms:
        """Bin finite doubles on a logarithmic scale, with a separate bin for each small integer."""
        value = F.col("value")
        integer_bin = F.floor(
            F.greatest(F.least(value, F.lit(NUM_BINS)), F.lit(-NUM_BINS))
        )
        abs_value = F.abs(value)
        log_bin = F.zeroifnull(
            F.when(
                (abs_value < 1) | (abs_value > NUM_BINS),
                F.floor(F.log2(abs_value) * 16),
            )
        )
        return cls(df, series, _compute_bin_counts(df, series, [integer_bin, log_bin]))

    @classmethod
    def of_hashes(cls, df: DataFrame, series: Sequence[Column]) -> Histograms:
        """Bin uniformly distributed 64-bit integers by their 12 most significant bits."""
        return cls(
            df, series, _compute_bin_counts(df, series, [F.shiftright("value", 52)])
        )

    @property
    def sizes(self) -> list[int]:
        return [sum(bin_.size for bin_ in bins) for bins in self.cells]

    def select(self, ranks: Iterable[Rank]) -> dict[Rank, float]:
        """Return the exact value at each rank. Scans are shared across all ranks."""
        pending = {
            rank: _locate_rank(self.cells[rank.series], rank.place) for rank in ranks
        }
        values_by_rank = {}
        while True:
            for rank, (bin_, offset) in pending.items():
                if offset == 0 or bin_.low == bin_.high:
                    values_by_rank[rank] = bin_.low
                elif offset == bin_.size - 1:
                    values_by_rank[rank] = bin_.high
            pending = {
                rank: location
                for rank, location in pending.items()
                if rank not in values_by_rank
            }
            if not pending:
                return values_by_rank
            sub_bins = self._split(
                sorted({(rank.series, bin_) for rank, (bin_, _) in pending.items()})
            )
            pending = {
                rank: _locate_rank(sub_bins[rank.series, bin_], offset)
                for rank, (bin_, offset) in pending.items()
            }

    def _split(
        self, bins_to_split: list[tuple[int, HistogramBin]]
    ) -> dict[tuple[int, HistogramBin], list[HistogramBin]]:
        masked_series = [
            F.when(self.series[index].between(bin_.low, bin_.high), self.series[index])
            for index, bin_ in bins_to_split
        ]
        low = F.get(F.lit([bin_.low for _, bin_ in bins_to_split]), "series")
        width = F.get(
            F.lit([bin_.high - bin_.low for _, bin_ in bins_to_split]), "series"
        )
        sub_bin_index = F.floor((F.col("value") - low) / width * NUM_BINS)
        return dict(
            zip(
                bins_to_split,
                _compute_bin_counts(self.frame, masked_series, [sub_bin_index]),
                strict=True,
            )
        )


def _compute_bin_counts(
    df: DataFrame, series: Sequence[Column], bin_key: list[Column]
) -> list[list[HistogramBin]]:
    """Aggregate each series by ``bin_key``, which must divide the ``value`` column into intervals."""
    if not series:
        return []
    bin_stats_df = (
        df.select(F.posexplode(F.array(*series)).alias("series", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("series", *bin_key)
        .agg(
            F.min("value"),
            F.max("value"),
            F.count("value"),
            F.avg("value"),
            F.var_pop("value"),
        )
    )
    bins_by_series: list[list[HistogramBin]] = [[] for _ in series]
    for row in bin_stats_df.collect():
        bins_by_series[row[0]].append(HistogramBin(*row[1 + len(bin_key) :]))
    return [sorted(bins) for bins in bins_by_series]


def _locate_rank(bins: list[HistogramBin], position: int) -> tuple[HistogramBin, int]:
    """Return the bin containing the value at sorted ``position``, and that value's offset within the bin."""
    for bin_ in bins:
        if position < bin_.size:
            return bin_, position
        position -= bin_.size
    raise IndexError(
        "The rank lies beyond the last value; the table must not change between scans."
    )
