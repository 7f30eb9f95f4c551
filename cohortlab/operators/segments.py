"""Profile groups of records, such as learned segments, manually defined segments or districts.

All aggregations group on the ``by`` column and use map-side partial aggregation, so they are insensitive
to group cardinality and skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortlab.functions.columns import array_literal, map_literal, quoted
from cohortlab.functions.numbers import percent, ratio
from cohortlab.operators.categories import (
    mode_with_count,
    count_values,
    lookup_column_name,
)
from cohortlab.operators.kmeans import POINT
from cohortlab.operators.numeric import measured
from cohortlab.operators.relational import hint_sort_merge_join, with_global_aggregates
from cohortlab.schema import TARGET, FeatureRoles

MODE_PLACEHOLDER = "N/A"

# Standard report settings: how many features to include (the first N) and the number of age histogram bins.
MODE_FEATURES = 10
PROFILE_FEATURE_COUNT = 5
AGE_BINS = 40

# Features whose segment means are min-max scaled so they can be compared in one chart.
CHARTED_FEATURES = (
    "age",
    "detailed_industry_recode",
    "detailed_occupation_recode",
    "wage_per_hour",
    "capital_gains",
    "capital_losses",
)

# Default campaign budget recommendation for each tier. Callers can override it.
TIER_ADVICE = {
    "premium": "High earners are common enough here to address the whole segment.",
    "mid": "Rank the members by their income score and address only the top of the list.",
    "value": "High earners are too rare to search for; keep to channels with a low cost per contact.",
}


@dataclass(frozen=True)
class Tiers:
    """Marketing tiers, defined by exclusive high-income percentage thresholds, and their recommendations."""

    premium_above: float = 10
    mid_above: float = 3
    advice: dict[str, str] = field(default_factory=lambda: TIER_ADVICE)

    def of(self, high_income_pct: Column) -> Column:
        return (
            F.when(high_income_pct > self.premium_above, "premium")
            .when(high_income_pct > self.mid_above, "mid")
            .otherwise("value")
        )


def join_memberships(
    records: DataFrame, memberships: DataFrame, key: str, by: str
) -> DataFrame:
    """Inner join records to their group in ``memberships``, deduplicated to one group per key.

    Deduplication groups on the join key, so it shares a shuffle with the join.
    """
    unique_memberships = (
        memberships.filter(F.isnotnull(by)).groupBy(key).agg(F.min(by).alias(by))
    )
    return records.join(hint_sort_merge_join(unique_memberships), key)


def sizes(records: DataFrame, by: str) -> DataFrame:
    """Return the ``size`` and ``population_pct`` of each group."""
    return _with_population_pct(
        records.groupBy(by).agg(F.count("*").alias("size")), "size"
    )


def _with_population_pct(groups: DataFrame, size: str) -> DataFrame:
    return (
        with_global_aggregates(groups, _all=F.sum(size))
        .withColumn("population_pct", percent(size, "_all"))
        .drop("_all")
    )


def compute_income_distribution(records: DataFrame, by: str) -> DataFrame:
    """Return each group's member count, population percentage and class distribution among labeled members."""
    groups = records.groupBy(by).agg(
        F.count("*").alias("members"),
        F.count(TARGET).alias("classed"),
        F.avg(TARGET).alias("high_income_share"),
    )
    return _with_population_pct(groups, "members").select(
        by,
        "members",
        "population_pct",
        "classed",
        "high_income_share",
        (1 - F.col("high_income_share")).alias("low_income_share"),
    )


def compute_numeric_means(
    records: DataFrame,
    by: str,
    columns: Sequence[str],
    charted_columns: Sequence[str] = CHARTED_FEATURES,
) -> DataFrame:
    """Return the ``mean`` of each column per group, rounded half-even to two decimals.

    For ``charted_columns``, ``normalized`` holds the mean min-max scaled to [0, 1] across groups.
    It falls back to the unscaled mean when all groups have the same mean.
    """

    def rounded_mean(name: str) -> Column:
        if not isinstance(records.schema[name].dataType, IntegralType):
            return F.bround(F.avg(measured(name)), 2)
        # Use decimal arithmetic because a double cannot represent a rounding tie such as 2.675 exactly.
        return F.bround(
            ratio(F.sum(quoted(name)).cast("decimal(20,0)"), F.count(quoted(name))), 2
        ).cast("double")

    def aggregate_means(agg_fn) -> Column:
        return F.array(
            *(agg_fn(F.get("means", position)) for position in range(len(columns)))
        ).cast("array<double>")

    groups = records.groupBy(by).agg(
        F.array(*map(rounded_mean, columns)).cast("array<double>").alias("means")
    )
    mean = F.col("mean")
    min_mean = F.get("lowest", "position")
    max_mean = F.get("highest", "position")
    is_charted = F.get(
        array_literal([name in charted_columns for name in columns], "boolean"),
        "position",
    )
    normalized = F.when(
        is_charted, F.ifnull(ratio(mean - min_mean, max_mean - min_mean), mean)
    )
    return (
        with_global_aggregates(
            groups, lowest=aggregate_means(F.min), highest=aggregate_means(F.max)
        )
        .select(
            by, "lowest", "highest", F.posexplode("means").alias("position", "mean")
        )
        .select(by, lookup_column_name(columns), "mean", normalized.alias("normalized"))
    )


def compute_modes(records: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return the mode of each column per group and its count, or 'N/A' and 0 if all values are missing."""
    return (
        count_values(records, columns, [by])
        .groupBy(by, "column_name")
        .agg(mode_with_count().alias("top"))
        .select(
            by,
            "column_name",
            F.ifnull("top.value", F.lit(MODE_PLACEHOLDER)).alias("top_value"),
            F.zeroifnull("top.n").alias("top_count"),
        )
    )


def profile_groups(
    records: DataFrame, by: str, roles: FeatureRoles, tiers: Tiers = Tiers()
) -> DataFrame:
    """Return ``size``, ``classed``, ``positives``, ``high_income_pct``, ``tier`` and feature statistics per group.

    Categorical features get a mode (``top_<name>``) and numeric features a mean (``mean_<name>``), null if all
    values are missing. Sums are aggregated together with the value counts, so ``records`` is scanned once.
    """
    sum_exprs = {
        "classed": F.isnotnull(TARGET).cast("int"),
        "positives": F.zeroifnull(TARGET),
    }
    for index, name in enumerate(roles.numeric):
        sum_exprs |= {
            f"sum_{index}": measured(name),
            f"count_{index}": F.isnotnull(measured(name)).cast("int"),
        }
    count_columns = roles.categorical or ("_everyone",)
    counts = count_values(
        records.withColumn("_everyone", F.lit("")), count_columns, [by], sum_exprs
    )

    def total(name: str) -> Column:
        return F.sum(F.when(F.col("column_name") == count_columns[0], F.col(name)))

    high_income_pct = percent(total("positives"), total("classed"))
    return counts.groupBy(by).agg(
        total("n").alias("size"),
        total("classed").alias("classed"),
        total("positives").alias("positives"),
        high_income_pct.alias("high_income_pct"),
        tiers.of(high_income_pct).alias("tier"),
        *(
            mode_with_count(F.col("column_name") == name)["value"].alias(f"top_{name}")
            for name in roles.categorical
        ),
        *(
            ratio(total(f"sum_{index}"), total(f"count_{index}")).alias(f"mean_{name}")
            for index, name in enumerate(roles.numeric)
        ),
    )


def build_recommendations(
    records: DataFrame, by: str, roles: FeatureRoles, tiers: Tiers = Tiers()
) -> DataFrame:
    """Profile each group on the first few features of each type and add ``population_pct`` and tier ``advice``."""
    profile_roles = FeatureRoles(
        roles.numeric[:PROFILE_FEATURE_COUNT], roles.categorical[:PROFILE_FEATURE_COUNT]
    )
    advice = F.try_element_at(map_literal(tiers.advice, "string", "string"), "tier")
    return _with_population_pct(
        profile_groups(records, by, profile_roles, tiers), "size"
    ).withColumn("advice", advice)


def inertia(records: DataFrame, by: str, coordinates: Sequence[Column]) -> DataFrame:
    """Return each group's ``members``, ``centroid`` and ``inertia``, plus the overall ``total_inertia``.

    Inertia is the sum of squared distances to the centroid. It equals the group size times the sum of the
    coordinate variances, which avoids a second pass to compute distances.
    """
    groups = records.groupBy(by).agg(
        F.count("*").alias("members"),
        F.array(*map(F.avg, coordinates)).alias("centroid"),
        (F.count("*") * sum(map(F.var_pop, coordinates))).alias("inertia"),
    )
    return with_global_aggregates(groups, total_inertia=F.sum("inertia"))


def first_two_components() -> list[Column]:
    """Return a point's first two coordinates as ``pc1`` and ``pc2``. Missing coordinates are null."""
    return [F.get(POINT, 0).alias("pc1"), F.get(POINT, 1).alias("pc2")]


def assign_grid_cells(points: DataFrame, num_bins: int = 50) -> DataFrame:
    """Add ``cell_x`` and ``cell_y`` by dividing the range of the first two coordinates into equal-width bins.

    Points with fewer than two coordinates are dropped.
    """
    axes = {"cell_x": F.get(POINT, 0), "cell_y": F.get(POINT, 1)}
    valid_df = points.filter(F.size(POINT) >= 2)
    ranges = valid_df.agg(
        *(F.array(F.min(axis), F.max(axis) - F.min(axis)) for axis in axes.values())
    ).collect()[0]
    return valid_df.withColumns(
        {
            name: F.least(
                F.floor(ratio(num_bins * (axis - axis_min), F.lit(width))),
                F.lit(num_bins - 1),
            ).cast("int")
            for (name, axis), (axis_min, width) in zip(
                axes.items(), ranges, strict=True
            )
        }
    )


def count_by_grid_cell(binned_df: DataFrame, by: str) -> DataFrame:
    """Count ``members``, labeled members (``classed``) and ``positives`` per group and grid cell."""
    return binned_df.groupBy(by, "cell_x", "cell_y").agg(
        F.count("*").alias("members"),
        F.count(TARGET).alias("classed"),
        F.count_if(F.col(TARGET) == 1).alias("positives"),
    )
