"""Binary classification metrics for scored records, grouped by arbitrary columns.

A scored DataFrame has ``income_label``, a ``score`` between 0 and 1, and the columns in ``group_cols``.
All metrics are unweighted. Rank-based metrics never sort a whole group in one task: the distinct
scores are bucketed into equal-sized quantile bands, each band is sorted independently, and only the
per-band totals are merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.labels import predict_class
from cohortlab.functions.numbers import ratio, ratio_or_zero
from cohortlab.operators.relational import get_shuffle_partitions
from cohortlab.runtime.workspace import materialize
from cohortlab.schema import TARGET

SCORE = "score"
BAND = "band"

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Using more bands than shuffle partitions balances the tasks; the cap bounds the size of the quantile sketch.
BANDS_PER_PARTITION = 8
MAX_BANDS = 8192

BINS_PER_LOG_ODDS = 128


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each group."""
    prediction = predict_class(F.col(SCORE))
    return scored_df.groupBy(*group_cols).agg(
        *(
            F.count_if((F.col(TARGET) == actual) & (prediction == predicted)).alias(
                cell
            )
            for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
        )
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the positive-class ``f1`` to confusion counts."""
    return counts.withColumns(
        {
            "accuracy": ratio(F.expr("tp + tn"), F.expr("tp + fp + fn + tn")),
            "f1": ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
        }
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with columns ``actual``, ``predicted`` and ``n``."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("n"),
        )
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]
    return counts.select(*group_cols, F.inline(F.array(*cells)))


def classification_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and support-weighted averages."""
    tp, fp, fn, tn = (F.col(cell) for cell in CONFUSION_MATRIX_CELLS)
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + fn + tn

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1": ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [value.alias(metric) for metric, value in metrics.items()]
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    neg_metrics = compute_class_metrics(tn, fn, fp)
    pos_metrics = compute_class_metrics(tp, fp, fn)
    entries = F.array(
        build_entry("0", neg_metrics, negatives),
        build_entry("1", pos_metrics, positives),
        build_entry(
            "macro avg",
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics},
            total,
        ),
        build_entry(
            "weighted avg",
            {
                name: (neg_metrics[name] * negatives + pos_metrics[name] * positives)
                / total
                for name in neg_metrics
            },
            total,
        ),
    )
    return with_rates(counts).select(*group_cols, F.inline(entries), "accuracy")


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(TARGET) == 1).alias("positives"),
        F.count_if(F.col(TARGET) == 0).alias("negatives"),
    ]


def count_scores_with_bands(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, and assign a ``band`` in score order.

    Tied scores are aggregated before the quantile splits are computed, so the bands are equal-sized even
    when scores are heavily tied or skewed. The exact split points do not affect any metric.
    """
    counts = materialize(scored_df.groupBy(*group_cols, SCORE).agg(*_class_counts()))
    num_bands = min(BANDS_PER_PARTITION * get_shuffle_partitions(scored_df), MAX_BANDS)
    quantiles = counts.approxQuantile(
        SCORE, [band / num_bands for band in range(1, num_bands)], 0.25 / num_bands
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=SCORE, outputCol=BAND).transform(counts)


def _merge_score_ranges(
    ranges_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each group's adjacent score ranges into one.

    ``wins`` counts concordant pairs, where a positive scores higher than a negative: the pairs within
    each range, plus each range's positives paired with the negatives of all lower ranges.
    """
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    negatives_below = F.sum("negatives").over(cumulative_window) - F.col("negatives")
    return (
        ranges_df.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * negatives_below
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "wins", *sum_cols)
            )
        )
    )


def _pair_count() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def quality(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``positives``, confusion counts, accuracy, F1 and the exact ``auc_roc`` for each group.

    Tied pairs count half towards the AUC, which is null for a group with a single class.
    """
    prediction = predict_class(F.col(SCORE))
    confusion_cols = {
        cell: F.when(
            prediction == predicted, F.col("positives" if actual else "negatives")
        ).otherwise(0)
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    }
    score_counts_df = count_scores_with_bands(scored_df, group_cols).withColumns(
        {**confusion_cols, "wins": _pair_count() / 2}
    )
    band_totals_df = _merge_score_ranges(
        score_counts_df, [*group_cols, BAND], SCORE, list(CONFUSION_MATRIX_CELLS)
    )
    group_totals_df = _merge_score_ranges(
        band_totals_df, group_cols, BAND, list(CONFUSION_MATRIX_CELLS)
    )
    return with_rates(group_totals_df).select(
        *group_cols,
        F.expr("positives + negatives").alias("n"),
        "positives",
        *CONFUSION_MATRIX_CELLS,
        "accuracy",
        "f1",
        ratio("wins", _pair_count()).alias("auc_roc"),
    )


def approximate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute ``n``, ``positives`` and an ``auc_estimate`` within ``max_error`` of the exact AUC for each group.

    Scores are counted into a bounded number of fixed-width log-odds bins, which preserve resolution near
    0 and 1. Only pairs within a bin of unequal scores have an unknown order, so the error has a known
    bound. Groups whose bound exceeds ``max_error`` fall back to the exact computation.
    """
    score = F.col(SCORE)
    log_odds = (
        F.when(score <= 0, -1000)
        .when(score >= 1, 1000)
        .otherwise(F.log(score) - F.log1p(-score))
    )
    bins_df = (
        scored_df.groupBy(
            *group_cols, F.floor(log_odds * BINS_PER_LOG_ODDS).alias("bin")
        )
        .agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
        .withColumns(
            {
                "wins": _pair_count() / 2,
                "doubt": F.when(F.col("mixed"), _pair_count() / 2).otherwise(0.0),
            }
        )
    )
    group_totals_df = materialize(
        _merge_score_ranges(bins_df, group_cols, "bin", ["doubt"])
    )
    is_within_tolerance = F.col("doubt") <= max_error * _pair_count()
    estimates_df = group_totals_df.filter(is_within_tolerance).select(
        *group_cols,
        F.expr("positives + negatives").alias("n"),
        "positives",
        ratio("wins", _pair_count()).alias("auc_estimate"),
    )
    fallback_groups_df = group_totals_df.filter(~is_within_tolerance).select(
        *group_cols
    )
    if fallback_groups_df.isEmpty():
        return estimates_df
    exact_df = quality(
        scored_df.join(fallback_groups_df, list(group_cols), "left_semi"), group_cols
    )
    return estimates_df.union(exact_df.select(*group_cols, "n", "positives", "auc_roc"))
