"""Evaluate external models from their logged scores.

Log entries are deduplicated and included only if the score is a valid probability and the person has an income label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import curves, metrics
from cohortlab.operators.relational import mark_best
from cohortlab.operators.score_log import MODEL, get_labeled_scores
from cohortlab.sources.tables import read_table

BY_MODEL = [MODEL]


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labeled_scores(
        read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "persons")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and exact AUC per model, and flag the model with the highest AUC."""
    model_metrics = metrics.quality(
        _read_labeled_scores(spark, data_dir), BY_MODEL
    ).drop(*metrics.CONFUSION_MATRIX_CELLS)
    return mark_best(model_metrics, "auc_roc", BY_MODEL)


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002, using fixed bins instead of sorting the scores."""
    return metrics.approximate_auc(_read_labeled_scores(spark, data_dir), BY_MODEL)


def model_metrics_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and exact AUC per model and district to show where a model underperforms."""
    persons = read_table(spark, data_dir, "persons").filter(F.isnotnull("district_id"))
    scores = get_labeled_scores(
        read_table(spark, data_dir, "score_log"), persons, carry=["district_id"]
    )
    return metrics.quality(scores, [MODEL, "district_id"]).drop(
        *metrics.CONFUSION_MATRIX_CELLS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's counts for the four combinations of actual and predicted class."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(_read_labeled_scores(spark, data_dir), BY_MODEL),
        BY_MODEL,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support, per class and averaged."""
    return metrics.classification_report(
        metrics.confusion_counts(_read_labeled_scores(spark, data_dir), BY_MODEL),
        BY_MODEL,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping collinear midpoints."""
    return curves.roc_curve(
        curves.thresholds(_read_labeled_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision and recall at every threshold."""
    return curves.precision_recall_curve(
        curves.thresholds(_read_labeled_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )


def chart_sized_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's curve to at most 500 exact points, preserving its shape for plotting."""
    return curves.thinned_curve(
        curves.thresholds(_read_labeled_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )
