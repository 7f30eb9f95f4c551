from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import metrics
from cohortlab.operators.relational import mark_best
from cohortlab.queries import evaluation
from cohortlab.schema import TARGET
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    labels = (rng.random(4000) < 0.2).astype("int32")
    probabilities = 1 / (1 + np.exp(-rng.normal(1.5 * labels)))
    scores_by_model = {
        "smooth": probabilities,
        "tied": probabilities.round(1),
        "near zero": probabilities * 1e-200,
        "near one": 1 - (1 - probabilities) * 1e-9,
        "crowded": 0.4 + probabilities * 1e-7,
    }
    return pd.concat(
        pd.DataFrame({"model": name, TARGET: labels, "score": values})
        for name, values in scores_by_model.items()
    )


@pytest.fixture(scope="module")
def exact_auc(scores) -> dict[str, float]:
    return {
        name: brute_force.auc(group[TARGET], group.score)
        for name, group in scores.groupby("model")
    }


def test_auc_equals_fraction_of_concordant_pairs(spark, scores, exact_auc):
    metrics_df = metrics.quality(spark.createDataFrame(scores), ["model"])
    assert dict(metrics_df.select("model", "auc_roc").collect()) == pytest.approx(
        exact_auc, abs=1e-12
    )


def test_approximate_auc_is_within_tolerance_across_score_distributions(
    spark, scores, exact_auc
):
    estimates_df = metrics.approximate_auc(spark.createDataFrame(scores), ["model"])
    assert dict(
        estimates_df.select("model", "auc_estimate").collect()
    ) == pytest.approx(exact_auc, abs=0.002)


def test_approximate_and_exact_auc_count_same_records(spark, awkward_dir):
    exact_rows = collect_sorted_rows(
        evaluation.model_comparison(spark, awkward_dir).select(
            "model_name", "n", "positives", "auc_roc"
        )
    )
    assert collect_sorted_rows(evaluation.approx_model_auc(spark, awkward_dir)) == [
        pytest.approx(row, abs=0.002) for row in exact_rows
    ]


def test_narrow_score_range_does_not_skew_bands(spark, scores):
    narrow_scores_df = spark.createDataFrame(scores[scores.model == "crowded"])
    band_sizes = [
        row["count"]
        for row in metrics.count_scores_with_bands(narrow_scores_df, ["model"])
        .groupBy("band")
        .count()
        .collect()
    ]
    assert max(band_sizes) < sum(band_sizes) / 30


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_downsampled_curves_keep_exact_points_and_approximate_full_curves(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    downsampled = (
        evaluation.chart_sized_curves(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    exact = (
        evaluation.precision_recall_curve(spark, data_dir)
        .where("flagged > 0")
        .toPandas()
    )
    totals = exact.groupby("model_name")[["flagged", "tp"]].max()
    assert set(downsampled.model_name) == set(totals.query("0 < tp < flagged").index)
    for name, sampled_curve in downsampled.groupby("model_name"):
        full_curve = (
            exact[exact.model_name == name]
            .set_index("threshold")
            .sort_index(ascending=False)
        )
        false_positives = full_curve.flagged - full_curve.tp
        full_curve = full_curve.assign(
            tpr=full_curve.recall, fpr=false_positives / false_positives.max()
        )
        assert (
            sampled_curve.point_no.tolist() == list(range(1, len(sampled_curve) + 1))
            and len(sampled_curve) <= 500
        )
        assert (
            sampled_curve.threshold.iloc[[0, -1]].tolist()
            == full_curve.index[[0, -1]].tolist()
        )
        rate_columns = ["fpr", "tpr", "precision"]
        assert sampled_curve[rate_columns].to_numpy() == pytest.approx(
            full_curve.loc[sampled_curve.threshold, rate_columns].to_numpy()
        )
        distances = np.abs(
            full_curve[rate_columns[:2]].to_numpy()[:, None]
            - sampled_curve[rate_columns[:2]].to_numpy()
        ).max(axis=2)
        assert distances.min(axis=1).max() <= 0.01


def test_mark_best_breaks_ties_by_sort_order_and_ignores_nulls(spark):
    df = spark.createDataFrame(
        [("c", 0.9), ("b", 0.9), ("a", None), ("d", 0.1)], "name string, auc double"
    )
    assert collect_sorted_rows(
        mark_best(df, "auc", ["name"]).where("is_best").select("name")
    ) == [("b",)]
    assert collect_sorted_rows(mark_best(df.where("auc is null"), "auc", ["name"])) == [
        ("a", None, False)
    ]
