"""Test that person-level tables are never broadcast, even when their files are small."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cohortlab.queries import catalog
from cohortlab.sources.upsert_table import UpsertTable
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_model_auc",
        "model_comparison",
        "precision_recall_curve",
        "top_prospects_per_segment",
        "chart_sized_curves",
        "classification_report",
        "confusion_matrix",
        "roc_curve",
        "segment_age_histogram",
        "segment_income_mix",
    ],
)
def test_person_id_joins_use_sort_merge(spark, awkward_dir, monkeypatch, name):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan_and_checkpoint)
    plans.append(get_physical_plan(catalog()[name](spark, awkward_dir)))
    assert set(re.findall(r"(\w+Join) \[person_id", "\n".join(plans))) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    ("changes", "broadcast_joins"), [(100, ["LeftOuter"]), (300_000, [])]
)
def test_upsert_table_broadcasts_only_small_change_sets(
    spark, tmp_path, changes, broadcast_joins
):
    table = UpsertTable(spark, str(tmp_path), "id", ["version"], buckets=2)
    table.create(spark.range(1000).withColumn("version", F.lit(0)))
    table.upsert(spark.range(950, 950 + changes).withColumn("version", F.lit(1)))
    assert (
        re.findall(r"BroadcastHashJoin .*, (Left\w+),", get_physical_plan(table.read()))
        == broadcast_joins
    )
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 950,
        1: changes,
    }
