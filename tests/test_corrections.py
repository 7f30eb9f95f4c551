from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortlab.plans.corrections import merge_corrections
from cohortlab.queries.files_sql import MERGE_CORRECTIONS
from cohortlab.sources import upsert_table
from cohortlab.sources.tables import read_table
from cohortlab.sources.upsert_table import UpsertTable
from tests.support import assert_same_table, run_sql, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path), "id", ["version"])


def versions(spark, ids: range, version: int):
    return spark.range(ids.start, ids.stop, 1, 1).withColumn("version", F.lit(version))


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_dir, tmp_path):
    persons_df = read_table(spark, awkward_dir, "persons")
    arrivals_df = read_table(spark, awkward_dir, "arrivals")
    for batch_filter in (
        "arrival_id >= 70",
        "arrival_id < 30",
        "arrival_id between 20 and 80",
        "arrival_id < 30",
    ):
        merged_df = merge_corrections(
            persons_df, arrivals_df.filter(batch_filter), str(tmp_path)
        )
    assert_same_table(merged_df, run_sql(MERGE_CORRECTIONS, awkward_dir))
    quarantined_df = UpsertTable(
        spark, str(tmp_path / "unidentified"), "arrival_id", ["arrival_id"]
    ).read()
    null_key_df = (
        arrivals_df.filter("person_id is null").select("arrival_id").distinct()
    )
    assert collect_sorted_rows(
        quarantined_df.select("arrival_id")
    ) == collect_sorted_rows(null_key_df)


def test_compaction_is_deferred_until_changes_accumulate(spark, table):
    table.create(versions(spark, range(20_000), 0))
    table.upsert(versions(spark, range(5), 2))
    table.upsert(versions(spark, range(3, 30_000), 1))
    assert table.superseded() == []
    counts_before = dict(table.read().groupBy("version").count().collect())

    table.upsert(versions(spark, range(1), 0))
    assert len(table.superseded()) == 3
    assert (
        dict(table.read().groupBy("version").count().collect())
        == counts_before
        == {1: 29_995, 2: 5}
    )


def test_compaction_rewrites_only_heavily_updated_bucket(spark, table, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_PENDING_PARTS", 2)
    base_df = versions(spark, range(100_000), 0)
    bucket_updates_df = base_df.filter(
        F.pmod(F.hash("id"), upsert_table.BUCKETS) == 3
    ).withColumn("version", F.lit(9))
    table.create(base_df)
    for batch in range(1, 6):
        table.upsert(versions(spark, range(batch, 40), batch))
    table.upsert(bucket_updates_df)
    table.upsert(versions(spark, range(100_000, 100_001), 1))

    row_counts = [
        spark.read.parquet(f"{table.path}/{version:010d}").count()
        for version in range(1, 8)
    ]
    assert (
        max(row_counts[:5]) < 40
        and bucket_updates_df.count() < row_counts[6] < bucket_updates_df.count() + 42
    )
    expected = (
        {key: min(key, 5) * (key < 40) for key in range(100_000)}
        | dict(bucket_updates_df.collect())
        | {100_000: 1}
    )
    assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_first_write_determines_bucket_count(spark, table, tmp_path):
    replace(table, buckets=3).create(versions(spark, range(100), 0))
    table.upsert(versions(spark, range(50, 150), 1))
    assert {bucket_dir.name for bucket_dir in tmp_path.glob("*/key_bucket=*")} == {
        f"key_bucket={bucket}" for bucket in range(3)
    }
    assert sorted(map(tuple, table.read().collect())) == [
        (key, int(key >= 50)) for key in range(150)
    ]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(versions(spark, range(10), 1))
    failing_df = versions(spark, range(10), 2).withColumn(
        "version", F.raise_error(F.lit("disk lost")).cast("int")
    )
    with pytest.raises(Exception, match="disk lost"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        versions(spark, range(10), 1)
    )
    table.upsert(versions(spark, range(10), 2))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        versions(spark, range(10), 2)
    )


def test_explicit_version_is_applied_only_once(spark, table):
    table.upsert(versions(spark, range(2), 1), version=4)
    table.upsert(versions(spark, range(9), 7), version=4)
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
    with pytest.raises(FileExistsError):
        table.create(versions(spark, range(2), 0))
