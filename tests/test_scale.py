"""Tests for the properties that jobs need to scale to a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.frequency import ValueFrequencies
from cohortlab.operators.relational import find_hot_keys, salted_join
from cohortlab.queries import catalog
from cohortlab.runtime.bounded import collect_at_most
from cohortlab.runtime.partitions import (
    saturates_cluster,
    repartition_small_scan,
    num_vector_partitions,
)
from cohortlab.runtime.session import apply_default_settings
from cohortlab.runtime.workspace import new_scratch_path, get_shared_dir
from cohortlab.sources.tables import TABLE_SCHEMAS, read_table
from cohortlab.streaming import feeds
from tests.support import get_physical_plan, settings, collect_sorted_rows, write_rows

QUERIES = catalog()


def test_salted_join_balances_skewed_key_across_partitions(spark):
    facts_df = spark.range(90_000).selectExpr(
        "id as fact", "if(id % 3 = 0, 7, id) as key"
    )
    lookup_df = spark.range(0, 90_000).selectExpr("id as key", "id % 2 as detail")
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        joined_df = salted_join(
            facts_df, lookup_df, "key", find_hot_keys(facts_df, "key"), spread_by="fact"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key")
        )
    assert max(partition_sizes) < 1.6 * sum(partition_sizes) / 8


def test_hot_key_threshold_depends_on_shuffle_partitions(spark):
    facts_df = spark.range(100_000).selectExpr("if(id % 200 = 0, 7, -id) as key")
    assert find_hot_keys(facts_df, "key") == {}
    with settings(spark, shuffle_partitions="1000"):
        assert find_hot_keys(facts_df, "key") == {7: 20}


def attach_read_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_input_is_scanned_once_when_frequencies_exceed_broadcast_limit(spark):
    df = spark.range(2000).selectExpr("id", "if(id % 3 = 0, 'hot', string(id)) as a")
    frequencies, (instrumented_df, rows_read) = ValueFrequencies.learn(
        df, ["a"], broadcast_bytes=1000
    ), attach_read_counter(df)
    assert list(frequencies.oversized) == ["a"]
    assert (
        len(frequencies.look_up(instrumented_df, {"a": "share"}).collect())
        == rows_read.value
        == 2000
    )


@pytest.mark.parametrize("name", ["approx_distinct_counts", "approx_numeric_quartiles"])
def test_sketches_are_not_merged_in_single_partition(spark, small_dir, name):
    assert "SinglePartition" not in get_physical_plan(QUERIES[name](spark, small_dir))


def test_stream_replays_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_rows(
        tmp_path / "log" / "a.parquet",
        "score_log",
        [{"score_id": min(n, 99)} for n in range(30_000)],
    )
    log_df = feeds.read_parquet_stream(
        spark, str(tmp_path / "log"), TABLE_SCHEMAS["score_log"]
    )
    deduplicated_df = feeds.deduplicate_stream(log_df, "score_id")
    query = feeds.start(
        deduplicated_df.writeStream.format("noop"), str(tmp_path), interval=None
    )
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == 100
        and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_records",
        "stratified_folds",
        "standardize_numeric",
        "one_hot_encode",
        "assign_nearest_center",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(QUERIES[name](spark, small_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with settings(spark, maxMetadataStringLength="1000"):
        plan = get_physical_plan(QUERIES["confusion_matrix"](spark, small_dir))
    assert "ReadSchema: struct<person_id:bigint,label:string>" in plan
    assert "GreaterThanOrEqual(score,0.0), LessThanOrEqual(score,1.0)" in plan


def test_rankings_apply_partial_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["top_prospects_per_segment"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*100, Partial", plan)


def test_only_inputs_with_too_few_splits_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(0, 100, 1, 2 * cores), "id")
    )
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )


def test_training_partition_count_scales_with_row_count():
    assert [num_vector_partitions(num_rows) for num_rows in (0, 10**10)] == [1, 40_000]


def test_folds_run_concurrently_until_binned_records_saturate_cluster():
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert [
        saturates_cluster(fake_spark, num_rows)
        for num_rows in (10_000, 1_000_000, 10_000_000)
    ] == [False, False, True]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_defaults_do_not_override_user_settings(spark):
    apply_default_settings(spark, {"spark.sql.shuffle.partitions": "3"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "terms")) == 3
    with pytest.raises(ValueError, match="at most 3 terms"):
        collect_at_most(spark.range(4), 3, "terms")
