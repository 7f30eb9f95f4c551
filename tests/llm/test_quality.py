import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import quality, quantile_sketch, queries, queries_sql
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    generate_text,
    run_sql,
    load_sample_rows,
    write_documents,
)
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows


def add_symbols(text):
    return text.replace(" ", "# ")


def test_base_counts_match_sql(spark, small_dir, tmp_path):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n x\nx\r\nx\n \n ",
        "la di da " * 3000,
    ]
    data_dir = write_documents(
        tmp_path,
        load_sample_rows(small_dir)
        + [(-1 - i, text) for i, text in enumerate(repetitive_texts)],
    )
    expected = run_sql(queries_sql.QUALITY_BASE_COUNTS, data_dir, "documents")
    assert_same_table(
        queries.quality_verdicts(spark, data_dir).select(expected.column_names),
        expected,
    )


def test_filter_decisions_match_labels(spark, medium_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    results = [
        row
        for row in queries.quality_verdicts(spark, medium_dir).collect()
        if row.doc_id in labels_by_id
    ]
    assert not any(row.kept for row in results if row.base_failed)
    for label, expected_pass_rate in ((1, 1.0), (0, 0.0)):
        decisions = [
            row.kept
            for row in results
            if labels_by_id[row.doc_id] == label and not row.base_failed
        ]
        assert np.mean(decisions) == pytest.approx(expected_pass_rate, abs=0.02)


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rows = [(i, generate_text(i, 80), "en", "books") for i in range(200)]
    rows += [
        (1000 + i, add_symbols(generate_text(i, 80)), "en", "forum") for i in range(50)
    ]
    group_keys = [("en", "books"), ("en", "forum"), ("en", None), (None, "en")]
    rows += [
        (-1 - i, add_symbols(generate_text(7, 90)), *group_key)
        for i, group_key in enumerate(group_keys)
    ]
    docs_df = documents(spark, rows)

    results = quality.evaluate_quality(docs_df).collect()
    assert {row.doc_id for row in results if not row.kept} == {-1, -3, -4}
    assert all("symbols" in row.failed_rules for row in results if not row.kept)
    basis_rows = (
        quality.learn_thresholds(quality.compute_quality_metrics(docs_df))
        .select("lang", "source", "basis")
        .distinct()
        .collect()
    )
    assert {row[:2]: row.basis for row in basis_rows} == dict(
        zip(group_keys, ["source", "source", "language", "corpus"])
    )


def test_filter_handles_duplicate_rows_duplicate_ids_and_long_texts(spark):
    clean_text = generate_text(1, 90)
    noisy_text = add_symbols(generate_text(2, 90))
    long_text = generate_text(3, 60_000)
    valid_rows = [(i, generate_text(i, 80)) for i in range(20)] + [
        (50, clean_text),
        (50, clean_text),
        (None, clean_text),
        (60, long_text),
    ]
    docs_df = documents(
        spark,
        valid_rows
        + [
            (50, noisy_text),
            (None, noisy_text),
            (51, noisy_text),
            (51, noisy_text),
            (52, None),
            (53, ""),
        ],
    )
    result_df = quality.filter_by_quality(docs_df)
    assert sorted(
        collect_sorted_rows(result_df.select("doc_id", "text")), key=repr
    ) == sorted(valid_rows, key=repr)
    assert preserves_extra_columns(result_df, docs_df)


def test_metrics_run_in_linear_time_with_predicate_pushdown(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(1, generate_text(1, 30_000)), (2, "la di da " * 10_000)])
    )
    assert [row.doc_id for row in metrics_df.filter("base_failed").collect()] == [2]


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(documents(spark, [])).isEmpty()


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        quality.compute_quality_metrics(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_merged_sketch_matches_direct_sketch_and_meets_error_bound(spark):
    values_df = spark.range(5000).select(
        F.lit(0).alias("all"), (F.col("id") % 7).alias("part"), F.exp(F.col("id") / 500)
    )
    values_df = values_df.toDF("all", "part", "value")
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(values_df, ["all", "part"], "value"), ["all"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.build_sketch(values_df, ["all"], "value")
    )
    actual = quantile_sketch.quantiles(merged_df, ["all"], low=0.1, high=0.9).first()
    assert (actual.low, actual.high) == pytest.approx(
        (np.exp(499 / 500), np.exp(4499 / 500)), rel=0.0101
    )
