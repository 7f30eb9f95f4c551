import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlab.llm import queries, queries_sql
from cohortlab.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from cohortlab.runtime.bounded import create_local_dataframe
from tests.llm.support import run_sql
from tests.support import assert_same_table, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def test_report_matches_sql(spark, small_dir):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, small_dir, "embeddings")
    assert_same_table(queries.nearest_embeddings(spark, small_dir), expected)


def test_full_recall_across_blocks_with_ties_and_edge_case_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(600, 8)) * 10.0 ** rng.integers(-3, 2, (600, 8))
    ).tolist()
    vectors[::3] = [[30.0] * 8] * 200
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("inf")] * 8,
        [1.0, 2.0],
        [3e38] * 8,
    ]
    vectors[20:180:20] = vectors[21:181:20] = edge_cases
    table = pa.table(
        {
            "vec_id": range(-100, 500),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    df = spark.createDataFrame(table).withColumns(
        {name: F.lit("mine") for name in ("score", "dimensions", "rank")}
    )
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, values_per_block=500
    )
    assert_same_table(
        result_df, run_sql(queries_sql.NEAREST_EMBEDDINGS, str(tmp_path), "embeddings")
    )


def test_handles_duplicate_ids_null_ids_and_few_candidates(spark):
    df = create_local_dataframe(
        spark,
        [(1, [1.0]), (1, [1.0]), (2, [-2.0]), (2, [5.0]), (None, [9.0])],
        VECTOR_SCHEMA,
    )
    assert collect_sorted_rows(find_nearest_neighbours(df, df)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = create_local_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA)
    empty_df = create_local_dataframe(spark, [], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(vectors_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    )


def test_bounds_contain_exact_scores_and_prune_most_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    lower, upper = QuantisedVectors.of(vectors[:50]).bounds(
        QuantisedVectors.of(vectors)
    )
    exact_scores = vectors[:50] @ vectors.T
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    assert np.mean(upper >= np.sort(lower, axis=1)[:, -20, None]) < 0.03
