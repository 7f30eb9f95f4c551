from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.codes import CODES_COLUMN
from cohortlab.operators.frequency import ValueFrequencies
from cohortlab.operators.preparation import FeaturePreprocessor, impute
from cohortlab.queries import features
from cohortlab.schema import FEATURES, FeatureRoles
from cohortlab.sources.tables import read_table
from tests.brute_force import collect_matrix_by_key
from tests.support import collect_sorted_rows


def collect_arrival_vectors(spark, data_dir, preprocessor):
    arrivals_df = read_table(spark, data_dir, "arrivals")
    return collect_sorted_rows(
        preprocessor.transform(arrivals_df).select("arrival_id", "features", "unseen")
    )


def test_reloaded_preprocessor_produces_same_vectors(spark, awkward_dir, tmp_path):
    features.fit_feature_dictionary(spark, awkward_dir, str(tmp_path))
    reloaded = FeaturePreprocessor.load(spark, str(tmp_path / "preparation"))
    fitted = FeaturePreprocessor.fit(read_table(spark, awkward_dir, "persons"))
    assert reloaded.features == fitted.features
    assert collect_arrival_vectors(
        spark, awkward_dir, reloaded
    ) == collect_arrival_vectors(spark, awkward_dir, fitted)


def test_frequency_encoding_matches_with_and_without_broadcast(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', concat('rare ', id % 701)) as a",
        "if(id % 5 > 0, repeat('long and hot', 30), concat('rare ', id)) as b",
        "if(id % 7 = 0, null, string(id % 4)) as c",
    )
    output_columns = {"a": "share_a", "b": "share_b", "c": "share_c"}
    train_df = df.filter("id < 2000")
    broadcast_freqs = ValueFrequencies.learn(train_df, [*output_columns])
    joined_freqs = ValueFrequencies.learn(
        train_df, [*output_columns], broadcast_bytes=1000
    )
    assert (list(broadcast_freqs.oversized), list(joined_freqs.oversized)) == (
        [],
        ["a", "b"],
    )
    assert collect_sorted_rows(
        joined_freqs.look_up(df, output_columns)
    ) == collect_sorted_rows(broadcast_freqs.look_up(df, output_columns))


def test_rare_categories_share_indicator_and_unseen_encode_as_zeros(spark):
    train_df = spark.createDataFrame([(value,) for value in "cccbbad"], "kind string")
    preprocessor = FeaturePreprocessor.fit(
        train_df, FeatureRoles(categorical=("kind",), max_indicators=3)
    )
    assert [feature.feature_name for feature in preprocessor.features] == [
        "kind_b",
        "kind_c",
        "kind_infrequent",
    ]
    test_df = spark.createDataFrame(
        [("a",), (" b",), ("d",), ("?",), ("z",)], "kind string"
    )
    assert {
        row.kind: (row.features, row.unseen)
        for row in preprocessor.transform(test_df).collect()
    } == {
        "a": ([0, 0, 1], 0),
        " b": ([1, 0, 0], 0),
        "d": ([0, 0, 1], 0),
        "?": ([0, 1, 0], 0),
        "z": ([0, 0, 0], 1),
    }


def test_options_control_column_encoding(spark, small_dir, tmp_path):
    dropped = set(FEATURES) - {"age", "education", "country_of_birth_self"}
    vectors_df = features.prepare_with_options(
        spark, small_dir, str(tmp_path), dropped, 25, 4
    )
    expected_encodings = [
        ("age", "numeric", 1),
        ("country_of_birth_self", "frequency", 1),
        ("education", "one_hot", 4),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "column_kinds")))
        == expected_encodings
    )
    assert collect_sorted_rows(
        vectors_df.select("origin", F.size("features")).distinct()
    ) == [("arrivals", 6), ("persons", 6)]
    with pytest.raises(ValueError, match="no features"):
        features.prepare_with_options(spark, small_dir, dropped=["shoe_size"])


def test_long_categories_with_common_prefix_are_encoded_separately(spark):
    train_df = spark.createDataFrame(
        [("x" * 70_000 + suffix,) for suffix in "ab"], "kind string"
    )
    encoded_df = FeaturePreprocessor.fit(
        train_df, FeatureRoles(categorical=("kind",))
    ).transform(train_df)
    assert {row.kind[-1]: row.features for row in encoded_df.collect()} == {
        "a": [1, 0],
        "b": [0, 1],
    }


def test_codes_expand_to_same_vectors_in_spark_and_numpy(spark, awkward_dir):
    preprocessor = FeaturePreprocessor.fit(read_table(spark, awkward_dir, "persons"))
    encoded_df = preprocessor.encode(read_table(spark, awkward_dir, "arrivals"))
    codes, vectors = zip(
        *encoded_df.select(CODES_COLUMN, preprocessor.layout.vector()).collect(),
        strict=True,
    )
    assert preprocessor.layout.expand(np.array(codes)).tolist() == list(vectors)


def test_imputation_is_idempotent(spark, awkward_dir):
    imputed_df = (
        features.impute_missing_values(spark, awkward_dir)
        .select("person_id", *FEATURES)
        .checkpoint()
    )
    assert collect_sorted_rows(impute(imputed_df)) == collect_sorted_rows(
        imputed_df.withColumn("cells_filled", F.lit(0))
    )


def test_indicator_table_maps_one_hot_positions_to_categories(
    spark, awkward_dir, tmp_path
):
    encoded_row = (
        features.one_hot_encode(spark, awkward_dir, str(tmp_path))
        .filter("person_id = 2")
        .first()
    )
    category_by_position = {
        row.position: row[1:]
        for row in spark.read.parquet(str(tmp_path / "indicators")).collect()
    }
    assert sorted(category_by_position) == list(range(encoded_row.width))
    assert {("sex", "Woman"), ("education", "level 2")} <= {
        category_by_position[position] for position in encoded_row.hot_positions
    }
