from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from cohortlab.operators.matrix import RowMatrix
from cohortlab.operators.target import with_income_label
from cohortlab.queries import features, segmentation
from cohortlab.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import CENTERS
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    write_data_dir,
)


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def vectors(spark, data_dir) -> np.ndarray:
    return brute_force.collect_matrix_by_key(
        features.feature_matrix(spark, data_dir), "person_id", "features"
    )


@pytest.fixture(scope="module")
def coordinates(vectors) -> np.ndarray:
    return brute_force.principal_coordinates(vectors)[0]


def get_standardized_features(spark, data_dir):
    return (
        features.standardize_numeric(spark, data_dir)
        .toPandas()
        .set_index("person_id")
        .sort_index()
    )


def make_points_df(spark, points, segments=None):
    segments = [0] * len(points) if segments is None else segments
    rows = [
        (n, list(map(float, point)), [int(segments[n])])
        for n, point in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "id bigint, point array<double>, segments array<bigint>"
    )


def test_row_matrix_tree_aggregates_partial_sums(spark):
    df = spark.range(0, 100, 1, 20).selectExpr("array(double(id), 1d) as row")
    assert RowMatrix(df, fan_in=3).sum(
        lambda batch: batch.sum(axis=0), (2,)
    ).tolist() == [4950, 100]


def test_explained_variance_matches_svd(spark, data_dir, vectors, coordinates):
    variances = brute_force.principal_coordinates(vectors)[1]
    actual = (
        segmentation.pca_explained_variance(spark, data_dir)
        .toPandas()
        .sort_values("component")
    )
    assert actual.variance.to_numpy() == pytest.approx(
        variances[: coordinates.shape[1]]
    )
    assert actual.ratio.to_numpy() == pytest.approx(
        actual.variance.to_numpy() / variances.sum()
    )
    assert actual.cumulative.iloc[-2] <= 0.95 < actual.cumulative.iloc[-1]


def test_pca_projection_is_centered_sign_normalized_and_written(
    spark, data_dir, coordinates, tmp_path
):
    actual = (
        segmentation.pca_projection(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("person_id")
    )
    saved_coordinates = brute_force.collect_matrix_by_key(
        spark.read.parquet(str(tmp_path / "coordinates")), "person_id", "point"
    )
    np.testing.assert_allclose(saved_coordinates, coordinates, atol=1e-7)
    np.testing.assert_allclose(actual[["pc1", "pc2"]], coordinates[:, :2], atol=1e-9)
    np.testing.assert_allclose(actual.squared_length, (coordinates**2).sum(axis=1))


def test_scatter_grid_counts_members_per_cell(spark, data_dir, coordinates):
    points_2d = coordinates[:, :2]
    cells = np.minimum(
        50 * (points_2d - points_2d.min(axis=0)) // np.ptp(points_2d, axis=0), 49
    )
    person_ids = sorted(row["person_id"] for row in read_rows(data_dir, "persons"))
    cell_by_person = dict(zip(person_ids, cells.tolist(), strict=True))
    segment_by_person = {
        row["person_id"]: row["segment_id"]
        for row in read_rows(data_dir, "segment_members")
    }
    expected = Counter(
        (segment_id, *cell_by_person[person_id])
        for person_id, segment_id in segment_by_person.items()
        if segment_id is not None and person_id in cell_by_person
    )
    assert {
        row[:3]: row.members
        for row in segmentation.segment_scatter_grid(spark, data_dir).collect()
    } == expected


def test_scatter_points_use_first_two_principal_components(
    spark, data_dir, coordinates
):
    persons = (
        with_income_label(read_table(spark, data_dir, "persons"))
        .select("person_id", "income_label")
        .collect()
    )
    segment_by_person = {
        row["person_id"]: row["segment_id"]
        for row in read_rows(data_dir, "segment_members")
    }
    expected = [
        (person_id, segment_by_person[person_id], *point[:2].tolist(), income_label)
        for (person_id, income_label), point in zip(
            sorted(persons), coordinates, strict=True
        )
        if segment_by_person.get(person_id) is not None
    ]
    assert_same_rows(
        collect_sorted_rows(segmentation.segment_scatter_points(spark, data_dir)),
        expected,
    )


def test_kmeans_inertia_is_close_to_best_of_ten_reference_runs(
    spark, data_dir, coordinates, tmp_path
):
    actual = (
        segmentation.kmeans_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("person_id")
    )
    segments = actual.segment.to_numpy()
    centers = np.array(
        [coordinates[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = brute_force.squared_distances(coordinates, centers)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert actual.squared_distance.sum() == pytest.approx(
        distances[range(len(segments)), segments].sum(), rel=1e-3
    )
    assert actual.squared_distance.sum() <= 1.05 * brute_force.best_inertia(
        coordinates, 4
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "sizes")).select("segment", "size").collect()
    ) == Counter(segments)


def test_sweep_metrics_match_saved_centers(spark, data_dir, coordinates, tmp_path):
    sweep = (
        segmentation.segment_count_sweep(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("k")
    )
    saved_centers = (
        spark.read.parquet(str(tmp_path / "centers")).toPandas().sort_values("segment")
    )
    assert sweep.k.tolist() == list(range(2, 11)) and set(sweep.persons) == {
        len(coordinates)
    }
    assert sweep.index[sweep.is_best].tolist() == [sweep.silhouette.idxmax()]
    for row in sweep.itertuples():
        distances = brute_force.squared_distances(
            coordinates, np.stack(saved_centers[saved_centers.k == row.k].center)
        )
        assert row.inertia == pytest.approx(distances.min(axis=1).sum(), rel=1e-3)
        assert row.inertia <= 1.1 * brute_force.best_inertia(coordinates, row.k)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(coordinates, distances.argmin(axis=1)), abs=1e-6
        )


def test_new_records_are_assigned_to_nearest_existing_segment(
    spark, data_dir, vectors, coordinates
):
    assignments = (
        segmentation.segment_new_records(spark, data_dir)
        .toPandas()
        .sort_values("record_id")
    )
    person_segments, arrival_segments = (
        assignments[assignments.origin == origin].segment.to_numpy()
        for origin in ("persons", "arrivals")
    )
    components = np.linalg.lstsq(
        vectors - vectors.mean(axis=0), coordinates, rcond=1e-9
    )[0]
    arrival_vectors = brute_force.collect_matrix_by_key(
        features.transform_new_records(spark, data_dir), "arrival_id", "features"
    )
    centers = np.array(
        [coordinates[person_segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = brute_force.squared_distances(
        (arrival_vectors - vectors.mean(axis=0)) @ components, centers
    ).argmin(axis=1)
    assert (nearest == arrival_segments).mean() >= 0.99


def test_identical_persons_have_no_components_and_one_segment(
    spark, awkward_dir, tmp_path
):
    template_row = read_rows(awkward_dir, "persons")[0]
    data_dir = write_data_dir(
        tmp_path, persons=[template_row | {"person_id": n} for n in range(7)]
    )
    assert segmentation.pca_explained_variance(spark, data_dir).count() == 0
    assert collect_sorted_rows(segmentation.kmeans_segments(spark, data_dir)) == [
        (n, 0, 0.0) for n in range(7)
    ]


def test_refined_centers_match_reference_kmeans_with_same_initialization(
    spark, data_dir
):
    initial_centers = {
        row["center_id"]: row["center"]
        for row in read_rows(data_dir, "segment_centers")
    }
    valid_ids = (
        [2, 4, 5, 7]
        if initial_centers.keys() == CENTERS.keys()
        else sorted(initial_centers)
    )
    points = get_standardized_features(spark, data_dir).to_numpy()
    centers, iterations = brute_force.lloyd(
        points, np.array([initial_centers[center_id] for center_id in valid_ids])
    )
    distances = brute_force.squared_distances(points, centers)

    actual = (
        segmentation.refine_segment_centers(spark, data_dir)
        .toPandas()
        .sort_values("center_id")
    )
    assert (actual.center_id.tolist(), set(actual.rounds)) == (valid_ids, {iterations})
    np.testing.assert_allclose(np.stack(actual.center), centers, atol=1e-9)
    nearest = distances.argmin(axis=1)
    assert (
        actual.persons.tolist()
        == np.bincount(nearest, minlength=len(valid_ids)).tolist()
    )
    np.testing.assert_allclose(
        actual.inertia, np.bincount(nearest, distances.min(axis=1), len(valid_ids))
    )


def test_silhouette_is_exact_for_small_inputs(spark, data_dir):
    points = get_standardized_features(spark, data_dir)
    rows = [
        row
        for row in read_rows(data_dir, "segment_members")
        if row["segment_id"] is not None
    ]
    segment_by_person = {
        row["person_id"]: row["segment_id"]
        for row in rows
        if row["person_id"] in points.index
    }
    exact_silhouette = brute_force.silhouette(
        points.loc[list(segment_by_person)].to_numpy(),
        np.array(list(segment_by_person.values())),
    )
    expected = (
        len(segment_by_person),
        len(set(segment_by_person.values())),
        pytest.approx(exact_silhouette, abs=1e-6),
    )
    assert collect_sorted_rows(segmentation.segment_silhouette(spark, data_dir)) == [
        expected
    ]
