"""Segmentation queries on the persons table: k-means clusters, predefined profiles and marketing segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.vectors import squared_length
from cohortlab.operators import (
    explore,
    kmeans,
    score_log,
    segment_model,
    segments,
    silhouette,
)
from cohortlab.operators.kmeans import POINT
from cohortlab.operators.numeric import fit_z_score_columns
from cohortlab.operators.relational import deduplicate_messages
from cohortlab.operators.segment_model import (
    CANDIDATE_COUNTS,
    SEGMENT_COUNT,
    SegmentModel,
    Space,
)
from cohortlab.operators.target import classed, with_income_label
from cohortlab.operators.target_profiles import TargetProfiles
from cohortlab.runtime.partitions import repartition_small_scan
from cohortlab.runtime.workspace import materialize, new_scratch_path
from cohortlab.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SURVEY_ROLES,
    TARGET,
    FeatureRoles,
)
from cohortlab.sources.artifacts import write_table, write_tables
from cohortlab.sources.tables import read_table

KEY = "person_id"
SEGMENT_ID = "segment_id"


def _read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_income_label(read_table(spark, data_dir, "persons"))


def _read_segment_members(
    spark: SparkSession, data_dir: str, persons: DataFrame | None = None
) -> DataFrame:
    """Join ``persons`` (the persons table by default) to the marketing segment memberships."""
    persons = _read_persons(spark, data_dir) if persons is None else persons
    return segments.join_memberships(
        persons, read_table(spark, data_dir, "segment_members"), KEY, SEGMENT_ID
    )


def _read_target_profiles(spark: SparkSession, data_dir: str) -> TargetProfiles:
    return TargetProfiles.from_table(
        read_table(spark, data_dir, "segment_centers"), len(NUMERIC_FEATURES)
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance per component for a PCA retaining 95% of the preprocessed data's variance."""
    return Space.fit(_read_persons(spark, data_dir), KEY).components.explained_variance(
        spark
    )


def pca_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each person's first two PCA coordinates and write the full projection to ``coordinates``."""
    _, points = Space.fit_and_place(_read_persons(spark, data_dir), KEY)
    return write_table(
        points, f"{output_dir or new_scratch_path(spark, 'projection')}/coordinates"
    ).select(
        KEY,
        F.size(POINT).alias("components"),
        *segments.first_two_components(),
        squared_length(POINT).alias("squared_length"),
    )


def kmeans_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each person to one of four k-means segments and write the ``centers`` and ``sizes`` tables."""
    space, encoded = Space.fit_and_encode(_read_persons(spark, data_dir), KEY)
    clusterings = space.cluster(encoded, KEY, [SEGMENT_COUNT])
    assignments = materialize(
        kmeans.assign(space.locate(encoded), clusterings[SEGMENT_COUNT].centers).drop(
            POINT
        )
    )
    tables = {
        "centers": segment_model.center_table(spark, clusterings),
        "sizes": lambda: segments.sizes(assignments, "segment"),
    }
    write_tables(spark, tables, output_dir or new_scratch_path(spark, "segments"))
    return assignments


def segment_count_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute inertia and silhouette for k = 2 to 10 to help select k, and write each candidate's ``centers``."""
    space, encoded = Space.fit_and_encode(_read_persons(spark, data_dir), KEY)
    points = space.locate(encoded)
    clusterings = space.cluster(encoded, KEY, CANDIDATE_COUNTS)
    write_table(
        segment_model.center_table(spark, clusterings),
        f"{output_dir or new_scratch_path(spark, 'sweep')}/centers",
    )
    return segment_model.compare_segment_counts(
        points, KEY, clusterings
    ).withColumnRenamed("records", "persons")


def segment_new_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster persons into four segments, save the ``model``, and reload it to assign segments to arrivals."""
    model_path = f"{output_dir or new_scratch_path(spark, 'segments')}/model"
    space, encoded = Space.fit_and_encode(_read_persons(spark, data_dir), KEY)
    centers = space.cluster(encoded, KEY, [SEGMENT_COUNT])[SEGMENT_COUNT].centers
    SegmentModel(space, centers).save(model_path)

    arrivals = deduplicate_messages(
        read_table(spark, data_dir, "arrivals"), "arrival_id", FEATURES
    )
    person_segments = kmeans.assign(space.locate(encoded), centers).select(
        F.lit("persons"), KEY, "segment"
    )
    arrival_segments = (
        SegmentModel.load(spark, model_path)
        .assign(arrivals)
        .select(F.lit("arrivals"), "arrival_id", "segment")
    )
    return person_segments.union(arrival_segments).toDF(
        "origin", "record_id", "segment"
    )


def assign_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to the nearest predefined profile using standardized numeric features."""
    persons = _read_persons(spark, data_dir)
    return _read_target_profiles(spark, data_dir).assign(
        persons, fit_z_score_columns(persons, NUMERIC_FEATURES), [KEY]
    )


def refine_segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on persons, initialized from the predefined profiles, and return the refined centers."""
    persons = _read_persons(spark, data_dir)
    refined = _read_target_profiles(spark, data_dir).refine(
        repartition_small_scan(persons, KEY),
        fit_z_score_columns(persons, NUMERIC_FEATURES),
    )
    return refined.withColumnsRenamed({"records": "persons", "iterations": "rounds"})


def segment_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each segment's members and high earners on a 2D PCA grid, for scatter plots at any data size."""
    _, points = Space.fit_and_place(
        _read_persons(spark, data_dir), KEY, keep=[TARGET], leading=2
    )
    return segments.count_by_grid_cell(
        _read_segment_members(spark, data_dir, segments.assign_grid_cells(points)),
        SEGMENT_ID,
    )


def segment_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first two PCA coordinates, segment and income label for scatter plots."""
    _, points = Space.fit_and_place(
        _read_persons(spark, data_dir), KEY, keep=[TARGET], leading=2
    )
    return _read_segment_members(spark, data_dir, points).select(
        KEY, SEGMENT_ID, *segments.first_two_components(), TARGET
    )


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's centroid and within-cluster sum of squares on standardized numeric features."""
    z_score_cols = fit_z_score_columns(_read_persons(spark, data_dir), NUMERIC_FEATURES)
    return segments.inertia(
        _read_segment_members(spark, data_dir), SEGMENT_ID, z_score_cols
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the segments on standardized numeric features."""
    z_score_cols = fit_z_score_columns(_read_persons(spark, data_dir), NUMERIC_FEATURES)
    return silhouette.silhouette_of_groups(
        _read_segment_members(spark, data_dir), KEY, SEGMENT_ID, z_score_cols
    )


def segment_income_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, population share and income distribution of each segment."""
    return segments.compute_income_distribution(
        _read_segment_members(spark, data_dir), SEGMENT_ID
    )


def segment_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric feature means per segment. Charted features are also min-max scaled across segments."""
    return segments.compute_numeric_means(
        _read_segment_members(spark, data_dir), SEGMENT_ID, NUMERIC_FEATURES
    )


def segment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each of the first ten categorical features per segment."""
    return segments.compute_modes(
        _read_segment_members(spark, data_dir),
        SEGMENT_ID,
        CATEGORICAL_FEATURES[: segments.MODE_FEATURES],
    )


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment's labeled members and recommend a marketing tier based on income."""
    recommendations = segments.build_recommendations(
        classed(_read_segment_members(spark, data_dir)), SEGMENT_ID, SURVEY_ROLES
    )
    profile_cols = [
        name for name in recommendations.columns if name.startswith(("top_", "mean_"))
    ]
    return recommendations.select(
        SEGMENT_ID, "size", "population_pct", "high_income_pct", "tier", *profile_cols
    )


def segment_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin age histogram for each segment over that segment's age range."""
    histograms = explore.histograms(
        _read_segment_members(spark, data_dir), ["age"], SEGMENT_ID, segments.AGE_BINS
    )
    return histograms.drop("column_name").withColumnRenamed("n", "members")


def district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sampling district and assign a marketing tier using the same rules as for segments."""
    roles = FeatureRoles(
        numeric=("age", "wage_per_hour"),
        categorical=("education", "major_occupation_code"),
    )
    districts = segments.profile_groups(
        _read_persons(spark, data_dir).filter(F.isnotnull("district_id")),
        "district_id",
        roles,
    )
    return districts.select(
        "district_id",
        F.col("size").alias("persons"),
        "classed",
        "high_income_pct",
        "tier",
        *(f"mean_{name}" for name in roles.numeric),
        *(
            F.ifnull(f"top_{name}", F.lit(segments.MODE_PLACEHOLDER)).alias(
                f"top_{name}"
            )
            for name in roles.categorical
        ),
    )


def top_prospects_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build campaign lists of the 100 highest-scoring prospects per model and segment."""
    return score_log.top_prospects(
        read_table(spark, data_dir, "score_log"),
        _read_segment_members(spark, data_dir),
        SEGMENT_ID,
    )
