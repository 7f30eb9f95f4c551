"""User-defined segment profiles: cluster centers specified in standard deviations of the numeric features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import kmeans
from cohortlab.operators.kmeans import POINT
from cohortlab.operators.matrix import RowMatrix
from cohortlab.runtime.bounded import collect_at_most, create_local_dataframe

MAX_PROFILES = 1_000


@dataclass(frozen=True)
class TargetProfiles:
    """Cluster centers keyed by ID, in ascending ID order."""

    centers: dict[int, Sequence[float]]

    @classmethod
    def from_table(cls, centers: DataFrame, num_features: int) -> TargetProfiles:
        """Read ``center_id`` and ``center``, skipping centers that are not ``num_features`` finite values."""
        rows = collect_at_most(
            centers.select("center_id", "center"), MAX_PROFILES, "segment profiles"
        )
        valid_centers = {
            center_id: center
            for center_id, center in rows
            if len(center) == num_features
            and all(x is not None and math.isfinite(x) for x in center)
        }
        return cls(dict(sorted(valid_centers.items())))

    def assign(
        self,
        records: DataFrame,
        coordinates: Sequence[Column],
        keep: Sequence[Column | str],
    ) -> DataFrame:
        """Return the ``keep`` columns with the nearest ``center_id`` and the ``squared_distance`` to it.

        Ties resolve to the smallest ID. Centers are inlined as literals, so this needs no join or Python UDF
        and supports streaming DataFrames. Both added columns are null if there are no centers.
        """
        names = [f"_x{index}" for index in range(len(coordinates))]
        points = records.select(
            *keep,
            *(
                value.alias(name)
                for value, name in zip(coordinates, names, strict=True)
            ),
        )
        distance_exprs = [
            " + ".join(
                f"pow({name} - double('{coord!r}'), 2)"
                for name, coord in zip(names, center, strict=True)
            )
            for center in self.centers.values()
        ]
        min_distance = F.array_min("_distances")
        center_ids = F.lit(list(self.centers)).cast("array<bigint>")
        nearest_id = F.try_element_at(
            center_ids, F.array_position("_distances", min_distance).cast("int")
        )
        return (
            points.withColumn(
                "_distances",
                F.array(*map(F.expr, distance_exprs)).cast("array<double>"),
            )
            .withColumns({"center_id": nearest_id, "squared_distance": min_distance})
            .drop("_distances", *names)
        )

    def refine(
        self,
        records: DataFrame,
        coordinates: Sequence[Column],
        tolerance: float = kmeans.TOLERANCE,
        max_iterations: int = kmeans.MAX_ITERATIONS,
    ) -> DataFrame:
        """Run k-means initialized with these centers, then reassign records to the fitted centers.

        Returns one row per center with its final coordinates, ``records`` count, ``inertia`` and ``iterations``.
        """
        schema = "center_id bigint, center array<double>, records bigint, inertia double, iterations int"
        if not self.centers:
            return create_local_dataframe(records.sparkSession, [], schema)
        with RowMatrix.packed(
            records.select(F.array(*coordinates).alias(POINT))
        ) as matrix:
            initial_centers = np.array(list(self.centers.values()), dtype=float)
            (result,) = kmeans.lloyd(
                kmeans.tally_of(matrix), [initial_centers], tolerance, max_iterations
            )

        new_centers = dict(zip(self.centers, result.centers.tolist(), strict=True))
        assignments = TargetProfiles(new_centers).assign(records, coordinates, keep=[])
        totals = (
            assignments.groupBy("center_id")
            .agg(F.count("*"), F.sum("squared_distance"))
            .collect()
        )
        stats = dict.fromkeys(new_centers, (0, 0.0)) | {
            center_id: metrics for center_id, *metrics in totals
        }
        rows = [
            (center_id, center, *stats[center_id], result.iterations)
            for center_id, center in new_centers.items()
        ]
        return create_local_dataframe(records.sparkSession, rows, schema)
