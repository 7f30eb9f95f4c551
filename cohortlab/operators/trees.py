"""Random forests and gradient-boosted trees, trained with MLlib or, for large tables, on binned blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.codes import VectorLayout
from cohortlab.functions.columns import array_literal
from cohortlab.operators.binned_boosting import BinnedBoostingClassifier
from cohortlab.operators.binned_forest import BinnedForestClassifier
from cohortlab.operators.bins import (
    MAX_BINS,
    sample_for_thresholds,
    compute_rank_thresholds,
)
from cohortlab.operators.training import KEY, PROBABILITY, Examples
from cohortlab.runtime.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from cohortlab.runtime.partitions import (
    MAX_MLLIB_ROWS,
    MAX_VECTORS_PER_TASK,
    num_vector_partitions,
)
from cohortlab.runtime.workspace import materialize
from cohortlab.schema import DEFAULT_SEED, TARGET, WEIGHT

TreeModel = GBTClassificationModel | RandomForestClassificationModel
MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (GBTClassificationModel, RandomForestClassificationModel)
}

TREE_INPUT = "_tree_input"
TREES_PER_FIT = 40

# Target number of tasks per core, which limits how many sub-forests are trained concurrently.
FOREST_TASKS_PER_CORE = 2

_SHARED_PARAMETERS = {
    "featuresCol": TREE_INPUT,
    "labelCol": TARGET,
    "weightCol": WEIGHT,
    "maxBins": MAX_BINS,
}

# Candidate split thresholds per numeric feature. An empty sequence allows splits at any value.
Thresholds = Sequence[Sequence[float]]


def _find_thresholds(training_set: Examples) -> Thresholds:
    """Compute candidate split thresholds for features with more distinct values than MLlib has bins."""
    return [
        compute_rank_thresholds(values)
        for values in sample_for_thresholds(
            training_set, training_set.layout.blocks()[0]
        )
    ]


def _tree_input(layout: VectorLayout, thresholds: Thresholds) -> Column:
    """Build the feature vector, replacing each numeric feature that has thresholds with its bin index.

    The bin index is the number of thresholds the value exceeds, found by binary search.
    """
    strides = array_literal(
        [MAX_BINS >> shift for shift in range(1, MAX_BINS.bit_length())], "int"
    )

    def bucketize(value: Column, bin_edges: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(bin_edges, index + stride - 1) < value, index + stride
            ).otherwise(index)

        return F.when(F.size(bin_edges) == 0, value).otherwise(
            F.aggregate(strides, F.lit(0), advance)
        )

    numeric_features = F.zip_with(
        layout.blocks()[0], array_literal(thresholds, "array<double>"), bucketize
    )
    return array_to_vector(layout.vector(numeric_features))


def _build_training_table(
    training_set: Examples, thresholds: Thresholds, num_partitions: int
) -> DataFrame:
    """Convert the training set to sparse MLlib vectors, partition and sort by key, and checkpoint the result.

    MLlib generates random numbers per partition, so fixed partitioning gives the same trees on any cluster.
    The checkpoint truncates the lineage, which MLlib would otherwise ship with each of its thousands of stages.
    """
    # Declaring the vector size and class count avoids scans and yields two probabilities even if a class is absent.
    features_metadata = {"ml_attr": {"num_attrs": training_set.layout.width}}
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    dense_df = training_set.frame.select(
        KEY,
        _tree_input(training_set.layout, thresholds).alias(
            "dense", metadata=features_metadata
        ),
        F.col(TARGET).cast("double").alias(TARGET, metadata=label_metadata),
        WEIGHT,
    )
    sparse_df = (
        VectorAssembler(inputCols=["dense"], outputCol=TREE_INPUT)
        .transform(dense_df)
        .drop("dense")
    )
    return materialize(
        sparse_df.repartition(num_partitions, KEY).sortWithinPartitions(KEY).drop(KEY)
    )


@dataclass(frozen=True)
class TreeClassifier:
    """A classifier that averages one or more MLlib ensembles, weighted by tree count."""

    parts: Sequence[TreeModel]
    thresholds: Thresholds

    @property
    def _sizes(self) -> list[int]:
        return [model.getNumTrees for model in self.parts]

    @property
    def importances(self) -> list[float]:
        model_importances = [model.featureImportances.toArray() for model in self.parts]
        return np.average(model_importances, axis=0, weights=self._sizes).tolist()

    def score(self, encoded_df: DataFrame, layout: VectorLayout) -> DataFrame:
        scored = encoded_df.withColumn(TREE_INPUT, _tree_input(layout, self.thresholds))
        outputs = [f"_part_{index}" for index in range(len(self.parts))]
        for model, output in zip(self.parts, outputs, strict=True):
            scored = (
                model.setRawPredictionCol("")
                .setPredictionCol("")
                .setProbabilityCol(output)
                .transform(scored)
            )
        votes = sum(
            vector_to_array(F.col(output))[1] * size
            for output, size in zip(outputs, self._sizes, strict=True)
        )
        return scored.withColumn(PROBABILITY, votes / sum(self._sizes)).drop(
            TREE_INPUT, *outputs
        )

    def save(self, path: str) -> dict:
        for index, model in enumerate(self.parts):
            model.write().overwrite().save(f"{path}/trees_{index}")
        return {
            "parts": [type(model).__name__ for model in self.parts],
            "thresholds": self.thresholds,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, parameters: dict) -> TreeClassifier:
        models = [
            MODEL_TYPES[model_type].read().session(spark).load(f"{path}/trees_{index}")
            for index, model_type in enumerate(parameters["parts"])
        ]
        return cls(models, parameters["thresholds"])


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees stop splitting only at ``max_depth`` or at a pure leaf.

    Tree size therefore grows with the data. For smaller trees, set ``rows_per_tree`` to limit each tree's
    bootstrap sample of labeled records. It defaults to the size of the training set.
    """

    trees: int = 300
    max_depth: int = 20
    rows_per_tree: int | None = None
    seed: int = DEFAULT_SEED
    balanced: bool = True
    name: str = "Random Forest"

    def fit(self, training_set: Examples) -> TreeClassifier | BinnedForestClassifier:
        subsampling_rate = min(
            1.0, (self.rows_per_tree or training_set.rows) / training_set.rows
        )
        if training_set.rows > MAX_MLLIB_ROWS:
            return BinnedForestClassifier.fit(
                training_set, self.trees, self.max_depth, subsampling_rate, self.seed
            )
        return self._fit_in_mllib(training_set, subsampling_rate)

    def _fit_in_mllib(
        self, training_set: Examples, subsampling_rate: float
    ) -> TreeClassifier:
        """Train independent sub-forests concurrently, each sampling from the full training set.

        MLlib prepares each tree level on a single thread, so concurrent fits keep executors from idling.
        Each task sends histograms for all active nodes, so a fit uses as few partitions as memory allows.
        Each fit also caches its own copy of the data, so concurrency is capped at what saturates the cores.
        """
        num_fits = math.ceil(self.trees / TREES_PER_FIT)
        thresholds = _find_thresholds(training_set)
        num_partitions = math.ceil(training_set.rows / MAX_VECTORS_PER_TASK)
        df = _build_training_table(training_set, thresholds, num_partitions)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        concurrency = min(
            math.ceil(FOREST_TASKS_PER_CORE * num_cores / num_partitions),
            MAX_CONCURRENT_JOBS,
        )

        def fit_forest(index: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                numTrees=len(range(index, self.trees, num_fits)),
                maxDepth=self.max_depth,
                subsamplingRate=subsampling_rate,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so space the seeds far apart to avoid overlap.
                seed=self.seed + (index << 32),
                **_SHARED_PARAMETERS,
            ).fit(df)

        return TreeClassifier(
            map_concurrently(df.sparkSession, fit_forest, range(num_fits), concurrency),
            thresholds,
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with logistic loss, one tree per boosting step."""

    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = DEFAULT_SEED
    balanced: bool = False
    name: str = "Gradient Boosting"

    def fit(self, training_set: Examples) -> TreeClassifier | BinnedBoostingClassifier:
        if training_set.rows > MAX_MLLIB_ROWS:
            return BinnedBoostingClassifier.fit(
                training_set,
                self.trees,
                self.max_depth,
                self.learning_rate,
                self.subsample,
                self.seed,
            )
        thresholds = _find_thresholds(training_set)
        model = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            seed=self.seed,
            **_SHARED_PARAMETERS,
        ).fit(
            _build_training_table(
                training_set, thresholds, num_vector_partitions(training_set.rows)
            )
        )
        return TreeClassifier([model], thresholds)
