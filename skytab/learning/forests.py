"""Decision trees and random forests, trained with MLlib unless a forest's bootstrap samples are too large to cache."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.catalog import SEED
from skytab.learning.bagging import fit_bagged_trees
from skytab.learning.data import FitSpec, Hyperparameters, TrainingData
from skytab.learning.model import Model
from skytab.runtime import MAX_CONCURRENT_JOBS, map_concurrently

_MIN_ROWS_PER_TASK = 100_000
_CACHED_BYTES_PER_CORE = 384 << 20
_CACHED_BYTES_PER_FOREST = 128 << 20
_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "probabilityCol": "_shares",
    "rawPredictionCol": "",
    "predictionCol": "",
}


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted MLlib tree or forest, wrapped in a one-stage pipeline so it can be loaded without knowing its type."""

    pipeline: PipelineModel

    def _score(self, df: DataFrame, model) -> DataFrame:
        scored_df = model.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        return scored_df.withColumn("probability", vector_to_array("_shares")).drop(
            "_vector", "_shares"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return self._score(df, self.pipeline)

    def importances(self) -> np.ndarray:
        return self.pipeline.stages[0].featureImportances.toArray()


@dataclass(frozen=True)
class SingleTreeModel(ForestModel):
    def explain(self, df: DataFrame) -> DataFrame:
        """Score the rows and add a `leaf` column with each row's leaf index."""
        scored_df = self._score(df, self.pipeline.stages[0].copy().setLeafCol("leaf"))
        return scored_df.withColumn("leaf", F.expr("bigint(leaf)"))

    def rules(self, features: Sequence[str], classes: Sequence[str]) -> str:
        """Format the tree as nested, human-readable decision rules."""
        _, conditions = self.pipeline.stages[0].toDebugString.split("\n", 1)
        named_conditions = re.sub(
            r"feature (\d+)", lambda match: features[int(match[1])], conditions
        )
        return re.sub(
            r"Predict: (\d+)\.0", lambda match: classes[int(match[1])], named_conditions
        )


def _tree_parameters(params: Hyperparameters) -> dict:
    return {
        **_COLUMN_PARAMS,
        "maxDepth": params["max_depth"],
        "minInstancesPerNode": params["min_leaf_rows"],
        "impurity": params["impurity"],
        "maxBins": params["bins"],
        "seed": SEED,
    }


def _estimate_cache_bytes(data: TrainingData, spec: FitSpec) -> int:
    """Estimate MLlib's training cache size: per row, object overhead plus one integer per feature and per tree."""
    return data.size(spec.parts) * (
        128 + 4 * (data.width + spec.setting.get("trees", 1))
    )


def _fit_pipelines(
    data: TrainingData, specs: Sequence[FitSpec], make_estimator
) -> list[PipelineModel]:
    # Label metadata makes every model output all class probabilities, even if its training set lacks a class.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(data.classes)}}
    label = F.col("label").cast("double").alias("label", metadata=label_metadata)
    num_cores = data.spark.sparkContext.defaultParallelism

    def fit_pipeline(spec: FitSpec) -> PipelineModel:
        # Each partition shuffles statistics for every node, so use fewer partitions when fits share the cores.
        num_partitions = max(
            2,
            math.ceil(num_cores / len(specs)),
            data.size(spec.parts) // _MIN_ROWS_PER_TASK,
        )
        train_df = (
            data.rows_in(spec.parts)
            .coalesce(num_partitions)
            .select(label, array_to_vector("features").alias("_vector"))
        )
        return PipelineModel([make_estimator(spec.setting).fit(train_df)])

    # Limit concurrency so the training caches fit in memory together instead of evicting each other to disk.
    max_concurrency = (
        num_cores
        * _CACHED_BYTES_PER_CORE
        // max(_estimate_cache_bytes(data, spec) for spec in specs)
    )
    return map_concurrently(
        data.spark,
        fit_pipeline,
        specs,
        min(max(1, max_concurrency), MAX_CONCURRENT_JOBS),
    )


def fit_decision_tree(
    data: TrainingData, specs: Sequence[FitSpec]
) -> list[SingleTreeModel]:
    pipelines = _fit_pipelines(
        data, specs, lambda params: DecisionTreeClassifier(**_tree_parameters(params))
    )
    return [SingleTreeModel(pipeline) for pipeline in pipelines]


def fit_random_forest(data: TrainingData, specs: Sequence[FitSpec]) -> list[Model]:
    """Fit one random forest per spec.

    MLlib caches each row's weight and node ID for every tree, so large forests fall back to
    `fit_bagged_trees`, which regenerates the bootstrap samples instead of caching them.
    """
    if any(
        _estimate_cache_bytes(data, spec) > _CACHED_BYTES_PER_FOREST for spec in specs
    ):
        return fit_bagged_trees(data, specs)

    def make_estimator(params: Hyperparameters) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=params["trees"],
            featureSubsetStrategy=params["split_features"],
            cacheNodeIds=True,
            **_tree_parameters(params),
        )

    return [
        ForestModel(pipeline)
        for pipeline in _fit_pipelines(data, specs, make_estimator)
    ]
