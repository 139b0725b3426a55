"""Queries that fit a classifier on the bands and redshift of the labelled catalog and return its predictions.

Most hold out a random 20% of each class as `test`, fit on the rest, and classify every object.
The others fit on all labelled objects and classify `new_detections`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import CLASSES, KEY, MAIN_FEATURES
from skytab.functions.expressions import all_finite, name_at
from skytab.learning.data import TrainingData
from skytab.learning.experiments import (
    TRAIN,
    classify_held_out,
    fit_classifiers,
    prepare_cv_data,
)
from skytab.learning.learners import LEARNERS
from skytab.learning.model import FitError, Model, EmptyTrainingSetError
from skytab.operators.neighbors import NeighborIndex
from skytab.operators.scaling import Scaler
from skytab.operators.splitting import select_training_objects
from skytab.plans import create_scratch_run
from skytab.runtime import (
    checkpointed,
    map_concurrently,
    scratch_path,
    create_small_table,
)
from skytab.sources.tables import read_catalog, read_table

_PREDICTION_SCHEMA = "p_galaxy double, p_qso double, p_star double, predicted string"
_NEIGHBOR_TOLERANCE = 0.5


def _fit_and_predict_holdout(
    spark: SparkSession,
    data_dir: str,
    fit_fn: Callable[[TrainingData], Model],
    *extra_fields: str,
) -> DataFrame:
    try:
        return classify_held_out(
            select_training_objects(read_catalog(spark, data_dir)), fit_fn
        )
    except EmptyTrainingSetError:
        return create_small_table(
            spark,
            [],
            ", ".join(
                [
                    "objid bigint, class string, split string",
                    _PREDICTION_SCHEMA,
                    *extra_fields,
                ]
            ),
        )


def _make_classical_trainer(name: str) -> Callable[[TrainingData], Model]:
    return lambda data: LEARNERS[name].fit(data, TRAIN)


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects with L2-regularized multinomial logistic regression."""
    return _fit_and_predict_holdout(
        spark, data_dir, _make_classical_trainer("logistic_regression")
    )


def decision_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects with a decision tree of maximum depth 10, and include each object's leaf ID."""
    return _fit_and_predict_holdout(
        spark, data_dir, _make_classical_trainer("decision_tree"), "leaf bigint"
    )


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects with a random forest of 100 trees, each fitted on a bootstrap sample."""
    return _fit_and_predict_holdout(
        spark, data_dir, _make_classical_trainer("random_forest")
    )


def extra_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects with an ensemble of 100 trees that use random split thresholds."""
    return _fit_and_predict_holdout(
        spark, data_dir, _make_classical_trainer("extra_trees")
    )


def boosted_trees_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects with 100 gradient-boosted trees of depth 3."""
    return _fit_and_predict_holdout(
        spark, data_dir, _make_classical_trainer("gradient_boosting")
    )


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects with an RBF-kernel support vector machine and return calibrated probabilities."""
    return _fit_and_predict_holdout(spark, data_dir, _make_classical_trainer("svm"))


def _read_complete_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    detections_df = read_table(spark, data_dir, "new_detections").filter(
        all_finite(MAIN_FEATURES)
    )
    return detections_df.select("detection_id", *MAIN_FEATURES).distinct()


def naive_bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify detections whose features are all finite, using Gaussian naive Bayes."""
    try:
        (classifier,) = fit_classifiers(
            select_training_objects(read_catalog(spark, data_dir)), ["naive_bayes"]
        ).values()
    except FitError:
        return create_small_table(
            spark, [], f"detection_id bigint, {_PREDICTION_SCHEMA}"
        )
    return classifier.classify(_read_complete_detections(spark, data_dir)).drop(
        *MAIN_FEATURES
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify detections whose features are all finite, using exact k-nearest neighbors (k=5)."""
    try:
        (classifier,) = fit_classifiers(
            select_training_objects(read_catalog(spark, data_dir)), ["knn"]
        ).values()
    except EmptyTrainingSetError:
        schema = f"detection_id bigint, neighbor_ids array<bigint>, max_distance double, {_PREDICTION_SCHEMA}"
        return create_small_table(spark, [], schema)
    predictions_df = classifier.classify(
        _read_complete_detections(spark, data_dir), explain=True
    ).drop(*MAIN_FEATURES)
    return predictions_df.selectExpr(
        "detection_id",
        "neighbors.id AS neighbor_ids",
        "array_max(neighbors.distance) AS max_distance",
        "* EXCEPT (detection_id, neighbors)",
    )


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest labelled neighbors for each detection whose features are all finite.

    The search prunes regions that are unlikely to contain closer neighbors.
    """
    training_df = checkpointed(select_training_objects(read_catalog(spark, data_dir)))
    scaler = Scaler.standard(training_df, MAIN_FEATURES)
    index = NeighborIndex(
        TrainingData.of(training_df, scaler).source, len(MAIN_FEATURES)
    )
    detections_df = _read_complete_detections(spark, data_dir).selectExpr(
        "detection_id", scaler.vector()
    )
    return (
        index.join(detections_df, slack=_NEIGHBOR_TOLERANCE)
        .selectExpr("detection_id", "posexplode(neighbors) AS (place, neighbor)")
        .selectExpr(
            "detection_id",
            "place + 1 AS position",
            "neighbor.id AS neighbor_id",
            f"{name_at(CLASSES, 'neighbor.label')} AS class",
            "neighbor.distance",
        )
    )
