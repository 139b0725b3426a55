"""Queries that tune, compare and inspect classifiers on the labelled catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import MAIN_FEATURES, POSITION
from skytab.learning import experiments
from skytab.learning.data import TrainingData
from skytab.learning.learners import BOOSTING_VARIANTS, LEARNERS
from skytab.learning.model import Classifier
from skytab.operators.scaling import Scaler
from skytab.operators.splitting import select_training_objects
from skytab.operators.studies import TREE_MODELS
from skytab.plans import create_scratch_run
from skytab.runtime import checkpointed, scratch_path, create_small_table
from skytab.sources.tables import read_catalog


def _read_training_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_training_objects(read_catalog(spark, data_dir))


def _load_unscaled_data(
    spark: SparkSession, data_dir: str, features: tuple[str, ...]
) -> TrainingData:
    training_df = checkpointed(
        select_training_objects(read_catalog(spark, data_dir), features)
    )
    return TrainingData.of(training_df, Scaler.identity(features))


def quick_train_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics and training times of the eight classical learners with default hyperparameters."""
    _, _, data = experiments.prepare_holdout_data(
        _read_training_objects(spark, data_dir)
    )
    with data:
        return experiments.compare_defaults(data)


def compare_boosting_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics of the boosting variants: feature subsampling, leaf limit and stronger regularization."""
    _, _, data = experiments.prepare_holdout_data(
        _read_training_objects(spark, data_dir)
    )
    with data:
        return experiments.compare_defaults(data, BOOSTING_VARIANTS)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cross-validation accuracy of four learners on the same five folds."""
    _, data = experiments.prepare_cv_data(_read_training_objects(spark, data_dir))
    with data:
        learner_names = [
            "logistic_regression",
            "naive_bayes",
            "decision_tree",
            "random_forest",
        ]
        return experiments.compare_by_cross_validation(data, learner_names)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves for logistic regression and a decision tree on 10% to 100% of the training set."""
    return experiments.learning_curves(
        _read_training_objects(spark, data_dir),
        ["logistic_regression", "decision_tree"],
    )


def resampling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class test scores across resampling strategies for balancing the training set."""
    return experiments.compare_resampling(_read_training_objects(spark, data_dir))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature importances of the bands, redshift and position across the four tree learners."""
    with _load_unscaled_data(spark, data_dir, (*MAIN_FEATURES, *POSITION)) as data:
        return experiments.compare_importances(data, TREE_MODELS)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training log loss over 100 boosting iterations."""
    with _load_unscaled_data(
        spark, data_dir, MAIN_FEATURES
    ) as data, create_scratch_run(spark, "boosting") as run:
        losses = LEARNERS["gradient_boosting"].fit(data).losses
        row_count = data.size(data.parts)
        rows = [(iteration, row_count, loss) for iteration, loss in enumerate(losses)]
        return run.write_table(
            "training_log",
            create_small_table(spark, rows, "iteration int, n bigint, log_loss double"),
        )
