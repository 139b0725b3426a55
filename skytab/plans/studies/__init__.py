"""Queries over the logs of previous training studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.operators import studies
from skytab.sources.tables import read_table


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best parameters from each logged hyperparameter search."""
    return studies.select_best_params(read_table(spark, data_dir, "search_trials"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's models by cross-validation score, reporting score variability and fit time."""
    trials, importances = (
        read_table(spark, data_dir, name)
        for name in ("search_trials", "importance_log")
    )
    return studies.summarize_models(trials, importances)


def merge_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot feature importances by tree model and rank each study's features by mean importance."""
    return studies.pivot_importances(read_table(spark, data_dir, "importance_log"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of each model in each study."""
    return studies.leading_features(read_table(spark, data_dir, "importance_log"))


def training_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final loss, final accuracy and best epoch of each logged neural network training run."""
    return studies.summarize_histories(read_table(spark, data_dir, "epoch_log"))
