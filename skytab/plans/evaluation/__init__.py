"""Queries that evaluate and combine the stored predictions in `model_predictions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.jobs.report import build_model_dashboard, evaluate_and_report
from skytab.operators import metrics
from skytab.plans import create_scratch_run
from skytab.sources.tables import read_catalog, read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report and result files, and return the models ranked by accuracy."""
    with create_scratch_run(spark, "evaluation") as run:
        return evaluate_and_report(_read_predictions(spark, data_dir), run)


def best_model_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of the model with the highest macro F1, which gives rare classes equal weight."""
    return metrics.best_model(
        metrics.model_scores(metrics.confusion(_read_predictions(spark, data_dir))),
        "f1_macro",
    )


def model_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard tables of scores, confusion counts, AUCs, top features and training times for all models."""
    log_dfs = (
        read_table(spark, data_dir, name)
        for name in ("importance_log", "search_trials")
    )
    with create_scratch_run(spark, "model-dashboard") as run:
        return build_model_dashboard(_read_predictions(spark, data_dir), *log_dfs, run)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    return metrics.named_confusion_cells(
        metrics.confusion(_read_predictions(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, with accuracy and averages."""
    return metrics.score_report(metrics.confusion(_read_predictions(spark, data_dir)))
