"""Queries that backfill a streaming job from a stored table and return the job's final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.learning.experiments import fit_classifiers
from skytab.learning.model import FitError
from skytab.operators.splitting import select_training_objects
from skytab.runtime import scratch_path, create_small_table
from skytab.sources.tables import read_catalog, table_path
from skytab.streaming.arrivals import Arrivals
from skytab.streaming.jobs import (
    ClassificationStream,
    FeatureStream,
    MetricsStream,
    QualityStream,
)


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[Arrivals, str]:
    return Arrivals.backfill(spark, table_path(data_dir, table_name)), scratch_path(
        spark, "stream"
    )


def stream_engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming detections and compute their row-wise features."""
    return FeatureStream(*_prepare_backfill(spark, data_dir, "new_detections")).run()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily missing-value counts and value ranges, including late-arriving detections."""
    return QualityStream(*_prepare_backfill(spark, data_dir, "new_detections")).run()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's metrics incrementally as its predictions arrive."""
    return MetricsStream(*_prepare_backfill(spark, data_dir, "model_predictions")).run()
