"""Queries that profile the raw catalog, `sky_objects`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import BANDS, KEY, MAIN_FEATURES, MEASURES
from skytab.operators import distributions, profiling
from skytab.sources.tables import read_catalog


def explore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape, data types, missing values, classes, duplicates and summary statistics in long format."""
    return profiling.profile_table(
        read_catalog(spark, data_dir), MEASURES, row_key=[KEY]
    )


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows ordered by object ID."""
    return profiling.preview(read_catalog(spark, data_dir), [KEY])


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each column by its fraction of missing values."""
    return profiling.missing_values(read_catalog(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per class, with proportions, display names and encoded labels."""
    return profiling.class_table(read_catalog(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure's missing values, mean, spread, range and exact distinct count."""
    return profiling.summarize_features(read_catalog(spark, data_dir), MEASURES).drop(
        "n"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all measures in a single pass, with approximate quartiles and distinct counts."""
    return profiling.sketch_features(read_catalog(spark, data_dir), MEASURES)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the IQR fences for each band and for redshift."""
    return profiling.count_outliers(read_catalog(spark, data_dir), MAIN_FEATURES)


def band_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean magnitude in each band (the catalog's average spectrum)."""
    return distributions.feature_means(read_catalog(spark, data_dir), BANDS)
