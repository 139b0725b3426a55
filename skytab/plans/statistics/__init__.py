"""Queries on how the catalog's measures relate to each other and to the class label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import (
    BANDS,
    CLASSES,
    ID_COLUMNS,
    KEY,
    MAIN_FEATURES,
    MEASURES,
    POSITION,
    TARGET,
)
from skytab.functions.columns import numeric_columns
from skytab.functions.expressions import all_finite
from skytab.operators.clustering import build_elbow_table
from skytab.operators.components import PrincipalComponents
from skytab.operators.correlation import pearson
from skytab.operators.organizing_map import SelfOrganizingMap
from skytab.operators.rank_correlation import kendall, spearman
from skytab.runtime import checkpointed
from skytab.sources.tables import read_catalog


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and correlation distance between all measures."""
    return pearson(read_catalog(spark, data_dir), MEASURES).distances()


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rank correlation between bands, redshift and position."""
    return spearman(read_catalog(spark, data_dir), (*MAIN_FEATURES, *POSITION)).table()


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall's tau-b between bands and redshift, without sampling."""
    return kendall(read_catalog(spark, data_dir), MAIN_FEATURES).table()


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most strongly correlated pairs of measures, to identify redundant features."""
    return pearson(read_catalog(spark, data_dir), MEASURES).strongest()


def correlation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and mean of the pairwise correlations between measures."""
    return pearson(read_catalog(spark, data_dir), MEASURES).distribution()


def correlation_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the measures hierarchically by correlation strength."""
    return pearson(read_catalog(spark, data_dir), MEASURES).hierarchy()


def _read_complete_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_df = read_catalog(spark, data_dir).filter(all_finite(MAIN_FEATURES))
    return checkpointed(complete_df.select(KEY, TARGET, *MAIN_FEATURES).distinct())


def nonlinear_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete objects onto a self-organizing map that groups them by similar bands and redshift."""
    objects = _read_complete_objects(spark, data_dir)
    return (
        SelfOrganizingMap.fit(objects, MAIN_FEATURES)
        .project(objects)
        .drop(*MAIN_FEATURES)
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete objects onto the first two principal components of their bands and redshift."""
    objects = _read_complete_objects(spark, data_dir)
    return (
        PrincipalComponents.fit(objects, MAIN_FEATURES)
        .project(objects)
        .drop(*MAIN_FEATURES)
    )


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the first four bands for k from 2 to 10, and suggest k using the elbow method."""
    return build_elbow_table(read_catalog(spark, data_dir), BANDS[:4])
