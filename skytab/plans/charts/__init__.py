"""Queries that compute chart data from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytab.catalog import BANDS, MAIN_FEATURES, TARGET
from skytab.operators import diagrams, distributions
from skytab.sources.tables import read_catalog


def redshift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log redshift with 50 equal-width bins, using only positive redshifts."""
    return distributions.log_histogram(read_catalog(spark, data_dir), "redshift", 50)


def redshift_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of log redshift with 60 shared bins, so the classes can be stacked."""
    return distributions.log_histogram(
        read_catalog(spark, data_dir), "redshift", 60, by=TARGET
    )


def magnitude_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of r magnitude for each class, over that class's range."""
    return distributions.histogram(
        read_catalog(spark, data_dir), "r", 30, by=TARGET, own_range=True
    )


def color_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the g-r and r-i colors, each over its own range."""
    colors_df = read_catalog(spark, data_dir).selectExpr(
        "stack(2, 'g_r', g - r, 'r_i', r - i) AS (color, value)"
    )
    return distributions.histogram(colors_df, "value", 50, by="color", own_range=True)


def redshift_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all objects and positive-redshift objects in each redshift category."""
    return distributions.redshift_categories(read_catalog(spark, data_dir))


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of the first four bands, per class."""
    return distributions.box_statistics(read_catalog(spark, data_dir), BANDS[:4])


def violin_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the bands and redshift, per class."""
    return distributions.kernel_densities(read_catalog(spark, data_dir), MAIN_FEATURES)


def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class mean and spread of the first four bands after standardization."""
    return distributions.class_profiles(read_catalog(spark, data_dir), BANDS[:4])


def class_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation of the bands and redshift, per class."""
    return distributions.class_variation(read_catalog(spark, data_dir), MAIN_FEATURES)


def color_diagram_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's coordinates in the color-color and color-magnitude diagrams."""
    return diagrams.color_points(read_catalog(spark, data_dir))


def color_magnitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects on a hexbin grid of g-r vs. r, 30 bins wide."""
    density_df = diagrams.hexagon_density(read_catalog(spark, data_dir), "g - r", "r")
    return density_df.withColumnsRenamed({"x": "g_r", "y": "r"})


def color_color_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of g-r vs. r-i, 30 bins wide."""
    density_df = diagrams.square_density(
        read_catalog(spark, data_dir), "g - r", "r - i"
    )
    return density_df.withColumnsRenamed({"x": "g_r", "y": "r_i"})


def sky_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's sky coordinates, r magnitude and class name."""
    return diagrams.sky_points(read_catalog(spark, data_dir))


def sky_map_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the object count and mean r magnitude per class in one-degree sky cells."""
    return diagrams.sky_density(read_catalog(spark, data_dir))


def scatter_3d_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3D scatter points for u, g and r, sized by `r_err`, with hover text."""
    return diagrams.scatter_points(
        read_catalog(spark, data_dir), BANDS[:3], size="r_err"
    )
