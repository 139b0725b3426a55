"""Profiling, cleaning, feature engineering and classification of sky catalogs on Spark."""

__version__ = "0.1.0"
